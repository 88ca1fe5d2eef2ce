"""Tests that compare approximate aggregates and samples with exact results."""

import bisect
import math

import pytest
from pyspark.sql.functions import rand

from barloom.operators import estimates, overlay
from barloom.plans.overlays import approx_overlay_size, audit_sample
from barloom.plans.overlays_sql import INCOMING_BARS_SQL
from barloom.plans.raw_files import approx_distinct_bars, approx_volume_quantiles
from barloom.plans.raw_files_sql import NON_NULL_KEY_ROWS_SQL
from barloom.sources.tables import Tables
from tests.support import collect_rows, run_reference_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_raw_bars(spark, start: int, stop: int):
    """Generate one distinct raw bar per ID in ``[start, stop)``, all on the same day and exchange."""
    return spark.range(start, stop).selectExpr(
        "concat(lpad(string(id div 10), 6, '0'), '.SH') AS ts_code",
        "TIMESTAMP_NTZ '2025-08-28 09:30:00' + INTERVAL 1 MINUTE * (id % 10) AS trade_time",
        *(f"1D AS {name}" for name in ("open", "high", "low", "close")),
        *(
            f"id AS {name}"
            for name in ("vol", "amount", "written_at", "file_path", "row_no")
        ),
    )


def test_distinct_bars(spark, data_dir):
    _, exact_rows = run_reference_sql(
        "SELECT coalesce(day::VARCHAR, 'all'), count(*), count(DISTINCT (ts_code, trade_time)), "
        f"count(DISTINCT ts_code) FROM (SELECT *, trade_time::DATE AS day FROM {NON_NULL_KEY_ROWS_SQL}) GROUP BY ROLLUP (day)",
        data_dir,
    )
    for actual, expected in zip(
        collect_rows(approx_distinct_bars(spark, data_dir)), exact_rows, strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def test_overlay_size(spark, data_dir):
    _, exact_rows = run_reference_sql(
        "SELECT exchange, count(old.symbol), count(ts_code), count(*), count(old.symbol || ts_code), "
        "count(*) - count(old.symbol) FROM (SELECT DISTINCT * FROM published_bars) AS old "
        f"FULL JOIN {INCOMING_BARS_SQL} USING (symbol, exchange, timestamp) GROUP BY exchange",
        data_dir,
    )
    for actual, expected in zip(
        collect_rows(approx_overlay_size(spark, data_dir)), exact_rows, strict=True
    ):
        assert actual[0] == expected[0]
        assert actual[1:] == pytest.approx(expected[1:], rel=0.02)


def test_saturated_sketches_are_accurate_and_ignore_duplicates_and_row_order(spark):
    incoming_df = make_raw_bars(spark, 200_000, 600_000)
    published_df = overlay.to_public_schema(make_raw_bars(spark, 0, 300_000))
    shuffled_df = incoming_df.union(make_raw_bars(spark, 200_000, 250_000)).repartition(
        5
    )

    (sizes,) = collect_rows(estimates.estimate_overlay_size(published_df, incoming_df))
    assert sizes[1:4] == pytest.approx((300_000, 400_000, 600_000), rel=0.02)
    assert sizes[4:] == pytest.approx((100_000, 300_000), abs=0.02 * 600_000)
    assert collect_rows(estimates.estimate_overlay_size(published_df, shuffled_df)) == [
        sizes
    ]

    counts = collect_rows(
        estimates.estimate_distinct_bars(incoming_df), "distinct_bars", "instruments"
    )
    assert counts[0] == pytest.approx((400_000, 40_000), rel=0.03)
    assert (
        collect_rows(
            estimates.estimate_distinct_bars(shuffled_df),
            "distinct_bars",
            "instruments",
        )
        == counts
    )


def test_volume_quantiles(spark, data_dir):
    _, volumes = run_reference_sql(
        "SELECT ts_code, list(vol ORDER BY vol) FROM raw_bars WHERE ts_code NOT NULL AND vol NOT NULL GROUP BY 1",
        data_dir,
    )
    actual = collect_rows(approx_volume_quantiles(spark, data_dir))
    for (code, n, min_vol, *quantiles, max_vol), (expected_code, values) in zip(
        actual, volumes, strict=True
    ):
        assert (code, n, min_vol, max_vol) == (
            expected_code,
            len(values),
            values[0],
            values[-1],
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect.bisect_left(values, value) <= (probability + 0.01) * n + 1
            assert bisect.bisect_right(values, value) >= (probability - 0.01) * n - 1


def test_audit_sample_is_uniform_and_deterministic(spark, data_dir):
    _, overlaps = run_reference_sql(
        "SELECT symbol, exchange, list(DISTINCT timestamp ORDER BY timestamp) "
        f"FROM published_bars JOIN {INCOMING_BARS_SQL} USING (symbol, exchange, timestamp) GROUP BY ALL",
        data_dir,
    )
    sample = collect_rows(audit_sample(spark, data_dir))
    positions = []
    for symbol, exchange, times in overlaps:
        instrument_sample = {
            row[2]: row[3] for row in sample if row[:2] == (symbol, exchange)
        }
        assert list(instrument_sample.values()) == min(5, len(times)) * [len(times)]
        positions += [
            (times.index(time) + 0.5) / len(times) for time in instrument_sample
        ]
    assert len(positions) == len(sample)
    assert sum(positions) / len(sample) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(sample))
    )

    tables = Tables(spark, data_dir)
    duplicated_df = (
        tables["published_bars"].union(tables["published_bars"]).repartition(3)
    )
    assert (
        collect_rows(
            overlay.sample_for_audit(
                duplicated_df,
                overlay.get_latest_incoming_bars(tables["raw_bars"].orderBy(rand(1))),
            )
        )
        == sample
    )
