"""Tests that build output is independent of how bar versions are split across bundles, batches and tasks."""

import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barloom.jobs.build import Build, BuildSpec
from barloom.operators import bundles
from barloom.operators.ordered import CROWDED_ROWS, latest
from barloom.plans.builds_sql import SNAPSHOT_BUILD_SQL
from barloom.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PUBLIC_COLUMNS
from barloom.session import temporary_settings
from barloom.sinks.snapshot import Snapshot
from barloom.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    make_bar,
    make_df,
    listed,
    raw,
    raw_file,
    write_tables,
)

# Both sides of three quarter boundaries, plus a market time that falls in the session time zone's DST gap.
TIMES = [
    "1969-09-30 23:59:59.999999",
    "1969-10-01 00:00",
    "1969-12-31 23:59:59.999999",
    "1970-01-01 00:00",
    "2025-03-09 02:30",
    "2025-03-31 23:59:59.999999",
    "2025-04-01 00:00",
]


@pytest.mark.parametrize(
    ("partitioned", "crowd", "files"),
    [(True, CROWDED_ROWS, 10), (True, 100, 10), (False, 0, 2)],
)
def test_shuffled_versions_deduplicate_to_latest_row(
    spark, tmp_path, monkeypatch, partitioned, crowd, files
):
    monkeypatch.setattr("barloom.operators.build.CROWDED_ROWS", crowd)
    path_parts = product(("000001_SZ", "000001_szse", "b c_SH"), ("x", "a/x", "a-b/x"))
    paths = [f"raw/1min/stock/{subdir}/{name}.parquet" for subdir, name in path_parts]
    rng = random.Random(0)
    rows = []
    for path in paths:
        times = rng.choices(TIMES, k=4) + (6 * TIMES if "/a/" in path else [])
        prices = [rng.choice([None, float("nan"), rng.random()]) for _ in times]
        volumes = [rng.choice([None, 2**62 + rng.randrange(999)]) for _ in times]
        rows += raw_file(
            path,
            [
                raw(None, time, price, vol=vol)
                for time, price, vol in zip(times, prices, volumes)
            ],
        )
    shuffled_rows = rng.sample(rows + rows[::3], len(rows + rows[::3]))
    data_dir = write_tables(
        tmp_path, raw_bars=shuffled_rows, store_files=list(map(listed, paths))
    )
    job = Build.plan(
        Tables(spark, data_dir).writable_store(),
        f"{data_dir}/dataset",
        BuildSpec(partitioned=partitioned),
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}
    ):
        snapshot = job.write()
    assert_matches_sql(snapshot.read(), SNAPSHOT_BUILD_SQL, data_dir)
    file_times = [
        pq.ParquetFile(file).read()["timestamp"].to_pylist()
        for file in Path(snapshot.folder).rglob("*.parquet")
    ]
    assert file_times == list(map(sorted, file_times)) and len(file_times) == files
    versions_df = bundles.explode_bundles(job.inputs.bundles(job.instruments))
    latest_df = latest(versions_df, BAR_KEY, bundles.VERSION_ORDER)
    assert_matches_sql(latest_df.select(PUBLIC_COLUMNS), SNAPSHOT_BUILD_SQL, data_dir)


def test_task_buffer_stays_bounded_for_heavily_duplicated_bars():
    def make_batch(file_order: int) -> pa.RecordBatch:
        arrays = dict.fromkeys([*BAR_VALUE_COLUMNS, "row_no"], [[*range(10_000)]]) | {
            "timestamp": [5_000 * [1, 0]]
        }
        return pa.record_batch(
            dict.fromkeys(bundles.GROUP, [0]) | {"file_order": [file_order]} | arrays
        )

    (buffered,) = bundles._iter_complete_groups(map(make_batch, range(99)))
    assert len(buffered["row_no"].flatten()) <= 50_000
    deduplicated = bundles._deduplicate_batch(buffered).select(["file_order", "row_no"])
    assert deduplicated.to_pylist() == [{"file_order": 98, "row_no": [9_998, 9_999]}]


@pytest.mark.parametrize("key", BAR_KEY)
def test_stage_bundles_rejects_null_key_column(spark, folder, key):
    null_key_bar = {**make_bar("000001.SZ", TIMES[-1]), key: None}
    df = make_df(spark, "published_bars", [null_key_bar]).selectExpr(
        "*", "'a' AS file_path", "0L AS row_no"
    )
    files_df = df.selectExpr(
        "symbol", "exchange", "file_path", "file_path AS file_order"
    )
    with pytest.raises(Exception, match="must not be null"):
        Snapshot.open(spark, folder).stage_bundles(
            bundles.bundle_rows(df, bundles.QUARTER).join(files_df, "file_path")
        )
