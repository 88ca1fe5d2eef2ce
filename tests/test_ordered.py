"""Tests that compare the operators for skewed keys with plain Python reference implementations."""

import datetime as dt
import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col, date_from_unix_date

from barloom.operators import ordered
from barloom.operators.calendars import TradingCalendar
from barloom.operators.components import find_component_roots
from barloom.operators.raw_history import build_revision_history
from barloom.operators.validation import sample_evenly
from barloom.plans.raw_files_sql import BAR_REVISION_HISTORY_SQL
from barloom.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    parse_ts,
    make_df,
    raw,
    raw_file,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def series():
    """Return sorted (id, value) pairs per key. One hot key holds half of the rows, and ids span many blocks."""
    rng = random.Random(5)
    sizes = {"hot": 300, "mixed": 250, "even": 40, "single": 1}
    values = {"even": [1], "mixed": [1, 1, 1, 1, 1, 2]}
    return {
        key: [
            (id_, rng.choice(values.get(key, [None, 1, 2])))
            for id_ in sorted(rng.sample(ids, size))
        ]
        for ids in [range(-500_000, 2_000_000)]
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    records = [(key, *row) for key, key_rows in series.items() for row in key_rows]
    return spark.createDataFrame(
        random.Random(1).sample(records, len(records)),
        "key string, id bigint, value int",
    )


def test_latest(rows, series):
    assert collect_rows(ordered.latest(rows, ["key"], ["id"])) == sorted(
        (key, *key_rows[-1]) for key, key_rows in series.items()
    )


def test_numbered(rows, series):
    result_df = ordered.numbered(rows, ["key"], ["id"], ordered.id_block("id"))
    expected = [
        (key, id_, position, len(key_rows))
        for key, key_rows in series.items()
        for position, (id_, _) in enumerate(key_rows)
    ]
    assert collect_rows(result_df, "key", "id", "position", "total") == sorted(expected)


def test_with_previous(rows, series):
    result_df = ordered.with_previous(
        rows, ["key"], "id", ordered.id_block("id"), "value"
    )
    expected = [
        (key, id_, previous)
        for key, key_rows in series.items()
        for (_, previous), (id_, _) in pairwise([(0, None), *key_rows])
    ]
    assert collect_rows(result_df, "key", "id", "previous") == sorted(expected)


def test_runs(rows, series):
    result_df = ordered.runs(rows, ["key"], "id", ordered.id_block("id"), "value")
    runs = [
        (key, list(run))
        for key, key_rows in series.items()
        for _, run in groupby(key_rows, lambda row: row[1])
    ]
    expected = [(key, run[0][0], run[-1][0], len(run), run[0][1]) for key, run in runs]
    assert collect_rows(result_df, "key", "first", "last", "rows", "value") == sorted(
        expected
    )


@pytest.mark.parametrize("distinct", [False, True])
def test_count_in_ranges(spark, distinct):
    rng = random.Random(2)
    times = [
        parse_ts("2025-08-01") + dt.timedelta(hours=7 * step) for step in range(30)
    ]
    points = [(rng.choice("ab"), rng.choice([*times, None])) for _ in range(120)]
    ranges = [
        (id_, rng.choice("abc"), rng.choice([*times, None]), rng.choice(times))
        for id_ in range(60)
    ]
    result_df = ordered.count_in_ranges(
        spark.createDataFrame(points, "key string, time timestamp_ntz"),
        spark.createDataFrame(
            ranges, "id int, key string, start timestamp_ntz, end timestamp_ntz"
        ),
        "key",
        distinct=distinct,
    )
    expected = []
    for id_, key, start, end in ranges:
        key_times = [
            time
            for point_key, time in (set(points) if distinct else points)
            if point_key == key and time
        ]
        expected.append(
            (
                id_,
                sum(time < (start or time) for time in key_times),
                sum(time > end for time in key_times),
                len(key_times),
            )
        )
    assert collect_rows(result_df, "id", "earlier", "later", "total") == expected


def test_connected_components_of_chain_star_and_cycle(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node int, parent int"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert collect_rows(find_component_roots(edges_df), "node", "root") == sorted(
        expected
    )


def test_revision_history_with_skewed_bar_key(spark, tmp_path):
    rng = random.Random(6)
    rows = []
    for file_index in range(12):
        hot_key_rows = [
            raw("600000.SH", "2025-08-28 09:30", rng.choice([1.0, 1.0, 1.0, 2.0, None]))
            for _ in range(25)
        ]
        other_rows = [
            raw("600000.SH", "2025-08-28 09:31"),
            raw("000001.SZ", "2025-08-28 09:30", float(file_index // 5)),
        ]
        rows += raw_file(
            f"file{file_index}",
            hot_key_rows + other_rows,
            f"2025-09-0{1 + file_index % 3}",
        )
    data_dir = write_tables(tmp_path, raw_bars=rows)
    history_df = build_revision_history(
        Tables(spark, data_dir)["raw_bars"], crowded_rows=50
    )
    assert_matches_sql(history_df, BAR_REVISION_HISTORY_SQL, data_dir)


@pytest.mark.parametrize("size", [1, 2, 7])
def test_sample_evenly(spark, size):
    lengths = [1, 2, 6, 7, 8, 50]
    rows = [
        row
        for n in lengths
        for row in raw_file(f"{n:02}", [raw("600000.SH", None)] * n, step=9_000)
    ]
    expected = [
        (f"{n:02}", i, 9_000 * (i if n <= size else i * (n - 1) // max(size - 1, 1)))
        for n in lengths
        for i in range(min(n, size))
    ]
    assert (
        collect_rows(
            sample_evenly(make_df(spark, "raw_bars", rows), size),
            "file_path",
            "sample_no",
            "row_no",
        )
        == expected
    )


@pytest.mark.parametrize("size", [0, 1, 8, 37])
def test_calendar_days_before_and_contains(spark, size):
    days = random.Random(size).sample(range(-20, 60), size)
    calendar = TradingCalendar(days)
    date = date_from_unix_date(col("id").cast("int"))
    result_df = spark.range(-25, 65).select(
        "id", calendar.days_before(date), calendar.contains(date)
    )
    assert collect_rows(result_df) == [
        (id_, sum(day < id_ for day in days), id_ in days) for id_ in range(-25, 65)
    ]
