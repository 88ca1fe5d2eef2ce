"""Test that keyed-state streaming bounds the number of records a Python worker holds in memory."""

import datetime as dt

from barloom.session import temporary_settings
from barloom.streaming import bars
from barloom.streaming.runner import append_and_process
from barloom.streaming.state import with_keyed_state
from tests.support import parse_ts, make_df, raw, raw_file, collect_rows


def test_arrow_batch_size_is_bounded_regardless_of_key_count(
    spark, folder, monkeypatch
):
    def checked_with_keyed_state(df, *args):
        def enforce_batch_limit(batches):
            for batch in batches:
                if len(batch) > 256:
                    raise MemoryError(f"Spark hands over {len(batch)} records at once")
                yield batch

        return with_keyed_state(df.mapInArrow(enforce_batch_limit, df.schema), *args)

    monkeypatch.setattr(bars, "with_keyed_state", checked_with_keyed_state)
    timestamps = [
        parse_ts("2025-08-28 09:30") + dt.timedelta(minutes=minute)
        for minute in range(30)
    ]
    codes = [f"{i:06}.SZ" for i in range(1_000)]
    raw_df = make_df(
        spark,
        "raw_bars",
        raw_file("a.parquet", [raw(code, ts) for code in codes for ts in timestamps]),
    )
    aggregator = bars.DailyBarAggregator(f"{folder}/days")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        append_and_process(raw_df.coalesce(1), f"{folder}/inbox", aggregator.start)
    assert collect_rows(aggregator.read(spark), "ts_code", "bars", "vol") == [
        (code, 30, 3_000) for code in codes
    ]
