"""Streaming jobs that incrementally maintain the snapshot, aggregated bars and coverage."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat, lit, size, to_date, trunc
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.paths import RAW_ROOT
from barloom.functions.times import floor_to_five_minutes
from barloom.operators.bars import distinct_bars, rollup_aggregates, nullify_non_finite
from barloom.operators.calendars import TradingCalendar
from barloom.operators.overlay import get_latest_incoming_bars, select_invalid_rows
from barloom.operators.raw_history import RAW_BAR_KEY, drop_null_keys
from barloom.schemas import ARRIVAL_ORDER, INSTRUMENT_KEY, PRICE_COLUMNS, TABLE_SCHEMAS
from barloom.session import materialize, run_concurrently
from barloom.sinks.keyed_table import KeyedTable
from barloom.sinks.stored_bars import StoredBars
from barloom.sources.folder_stream import stream_file_versions_recursive
from barloom.sources.folders import FileSource
from barloom.sources.raw_store import RawStore, StoreContents
from barloom.streaming.runner import (
    KEYED_STATE_CONF,
    LARGE_STATE_CONF,
    start_foreach_batch,
)
from barloom.streaming.state import leading_rows, with_keyed_state

_PRICE_FIELDS = "open double, high double, low double, close double"


@dataclass(frozen=True)
class SnapshotUpdater:
    """Upserts raw rows into a snapshot in arrival order.

    There is no watermark, so corrections apply however late they arrive. Each micro-batch writes only its own rows,
    as recent bars, which the snapshot periodically compacts into its quarterly partitions.
    """

    snapshot: StoredBars
    folder: str

    @property
    def quarantine(self) -> KeyedTable:
        """Rows without a valid bar key, with the rejection ``reason``."""
        schema = f"{TABLE_SCHEMAS['raw_bars']}, reason string"
        return KeyedTable(f"{self.folder}/quarantine", schema, ["file_path", "row_no"])

    def start(self, raw_bars: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(raw_bars, self.apply, self.folder, "append", every)

    def follow(
        self, store: RawStore, asset: str, every: str | None = None
    ) -> StreamingQuery:
        """Like ``start``, but ingest the asset's raw files as they are added to ``store`` or overwritten."""
        versions = stream_file_versions_recursive(
            store.spark, f"{store.raw_folder}/{asset}"
        )
        path = concat(lit(f"{RAW_ROOT}/{asset}/"), "path")

        def apply_files(paths: DataFrame, batch_id: int) -> None:
            if not (paths := materialize(paths)).isEmpty():
                self.apply(
                    StoreContents.of_files(
                        FileSource(store.spark, store.root).among(paths)
                    ).bars,
                    batch_id,
                )

        paths = versions.where("endswith(path, '.parquet')").select(path.alias("path"))
        return start_foreach_batch(
            paths, apply_files, self.folder, "append", every, LARGE_STATE_CONF
        )

    def apply(self, raw_bars: DataFrame, batch_id: int) -> None:
        invalid_rows = select_invalid_rows(raw_bars).withColumn(
            "amount", col("amount").try_cast("bigint")
        )
        run_concurrently(
            raw_bars.sparkSession,
            lambda: self.snapshot.upsert_recent(get_latest_incoming_bars(raw_bars)),
            lambda: self.quarantine.upsert(invalid_rows, batch_id),
        )


@dataclass(frozen=True)
class FiveMinuteBarAggregator:
    """Deduplicates a stream of published bars and aggregates it into five-minute windows.

    The state store holds every bar key seen and each window's aggregates, and a micro-batch accesses only the entries
    for its own rows. There is no watermark, so late bars always update their window.
    """

    folder: str

    @property
    def windows(self) -> KeyedTable:
        schema = (
            f"symbol string, exchange string, window_start timestamp_ntz, {_PRICE_FIELDS}, "
            "volume bigint, turnover double, bars bigint"
        )
        return KeyedTable(
            f"{self.folder}/windows", schema, [*INSTRUMENT_KEY, "window_start"]
        )

    def start(self, bars: DataFrame, every: str | None = None) -> StreamingQuery:
        minute_bars = nullify_non_finite(distinct_bars(bars)).withColumn(
            "window_start", floor_to_five_minutes("timestamp")
        )
        window_bars = minute_bars.groupBy(*self.windows.keys).agg(*rollup_aggregates())
        return start_foreach_batch(
            window_bars,
            self.windows.upsert,
            self.folder,
            "update",
            every,
            LARGE_STATE_CONF,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.windows.read(spark)


def _get_latest_versions(rows: pa.Table) -> pa.Table:
    return leading_rows(
        rows, RAW_BAR_KEY, [(name, "descending") for name in ARRIVAL_ORDER]
    )


def _apply_week_corrections(
    new: pa.Table, known: pa.Table | None
) -> tuple[pa.Table, pa.Table]:
    """Merge ``new`` rows into a week's minute bars. Return the updated state and all bars of the affected days."""
    if known is None:
        return new, new
    minute_bars = _get_latest_versions(pa.concat_tables([known, new]))
    return minute_bars, minute_bars.filter(
        pc.is_in(minute_bars["bar_date"], new["bar_date"])
    )


@dataclass(frozen=True)
class DailyBarAggregator:
    """Maintains daily bars from raw rows that may be corrected at any later time.

    A correction can retract a day's high or low, which a running aggregate cannot undo. The state store therefore holds
    the latest version of each minute bar, keyed by code and week, and a micro-batch recomputes only the affected days.
    """

    folder: str

    @property
    def days(self) -> KeyedTable:
        schema = f"ts_code string, bar_date date, {_PRICE_FIELDS}, vol bigint, amount bigint, bars bigint"
        return KeyedTable(f"{self.folder}/days", schema, ["ts_code", "bar_date"])

    def start(self, raw_bars: DataFrame, every: str | None = None) -> StreamingQuery:
        rows = nullify_non_finite(drop_null_keys(raw_bars), PRICE_COLUMNS).select(
            *RAW_BAR_KEY, *PRICE_COLUMNS, "vol", "amount", *ARRIVAL_ORDER
        )
        rows = rows.withColumn("bar_date", to_date("trade_time")).withColumn(
            "week", trunc("bar_date", "week")
        )
        minute_bars = with_keyed_state(
            rows,
            ["ts_code", "week"],
            _get_latest_versions,
            _apply_week_corrections,
            rows.schema.toDDL(),
        )
        return start_foreach_batch(
            minute_bars, self._roll_up, self.folder, "update", every, KEYED_STATE_CONF
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.days.read(spark)

    def _roll_up(self, minutes: DataFrame, batch_id: int) -> None:
        daily_bars = minutes.groupBy(*self.days.keys).agg(
            *rollup_aggregates("trade_time", ("vol", "amount"))
        )
        self.days.upsert(daily_bars, batch_id)


@dataclass(frozen=True)
class CoverageTracker:
    """Tracks data freshness and the number of missing trading days per code. Late files backfill gaps.

    The state for each code is its set of observed dates, so it is bounded by the number of calendar days.
    """

    calendar: TradingCalendar
    folder: str

    @property
    def codes(self) -> KeyedTable:
        schema = (
            "ts_code string, first_trade_time timestamp_ntz, last_trade_time timestamp_ntz, "
            "observed_days bigint, missing_days bigint"
        )
        return KeyedTable(f"{self.folder}/codes", schema, ["ts_code"])

    def start(self, raw_bars: DataFrame, every: str | None = None) -> StreamingQuery:
        calendar = self.calendar
        expected_days = calendar.days_through(
            to_date("last_trade_time")
        ) - calendar.days_before(to_date("first_trade_time"))
        coverage = (
            drop_null_keys(raw_bars)
            .groupBy("ts_code")
            .agg(
                F.min("trade_time").alias("first_trade_time"),
                F.max("trade_time").alias("last_trade_time"),
                collect_set(to_date("trade_time")).alias("dates"),
            )
            .withColumn("observed_days", size("dates").cast("bigint"))
            .withColumn(
                "missing_days",
                expected_days - size(F.filter("dates", calendar.contains)),
            )
            .drop("dates")
        )
        return start_foreach_batch(
            coverage, self.codes.upsert, self.folder, "update", every
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the stored coverage with ``days_behind``, computed on read as it changes for all codes at once."""
        latest_day_index = self.codes.changes(spark).select(
            self.calendar.days_through(to_date(F.max("last_trade_time")))
        )
        code_day_index = self.calendar.days_through(to_date("last_trade_time"))
        return self.codes.read(spark).withColumn(
            "days_behind", latest_day_index.scalar() - code_day_index
        )
