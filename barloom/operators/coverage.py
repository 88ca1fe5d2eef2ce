"""Coverage reports: the expected and missing trading days of each instrument.

Bars are scanned once and aggregated to one row per instrument and day. Everything else uses those rows and trading
calendar indexes, which avoids a cross join of instruments and calendar days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    row_number,
    to_date,
    try_divide,
    upper,
    when,
)

from barloom.functions.codes import make_code
from barloom.functions.numbers import zero_if_null
from barloom.functions.paths import range_label
from barloom.functions.text import first_matching_label
from barloom.functions.times import day_end, day_start, loose_date
from barloom.operators.calendars import TradingCalendar
from barloom.operators.universe import get_sector_memberships
from barloom.schemas import INSTRUMENT_KEY, SCHEMA_VERSION
from barloom.session import materialize, run_concurrently

# No bars are expected before the history floor, and the provider has no data before PROVIDER_FIRST_DAY.
HISTORY_FLOOR = dt.date(2005, 1, 1)
ETF_HISTORY_FLOOR = dt.date(2012, 1, 1)
PROVIDER_FIRST_DAY = dt.date(2025, 8, 6)

SPAN_COLUMNS = ["records", "first_timestamp", "last_timestamp"]
DAY_COUNTS = ["expected_trading_days", "observed_trading_days", "missing_trading_days"]
COVERAGE_COLUMNS = [
    "listing_date",
    "delisting_date",
    "universe_status",
    "expected_start_date",
    "expected_end_date",
    *DAY_COUNTS,
    "coverage_status",
]


def observed_days(bars: DataFrame) -> DataFrame:
    """Return the row count and the first and last timestamp per instrument and ``trade_date`` with bars."""
    return bars.groupBy(*INSTRUMENT_KEY, to_date("timestamp").alias("trade_date")).agg(
        *_span_aggregates()
    )


def compute_instrument_spans(bars: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return the row count, the first and last timestamp, and any ``extra_aggregates`` per instrument."""
    return bars.groupBy(*INSTRUMENT_KEY).agg(*_span_aggregates(), *extra_aggregates)


def _span_aggregates() -> list[Column]:
    return [
        count("*").alias("records"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    ]


def _span_merge_aggregates() -> list[Column]:
    return [
        zero_if_null(F.sum("records")).alias("records"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
    ]


def snapshot_end(bars: DataFrame) -> Column:
    """Return the date of the latest bar as a scalar subquery."""
    return bars.select(to_date(F.max("timestamp"))).scalar()


def _is_eligible(end_date: Column, history_floor: dt.date) -> Column:
    """Check whether an instrument is known to have been listed at any time between the floor and ``end_date``."""
    return (col("listing_date") <= end_date) & coalesce(
        col("delisting_date") >= history_floor, lit(True)
    )


def _effective_listing_date(history_floor: dt.date) -> Column:
    return when(isnotnull("listing_date"), greatest("listing_date", lit(history_floor)))


def absent_instruments(
    published: DataFrame,
    listings: DataFrame,
    end_date: Column,
    history_floor: dt.date = HISTORY_FLOOR,
) -> DataFrame:
    """Return the instruments in ``listings`` that should have bars by ``end_date`` but are not in ``published``."""
    return (
        listings.where(_is_eligible(end_date, history_floor))
        .join(published.select(*INSTRUMENT_KEY).distinct(), INSTRUMENT_KEY, "left_anti")
        .select(
            *INSTRUMENT_KEY,
            "listing_date",
            "delisting_date",
            col("universe_status").alias("status"),
        )
    )


@dataclass(frozen=True)
class Coverage:
    """Coverage reports that compare a snapshot against listing dates and a trading calendar.

    ``calendar`` is the effective calendar. ``days`` holds the snapshot's ``observed_days`` joined with ``listings``,
    plus an ``in_range`` flag for days within the listing period.
    """

    days: DataFrame
    listings: DataFrame
    calendar: TradingCalendar
    snapshot_end: Column
    history_floor: dt.date

    @classmethod
    def measure(
        cls,
        bars: DataFrame,
        listings: DataFrame,
        calendar_days: DataFrame | None,
        history_floor: dt.date = HISTORY_FLOOR,
    ) -> Coverage:
        """Compute coverage in one scan of ``bars``. Without ``calendar_days`` (``cal_date``), no day counts as missing."""
        day = col("trade_date")
        in_range = day.between(
            coalesce(_effective_listing_date(history_floor), day),
            coalesce("delisting_date", day),
        )

        def compute_observed_days() -> tuple[DataFrame, TradingCalendar]:
            days = materialize(
                observed_days(bars)
                .join(listings, INSTRUMENT_KEY, "left")
                .withColumn("in_range", in_range)
            )
            return days, TradingCalendar.of(days, "trade_date")

        (days, observed_calendar), reference_calendar = run_concurrently(
            bars.sparkSession,
            compute_observed_days,
            lambda: (
                TradingCalendar()
                if calendar_days is None
                else TradingCalendar.of(calendar_days, "cal_date")
            ),
        )
        return cls(
            days,
            listings,
            reference_calendar.extended_by(observed_calendar),
            observed_calendar.last_day(),
            history_floor,
        )

    @cached_property
    def by_instrument(self) -> DataFrame:
        """One row per published instrument, with the ``listings`` columns, ``SPAN_COLUMNS`` and ``COVERAGE_COLUMNS``.

        The expected days have calendar indexes from ``first_index`` (inclusive) to ``stop_index`` (exclusive).
        """
        start = col("expected_start_date")
        end = col("expected_end_date")
        expected_end = (
            when(
                isnotnull("delisting_date"), least("delisting_date", self.snapshot_end)
            )
            .when(upper("universe_status") == "D", to_date("last_timestamp"))
            .otherwise(self.snapshot_end)
        )
        index_bounds = {
            "first_index": self.calendar.days_before(start),
            "stop_index": self.calendar.days_through(end),
        }
        is_measurable = (start <= end) & lit(bool(self.calendar))
        expected_days = col("stop_index") - col("first_index")
        return (
            self.days.groupBy(*self.listings.columns)
            .agg(
                *_span_merge_aggregates(),
                count("*").alias("all_days"),
                count_if("in_range").alias("range_days"),
            )
            .withColumns(
                {
                    "expected_start_date": coalesce(
                        _effective_listing_date(self.history_floor),
                        to_date("first_timestamp"),
                    ),
                    "expected_end_date": expected_end,
                }
            )
            .withColumns(index_bounds)
            .withColumns(
                {
                    "expected_trading_days": when(
                        is_measurable, expected_days
                    ).otherwise(0),
                    "observed_trading_days": when(
                        is_measurable, col("range_days")
                    ).otherwise(col("all_days")),
                    "missing_trading_days": when(
                        is_measurable, expected_days - col("range_days")
                    ).otherwise(0),
                }
            )
            .withColumn(
                "coverage_status",
                expr("if(missing_trading_days = 0, 'complete', 'partial')"),
            )
            .drop("all_days", "range_days")
        )

    def gaps(self) -> DataFrame:
        """Return one row per run of missing days, as the calendar indexes ``first_index`` to ``last_index``.

        Sentinel indexes just outside the expected range act as observed days, so leading and trailing gaps need no
        special handling. Each instrument's window partition has at most one row per calendar day.
        """
        sentinels = self.by_instrument.selectExpr(
            *INSTRUMENT_KEY,
            "explode(array(first_index - 1, first_index + expected_trading_days)) AS index",
        )
        index = self.calendar.days_before(col("trade_date"))
        observed_indexes = self.days.where("in_range").select(
            *INSTRUMENT_KEY, index.alias("index")
        )
        prev_index = lag("index").over(
            Window.partitionBy(*INSTRUMENT_KEY).orderBy("index")
        )
        return (
            observed_indexes.unionByName(sentinels)
            .select(
                *INSTRUMENT_KEY,
                (prev_index + 1).alias("first_index"),
                (col("index") - 1).alias("last_index"),
            )
            .where("first_index <= last_index")
        )

    def _run_dates(self) -> list[Column]:
        return [
            self.calendar.day_at(col("first_index")).alias("start_date"),
            self.calendar.day_at(col("last_index")).alias("end_date"),
        ]

    def missing_intervals(self) -> DataFrame:
        """Return one row per run of trading days without bars. Weekends and holidays don't break a run."""
        return self.gaps().select(
            *INSTRUMENT_KEY,
            *self._run_dates(),
            expr("last_index - first_index + 1 AS trading_days_without_bars"),
        )

    def missing_days(self) -> DataFrame:
        """Return one row per instrument and missing ``trade_date``, with its ``index`` and the bounds of its gap."""
        days = self.gaps().selectExpr(
            "*", "explode(sequence(first_index, last_index)) AS index"
        )
        return days.withColumn("trade_date", self.calendar.day_at(col("index")))

    def absent(self) -> DataFrame:
        return absent_instruments(
            self.days, self.listings, self.snapshot_end, self.history_floor
        )

    def by_market_day(self) -> DataFrame:
        """Return the expected, observed and missing instrument counts per exchange and trading day.

        The expected count is a running sum: each instrument adds 1 where its range starts and -1 just after it ends.
        """
        deltas = self.by_instrument.selectExpr(
            "exchange",
            "stack(2, first_index, 1, first_index + expected_trading_days, -1) AS (index, change)",
        )
        observed_counts = (
            self.days.groupBy("exchange", "trade_date")
            .agg(count_if("in_range").alias("seen"))
            .select(
                "exchange",
                self.calendar.days_before(col("trade_date")).alias("index"),
                "seen",
            )
        )
        date_spine = (
            self.days.select("exchange")
            .distinct()
            .selectExpr(
                "exchange", f"explode(sequence(0L, {len(self.calendar)}L)) AS index"
            )
        )
        expected_count = F.sum("change").over(
            Window.partitionBy("exchange").orderBy("index")
        )
        return (
            deltas.unionByName(observed_counts, allowMissingColumns=True)
            .unionByName(date_spine, allowMissingColumns=True)
            .groupBy("exchange", "index")
            .agg(F.sum("change").alias("change"), F.sum("seen").alias("seen"))
            .select(
                "exchange",
                self.calendar.day_at(col("index")).alias("cal_date"),
                zero_if_null(expected_count).alias("expected_instruments"),
                zero_if_null("seen").alias("observed_instruments"),
            )
            .dropna(subset="cal_date")
            .selectExpr(
                "*",
                "expected_instruments - observed_instruments AS missing_instruments",
            )
            .withColumn(
                "missing_share",
                try_divide("missing_instruments", "expected_instruments"),
            )
        )

    def by_sector(self, sector_members: DataFrame) -> DataFrame:
        """Aggregate coverage by sector. An instrument counts in full toward each of its sectors."""
        return (
            get_sector_memberships(sector_members)
            .join(
                self.by_instrument.withColumn("ts_code", make_code()), "ts_code", "left"
            )
            .groupBy("sector")
            .agg(
                count("*").alias("members"),
                count("coverage_status").alias("published_members"),
                count_if(col("coverage_status") == "complete").alias(
                    "complete_members"
                ),
                zero_if_null(F.sum("expected_trading_days")).alias(
                    "expected_trading_days"
                ),
                zero_if_null(F.sum("missing_trading_days")).alias(
                    "missing_trading_days"
                ),
            )
        )

    def summary(self, data_files: DataFrame) -> DataFrame:
        """Summarize the dataset in one row. ``data_files`` lists its Parquet files with their ``size_bytes``."""
        return self.summary_of(
            self.by_instrument, self.gaps(), self.absent(), data_files
        )

    def summary_of(
        self,
        instruments: DataFrame,
        gaps: DataFrame,
        absent: DataFrame,
        data_files: DataFrame,
    ) -> DataFrame:
        """Build the ``summary`` from precomputed reports."""
        metrics = instruments.select(*SPAN_COLUMNS, "missing_trading_days")
        for report in (
            gaps.selectExpr("1 AS gap"),
            absent.selectExpr("1 AS absence"),
            data_files.select("size_bytes"),
        ):
            metrics = metrics.unionByName(report, allowMissingColumns=True)
        return metrics.select(
            lit(SCHEMA_VERSION).alias("dataset_schema_version"),
            count("records").alias("instruments_with_bars"),
            *_span_merge_aggregates(),
            self.calendar.first_day().alias("calendar_start"),
            self.calendar.last_day().alias("calendar_end"),
            count_if(col("missing_trading_days") > 0).alias(
                "instruments_with_missing_trading_days"
            ),
            zero_if_null(F.sum("missing_trading_days")).alias("missing_trading_days"),
            count("gap").alias("missing_intervals"),
            count("absence").alias("eligible_instruments_without_bars"),
            count("size_bytes").alias("normalized_files"),
            zero_if_null(F.sum("size_bytes")).alias("normalized_bytes"),
        )

    def backfill_days(
        self, raw_bars: DataFrame, provider_first_day: dt.date = PROVIDER_FIRST_DAY
    ) -> DataFrame:
        """Return ``missing_days`` with a backfill ``action``: 'overlay' from the raw store, 'fetch' or 'unavailable'."""
        action = first_matching_label(
            {
                "overlay": col("in_raw_store"),
                "unavailable": col("trade_date") < provider_first_day,
            },
            "fetch",
        )
        return (
            self.missing_days()
            .withColumn("ts_code", make_code())
            .join(get_raw_days(raw_bars), ["ts_code", "trade_date"], "left")
            .withColumn("action", action)
        )

    def backfill_plan(
        self, raw_bars: DataFrame, provider_first_day: dt.date = PROVIDER_FIRST_DAY
    ) -> DataFrame:
        """Collapse ``backfill_days`` into ranges of consecutive trading days with the same instrument and action."""
        island_id = col("index") - row_number().over(
            Window.partitionBy("ts_code", "action").orderBy("index")
        )
        return (
            self.backfill_days(raw_bars, provider_first_day)
            .withColumn("run", island_id)
            .groupBy("ts_code", "action", "run")
            .agg(
                F.min("index").alias("first_index"), F.max("index").alias("last_index")
            )
            .select(
                "ts_code",
                *self._run_dates(),
                "action",
                expr("last_index - first_index + 1 AS trading_days"),
            )
            .withColumn(
                "range_label",
                range_label(day_start(col("start_date")), day_end(col("end_date"))),
            )
        )


def get_raw_days(raw_bars: DataFrame) -> DataFrame:
    """Return one row per ``ts_code`` and ``trade_date`` with raw bars, flagged ``in_raw_store``."""
    days = raw_bars.select(
        "ts_code", to_date("trade_time").alias("trade_date")
    ).distinct()
    return days.withColumn("in_raw_store", lit(True))


def compute_etf_coverage(
    etfs: DataFrame,
    bars: DataFrame,
    calendar_days: DataFrame | None,
    history_floor: dt.date = HISTORY_FLOOR,
) -> DataFrame:
    """Compute coverage per ETF. An ETF without bars is 'absent' if bars are expected, otherwise 'not_expected'."""
    listings = etfs.select(
        *INSTRUMENT_KEY,
        "ts_code",
        loose_date("list_date").alias("listing_date"),
        loose_date("delist_date").alias("delisting_date"),
        col("list_status").alias("universe_status"),
    )
    coverage = Coverage.measure(bars, listings, calendar_days, history_floor)
    fallback_status = when(
        _is_eligible(coverage.snapshot_end, history_floor), "absent"
    ).otherwise("not_expected")
    instrument_coverage = coverage.by_instrument.select(
        "ts_code", *DAY_COUNTS, "coverage_status"
    )
    return listings.join(instrument_coverage, "ts_code", "left").select(
        "ts_code",
        col("universe_status").alias("list_status"),
        *DAY_COUNTS,
        coalesce("coverage_status", fallback_status).alias("coverage_status"),
    )
