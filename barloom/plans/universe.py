"""Queries on instrument lists and trading calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.jobs.lists import build_etf_list, validate_code_list, read_calendars
from barloom.operators import universe
from barloom.operators.calendars import TradingCalendar
from barloom.plans.settings import AS_OF_DATE, NUM_SHARDS, TRIAL_INSTRUMENTS
from barloom.session import run_concurrently, new_work_dir
from barloom.sources.lists import read_lines
from barloom.sources.tables import Tables


def universe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listed stocks to export from the stock list CSV."""
    lines_df = read_lines(spark, Tables(spark, data_dir).as_csv("universe_rows"))
    return universe.select_instruments(lines_df).drop("list_status")


def universe_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock list lines excluded from the export, each with its rejection reason."""
    return universe.select_rejected_lines(Tables(spark, data_dir)["universe_rows"])


def coverage_universe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each instrument's listing date, delisting date and status from the stock list CSV."""
    return universe.listings(
        read_lines(spark, Tables(spark, data_dir).as_csv("universe_rows"))
    )


def code_list_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the codes from both fund lists using the rules for an explicit export code list."""
    tables = Tables(spark, data_dir)
    codes_df = (
        tables["fund_rows"]
        .select("ts_code")
        .union(tables["active_etfs"].select("ts_code"))
    )
    return validate_code_list(codes_df).or_warn()


def shard_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listed stock to a shard and flag whether it is in that shard's trial run."""
    sharded_df = universe.assign_shards(
        universe.select_instruments(Tables(spark, data_dir)["universe_rows"]),
        NUM_SHARDS,
    )
    return sharded_df.selectExpr(
        "ts_code",
        "sort_index",
        "shard",
        f"shard_position < {TRIAL_INSTRUMENTS} AS in_trial",
    )


def write_etf_list(tables: Tables, output: str) -> DataFrame:
    """Build the ETF list from both fund list CSVs and write it to ``output``."""
    funds_csv, active_etfs_csv = run_concurrently(
        tables.spark,
        lambda: tables.as_csv("fund_rows"),
        lambda: tables.as_csv("active_etfs"),
    )
    return build_etf_list(
        tables.spark, funds_csv, active_etfs_csv, output, AS_OF_DATE
    ).rows


def etf_universe_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange-listed ETFs with their listing status."""
    return write_etf_list(Tables(spark, data_dir), new_work_dir(spark, "etf_list"))


def etf_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed, delisted and pending ETFs."""
    tables = Tables(spark, data_dir)
    return universe.count_etf_statuses(
        universe.etf_list(tables["fund_rows"], tables["active_etfs"], AS_OF_DATE)
    )


def sector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instrument codes in each sector."""
    return universe.collect_sector_codes(Tables(spark, data_dir)["sector_members"])


def calendar_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trading days from each calendar document, regardless of its JSON structure."""
    return read_calendars(
        Tables(spark, data_dir)["calendar_files"],
        new_work_dir(spark, "calendar_problems"),
    ).or_warn()


def effective_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of calendar trading days and days with bars, up to the end of the snapshot."""
    tables = Tables(spark, data_dir)
    listed_days, observed_days = run_concurrently(
        spark,
        lambda: TradingCalendar.from_documents(tables["calendar_files"]),
        lambda: TradingCalendar.of(
            tables["published_bars"].selectExpr("date(timestamp) AS day"), "day"
        ),
    )
    date_col = col("cal_date")
    flags = {
        "listed": listed_days.contains(date_col),
        "observed": observed_days.contains(date_col),
    }
    return listed_days.extended_by(observed_days).to_frame(spark).withColumns(flags)
