"""Queries over the published bars: resampling, requests, data quality checks and models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.models import anomalies, forecast
from barloom.operators import bars, requests
from barloom.operators.calendars import TradingCalendar
from barloom.operators.universe import listings
from barloom.session import new_work_dir
from barloom.sources.tables import Tables


def resample_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the published bars to five-minute bars."""
    return bars.five_minute_bars(Tables(spark, data_dir)["published_bars"])


def resample_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the published bars to daily bars."""
    return bars.daily_bars(Tables(spark, data_dir)["published_bars"])


def liquid_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most liquid instruments per exchange, for probes and trial exports."""
    return bars.select_most_liquid(Tables(spark, data_dir)["published_bars"])


def bar_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with implausible prices, volume or turnover."""
    return bars.find_implausible_bars(Tables(spark, data_dir)["published_bars"])


def out_of_schedule_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that have bars although the instrument or the market should not have traded."""
    tables = Tables(spark, data_dir)
    calendar = TradingCalendar.from_documents(tables["calendar_files"])
    return bars.find_unscheduled_days(
        tables["published_bars"], listings(tables["universe_rows"]), calendar
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and normalized fields of each request file."""
    return requests.validate_requests(Tables(spark, data_dir)["request_files"]).drop(
        "sector", "written_at"
    )


def request_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars for each valid history request."""
    tables = Tables(spark, data_dir)
    read_bars = partial(bars.bars_around, tables["published_bars"])
    return requests.get_requested_bars(
        requests.validate_requests(tables["request_files"]), read_bars
    )


def split_long_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split requests that exceed the maximum span into windows, and count the bars in each."""
    tables = Tables(spark, data_dir)
    windows = requests.split_request_windows(
        requests.validate_requests(tables["request_files"])
    )
    return requests.with_minute_counts(windows, tables["published_bars"])


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-day-ahead log volume forecasts on the last five days, using a model trained on earlier days."""
    return forecast.backtest(
        Tables(spark, data_dir)["published_bars"], new_work_dir(spark, "forecast")
    ).rows


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each bar relative to its instrument's baseline."""
    published_bars = Tables(spark, data_dir)["published_bars"]
    return anomalies.score_bars(published_bars, anomalies.fit_baselines(published_bars))
