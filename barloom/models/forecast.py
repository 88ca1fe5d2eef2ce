"""A baseline one-day-ahead forecast of each instrument's log volume.

The forecast starts from the instrument's trailing monthly mean. A single linear model, pooled over all instruments,
learns how much of the previous day's and the previous week's deviation from that mean persists.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, expr, lag, row_number

from barloom.jobs.result import JobResult, collect_single_row
from barloom.operators.bars import deduplicate_bars_by_day
from barloom.operators.calendars import TradingCalendar
from barloom.schemas import INSTRUMENT_KEY, INSTRUMENT_DAY_KEY
from barloom.session import materialize
from barloom.sinks.editions import resolve_latest_edition, new_edition
from barloom.storage import write_json

WEEK_DAYS, MONTH_DAYS = 5, 20
TEST_DAYS = 5

_FEATURES = ["day_departure", "week_departure"]


def build_volume_history(bars: DataFrame) -> DataFrame:
    """Return one row per instrument and day with its ``actual`` log volume and lag features from prior days only."""
    window = Window.partitionBy(*INSTRUMENT_KEY).orderBy("trade_date")
    return (
        deduplicate_bars_by_day(bars)
        .groupBy(*INSTRUMENT_DAY_KEY)
        .agg(expr("ln(1 + sum(greatest(volume, 0))) AS actual"))
        .withColumns(
            {
                "earlier_days": row_number().over(window) - 1,
                "naive": lag("actual").over(window),
                "week_mean": avg("actual").over(window.rowsBetween(-WEEK_DAYS, -1)),
                "month_mean": avg("actual").over(window.rowsBetween(-MONTH_DAYS, -1)),
            }
        )
        .selectExpr(
            "*",
            "naive - month_mean AS day_departure",
            "week_mean - month_mean AS week_departure",
        )
    )


def _filter_forecastable(history: DataFrame) -> DataFrame:
    return history.where(col("earlier_days") >= WEEK_DAYS)


def fit(history: DataFrame) -> LinearRegressionModel:
    """Fit the model on rows from ``build_volume_history`` in a single pass."""
    train_df = _filter_forecastable(history).selectExpr(
        *_FEATURES, "actual - month_mean AS label"
    )
    # With no intercept, an all-zero row is always on the line. It makes a too-short history fall back to the mean.
    zero_row = history.sparkSession.range(1, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in train_df.columns)
    )
    regression = LinearRegression(fitIntercept=False, regParam=1e-3, solver="normal")
    return regression.fit(
        VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
            train_df.union(zero_row)
        )
    )


def predict(model: LinearRegressionModel, history: DataFrame) -> DataFrame:
    """Forecast each row from ``build_volume_history`` that has at least a week of prior days."""
    # Round the coefficients to keep forecasts deterministic: their last digits depend on task completion order.
    weights = model.coefficients.toArray().round(6).tolist()
    deviation = sum(col(name) * weight for name, weight in zip(_FEATURES, weights))
    return _filter_forecastable(history).select(
        *INSTRUMENT_KEY,
        "trade_date",
        "actual",
        "naive",
        (col("month_mean") + deviation).alias("predicted"),
    )


def backtest(bars: DataFrame, output_dir: str, test_days: int = TEST_DAYS) -> JobResult:
    """Train on all but the last ``test_days``, save the model in ``output_dir``, then reload it to forecast those days.

    The summary holds the RMSE of the model and of a naive previous-day baseline, and is saved as ``errors.json``.
    """
    history = materialize(build_volume_history(bars))
    calendar = TradingCalendar.of(history, "trade_date")
    is_test_day = col("trade_date") >= calendar.day_at(
        max(len(calendar) - test_days, 0)
    )
    with new_edition(f"{output_dir}/model") as path:
        fit(history.where(~is_test_day)).save(path)
    forecasts = predict(
        LinearRegressionModel.load(resolve_latest_edition(f"{output_dir}/model")),
        history.where(is_test_day),
    )
    metrics = collect_single_row(
        forecasts.selectExpr(
            "count(*) AS forecasts",
            "sqrt(avg(pow(predicted - actual, 2))) AS model_rmse",
            "sqrt(avg(pow(naive - actual, 2))) AS naive_rmse",
        )
    )
    write_json(f"{output_dir}/errors.json", metrics)
    return JobResult(forecasts, metrics)
