"""Classify gaps as ingestion losses or trading suspensions, so that only the former are backfilled.

Operators label some gaps manually. A logistic regression is trained on those labels, using features from the store
and the snapshot: raw bars on the missing days, completed exports that returned no bars, other instruments missing on
the same days, and a price change across the supposed suspension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    struct,
    to_date,
    when,
)

from barloom.functions.codes import make_code
from barloom.functions.text import matches
from barloom.functions.times import (
    AFTERNOON_CLOSE,
    MORNING_OPEN,
    timestamp_at_minute,
    loose_date,
)
from barloom.jobs.result import JobResult, collect_single_row
from barloom.operators.bars import rollup_aggregates, nullify_non_finite
from barloom.operators.coverage import PROVIDER_FIRST_DAY, Coverage, get_raw_days
from barloom.operators.manifests import compute_exported_spans
from barloom.schemas import INSTRUMENT_KEY
from barloom.session import join_lookup, materialize
from barloom.storage import write_json

LOST, SUSPENDED = "lost", "suspended"
FEATURES = [
    "in_raw_store",
    "exported_empty_share",
    "market_missing_share",
    "log_length",
    "price_move",
    "at_edge",
]
# Cap on the price move across a gap, so that one bad tick cannot dominate the other features.
FULL_PRICE_MOVE = 0.02

_GAP_KEY = [*INSTRUMENT_KEY, "start_date"]


def _build_gap_days(
    coverage: Coverage,
    raw_bars: DataFrame,
    manifest: DataFrame,
    provider_first_day: dt.date,
) -> DataFrame:
    """Return each missing day with its market's ``missing_share``, ``in_raw_store`` and its export's ``span_start``."""
    day = col("trade_date")
    market_days = coverage.by_market_day().selectExpr(
        "exchange", "cal_date AS trade_date", "missing_share"
    )
    spans = compute_exported_spans(manifest).withColumnRenamed(
        "ts_code", "exported_code"
    )
    covers_session = (
        (col("ts_code") == col("exported_code"))
        & (col("span_start") <= timestamp_at_minute(day, MORNING_OPEN))
        & (col("span_end") >= timestamp_at_minute(day, AFTERNOON_CLOSE))
        & (day >= provider_first_day)
    )
    return (
        join_lookup(coverage.missing_days(), market_days, ["exchange", "trade_date"])
        .withColumn("ts_code", make_code())
        .join(get_raw_days(raw_bars), ["ts_code", "trade_date"], "left")
        .join(spans, covers_session, "left")
    )


def build_gap_features(
    coverage: Coverage,
    published_bars: DataFrame,
    raw_bars: DataFrame,
    manifest: DataFrame,
    provider_first_day: dt.date = PROVIDER_FIRST_DAY,
) -> DataFrame:
    """Compute ``FEATURES`` for each of the ``missing_intervals`` in the ``coverage`` of ``published_bars``."""
    gaps = (
        _build_gap_days(coverage, raw_bars, manifest, provider_first_day)
        .groupBy(
            *INSTRUMENT_KEY,
            expr("first_index - 1 AS before"),
            expr("last_index + 1 AS after"),
        )
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            count("*").alias("trading_days_without_bars"),
            expr("count(in_raw_store) > 0 AS in_raw_store"),
            expr(
                "count_if(span_start IS NOT NULL AND in_raw_store IS NULL) / count(*) AS exported_empty_share"
            ),
            F.round(avg("missing_share"), 9).alias("market_missing_share"),
        )
    )
    daily_bars = (
        nullify_non_finite(published_bars)
        .groupBy(*INSTRUMENT_KEY, to_date("timestamp").alias("day"))
        .agg(*rollup_aggregates())
    )
    day_index = coverage.calendar.days_before(col("day")).alias("index")
    prices = materialize(daily_bars.select(*INSTRUMENT_KEY, day_index, "open", "close"))
    return (
        gaps.join(
            prices.selectExpr(*INSTRUMENT_KEY, "index AS before", "close"),
            [*INSTRUMENT_KEY, "before"],
            "left",
        )
        .join(
            prices.selectExpr(*INSTRUMENT_KEY, "index AS after", "open"),
            [*INSTRUMENT_KEY, "after"],
            "left",
        )
        .selectExpr(
            "* EXCEPT (before, after, open, close)",
            "ln(trading_days_without_bars) AS log_length",
            f"least(coalesce(abs(ln(open) - ln(close)), 0), {FULL_PRICE_MOVE}D) AS price_move",
            "ln(open) - ln(close) IS NULL AS at_edge",
        )
    )


def with_reviews(gaps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``reviewed``: the latest 'lost' or 'suspended' label for any date in the gap, or null if there is none."""
    day = when(matches("trade_date", "[0-9]{8}"), loose_date("trade_date"))
    labels = (
        reviews.where(col("finding").isin(LOST, SUSPENDED))
        .groupBy("ts_code", day.alias("day"))
        .agg(F.max(struct("review_id", "finding")).alias("review"))
    )
    in_gap = (col("ts_code") == make_code()) & col("day").between(
        col("start_date"), col("end_date")
    )
    return (
        gaps.join(labels, in_gap, "left")
        .groupBy(*gaps.columns)
        .agg(F.max("review")["finding"].alias("reviewed"))
    )


def _score_gaps(gaps: DataFrame) -> DataFrame:
    """Add ``score`` from a logistic regression with balanced class weights, to handle class imbalance."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train_df = assembler.transform(gaps.where("reviewed IS NOT NULL AND NOT held_out"))
    is_lost = col("reviewed") == LOST
    num_lost, num_suspended = train_df.select(
        count_if(is_lost), count_if(~is_lost)
    ).first()
    if not (num_lost and num_suspended):
        return gaps.withColumn("score", col("in_raw_store").cast("double"))
    class_weight = when(is_lost, num_suspended / num_lost).otherwise(1.0)
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=0.05, maxIter=20, tol=1e-4
    )
    model = estimator.fit(
        train_df.withColumns({"label": is_lost.cast("double"), "weight": class_weight})
    )
    # Avoid model.transform: it serializes the session into tasks, which fails once the session has observed a metric.
    terms = (
        float(coef) * col(name).cast("double")
        for name, coef in zip(FEATURES, model.coefficients.toArray())
    )
    return gaps.withColumn(
        "score", F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), 6)
    )


def classify_gaps(gaps: DataFrame, reviews: DataFrame, reports: str) -> JobResult:
    """Add a ``score`` and a ``predicted`` cause to each gap from ``build_gap_features``.

    The score ranges from 0 to 1, and is higher the more likely the bars were lost. Instruments whose symbol ends in
    an odd digit are ``held_out``: their reviews are used only to compute per-class precision and recall, which are
    returned as the summary and written to ``reports``. If the training data lacks either class, no model is fitted
    and a gap is classified as lost if the raw store has bars for it.
    """
    scored = _score_gaps(
        materialize(
            with_reviews(gaps, reviews).withColumn(
                "held_out", matches("symbol", ".*[13579]")
            )
        )
    )
    predicted = when(col("score") >= 0.5, LOST).otherwise(SUSPENDED).alias("predicted")
    causes = scored.select(
        *_GAP_KEY,
        "end_date",
        "trading_days_without_bars",
        "reviewed",
        "held_out",
        "score",
        predicted,
    )
    metric_exprs = (
        f"avg(double(predicted = reviewed)) FILTER (WHERE {filter_column} = '{label}') AS {label}_{metric}"
        for label in (LOST, SUSPENDED)
        for metric, filter_column in (
            ("precision", "predicted"),
            ("recall", "reviewed"),
        )
    )
    summary = collect_single_row(
        causes.where("held_out AND reviewed IS NOT NULL").selectExpr(
            "count(*) AS gaps", *metric_exprs
        )
    )
    write_json(f"{reports}/held_out.json", summary)
    return JobResult(causes, summary)
