"""Tests for the fitted models on unseen data."""

import bisect
import datetime as dt
import json
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from barloom.models import anomalies, forecast, gap_causes
from barloom.plans.bars import bar_anomaly_scores, volume_forecast
from barloom.plans.coverage import gap_cause
from barloom.plans.coverage_sql import MISSING_INTERVALS_SQL
from barloom.schemas import BAR_KEY, PRICE_COLUMNS
from barloom.sources.tables import Tables
from tests.support import (
    parse_ts,
    make_bar,
    day,
    make_df,
    lines,
    raw,
    raw_file,
    collect_rows,
    run_reference_sql,
    write_tables,
)


def test_forecast_beats_naive_baseline_without_lookahead(spark, folder, sample_dir):
    bars_df = Tables(spark, sample_dir)["published_bars"]
    result = forecast.backtest(bars_df, folder)
    metrics = json.loads(Path(folder, "errors.json").read_text())
    assert (
        metrics["forecasts"] >= 200
        and metrics["model_rmse"] < 0.9 * metrics["naive_rmse"]
    )

    cutoff_date = collect_rows(result.rows.select("trade_date").distinct())[2][0]
    perturbed_df = bars_df.withColumn(
        "volume", expr(f"if(date(timestamp) = '{cutoff_date}', volume * 1000, volume)")
    )
    before, after = (
        collect_rows(
            df.where(col("trade_date") <= cutoff_date),
            "symbol",
            "exchange",
            "trade_date",
            "predicted",
        )
        for df in (result.rows, forecast.backtest(perturbed_df, folder).rows)
    )
    assert [row[-1] for row in after] == pytest.approx(
        [row[-1] for row in before], rel=1e-12
    )


def test_forecast_handles_short_irregular_history(spark, awkward_dir):
    _, expected = run_reference_sql(
        """SELECT symbol, exchange, day, actual, lag(actual) OVER days
           FROM (SELECT symbol, exchange, timestamp::DATE AS day,
                        ln(1 + coalesce(sum(volume) FILTER (volume > 0), 0)) AS actual
                 FROM (SELECT DISTINCT * FROM published_bars) GROUP BY ALL)
           WINDOW days AS (PARTITION BY symbol, exchange ORDER BY day)
           QUALIFY row_number() OVER days > 5 AND dense_rank() OVER (ORDER BY day DESC) <= 5""",
        awkward_dir,
    )
    actual = collect_rows(volume_forecast(spark, awkward_dir))
    assert expected and all(math.isfinite(row[-1]) for row in actual)
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:3] == expected_row[:3] and row[3:5] == pytest.approx(
            expected_row[3:]
        )


def test_injected_spikes_score_higher_than_normal_bars(spark, sample_dir):
    # Inject synthetic spikes into about 1 in 500 bars by scaling their prices by 8 or 1/8.
    is_injected = pmod(xxhash64(*BAR_KEY), lit(500)) == 0
    factor = when(~is_injected, 1).when(F.minute("timestamp") < 30, 8).otherwise(1 / 8)
    bars_df = Tables(spark, sample_dir)["published_bars"].withColumns(
        {name: col(name) * factor for name in PRICE_COLUMNS}
    )
    scored = collect_rows(
        anomalies.score_bars(bars_df, anomalies.fit_baselines(bars_df)).select(
            "score", is_injected
        )
    )
    spike_scores, normal_scores = (
        [score for score, injected in scored if injected == label]
        for label in (True, False)
    )
    assert sum(
        bisect.bisect_left(normal_scores, score) for score in spike_scores
    ) > 0.99 * len(spike_scores) * len(normal_scores)


def test_price_outlier_relative_to_its_day_scores_highest(spark):
    times = [
        parse_ts("2025-01-01 10:00") + dt.timedelta(days=day, minutes=minute)
        for day in range(50)
        for minute in range(5)
    ]
    prices = [10 * 1.02 ** (i // 5) for i in range(len(times))]
    prices[52] = prices[125]
    bars_df = make_df(
        spark,
        "published_bars",
        [make_bar("600000.SH", *pair, turnover=None) for pair in zip(times, prices)],
    )
    assert (
        max(
            collect_rows(
                anomalies.score_bars(bars_df, anomalies.fit_baselines(bars_df)),
                "score",
                "timestamp",
            )
        )[1]
        == times[52]
    )


def test_scores_are_finite_and_invariant_to_duplicates_and_row_order(
    spark, awkward_dir
):
    scores = collect_rows(bar_anomaly_scores(spark, awkward_dir))
    valid_price_filter = " AND ".join(
        f"isfinite({column}) AND {column} > 0" for column in PRICE_COLUMNS
    )
    sql = f"SELECT DISTINCT symbol, exchange, timestamp, close FROM published_bars WHERE {valid_price_filter}"
    _, expected = run_reference_sql(sql, awkward_dir)
    assert [row[:4] for row in scores] == expected and all(
        math.isfinite(row[4]) for row in scores
    )
    bars_df = Tables(spark, awkward_dir)["published_bars"]
    bars_df = bars_df.union(bars_df.limit(100)).repartition(5)
    assert (
        collect_rows(anomalies.score_bars(bars_df, anomalies.fit_baselines(bars_df)))
        == scores
    )


def review(
    review_id: int, code: str | None, date: str | None, finding: str | None
) -> dict:
    return {
        "review_id": review_id,
        "ts_code": code,
        "trade_date": date,
        "finding": finding,
    }


def test_gap_classifier_excludes_held_out_reviews_from_training(
    spark, tmp_path_factory
):
    """Simulate two widespread outages and per-instrument suspensions, with raw data for a third of the instruments."""
    rng = random.Random(8)
    times = [
        parse_ts("2025-08-11 10:00") + dt.timedelta(days=offset) for offset in range(20)
    ]
    bars, raw_rows, exports, true_labels = [], [], [], {}
    for i in range(120):
        code = f"{i:06}.SH"
        lost = {time for time in (times[2], times[17]) if rng.random() < 0.7}
        start = rng.randrange(4, 13)
        suspended = times[start : start + rng.randrange(4)]
        bars += [
            make_bar(code, time) for time in times if time not in (*lost, *suspended)
        ]
        if i % 3 == 0:
            raw_rows += [raw(code, time) for time in times if time not in suspended]
            requested_range = {
                "requested_start": parse_ts("2025-08-11"),
                "requested_end": parse_ts("2025-09-01"),
            }
            exports.append({"ts_code": code, "status": "complete", **requested_range})
        true_labels |= {(code[:6], time.date()): gap_causes.LOST for time in lost}
        true_labels |= {
            (code[:6], time.date()): gap_causes.SUSPENDED for time in suspended[:1]
        }

    # Deliberately flip every held-out label to detect leakage: a model trained on them would learn nothing.
    flipped_labels = {
        gap_causes.LOST: gap_causes.SUSPENDED,
        gap_causes.SUSPENDED: gap_causes.LOST,
    }
    reviews = [
        review(
            review_id,
            f"{symbol}.SH",
            f"{date:%Y%m%d}",
            flipped_labels[finding] if int(symbol) % 2 else finding,
        )
        for review_id, ((symbol, date), finding) in enumerate(true_labels.items())
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("gaps"),
        published_bars=bars,
        raw_bars=raw_file("f", raw_rows),
        manifest_rows=lines(*exports),
        calendar_files=[
            {"file_name": "a", "body": json.dumps([f"{time:%Y%m%d}" for time in times])}
        ],
        gap_reviews=reviews,
    )
    actual = collect_rows(
        gap_cause(spark, data_dir), "symbol", "start_date", "predicted", "held_out"
    )
    assert actual == sorted(
        (*gap, finding, int(gap[0]) % 2 == 1) for gap, finding in true_labels.items()
    )


def test_latest_valid_review_within_gap_is_used_for_label_and_metrics(spark, folder):
    schema = "symbol string, exchange string, start_date date, end_date date, trading_days_without_bars bigint"
    gaps_df = spark.createDataFrame(
        [(symbol, "SH", day("2025-08-08"), day("2025-08-11"), 2) for symbol in "135"],
        schema,
    )
    gaps_df = gaps_df.withColumns(dict.fromkeys(gap_causes.FEATURES, lit(True)))
    reviews = [
        review(1, "1.SH", "20250811", "suspended"),
        review(2, "1.SH", "20250809", "lost"),
    ]
    reviews += [
        review(3, "3.SH", "20250808", "suspended"),
        review(4, "3.SH", "20250812", "lost"),
    ]
    reviews += [
        review(5, "3.SH", "2025-08-08", "lost"),
        review(6, "3.sh", "20250808", "lost"),
    ]
    reviews += [
        review(7, "3.SH", "20250808", "Lost"),
        review(8, "5.SH", "20250808", "unclear"),
    ]
    reviews += [review(9, None, None, None)]
    result = gap_causes.classify_gaps(
        gaps_df, make_df(spark, "gap_reviews", reviews), folder
    )
    assert collect_rows(result.rows, "symbol", "reviewed") == [
        ("1", "lost"),
        ("3", "suspended"),
        ("5", None),
    ]
    expected_metrics = {
        "gaps": 2,
        "lost_precision": 0.5,
        "lost_recall": 1,
        "suspended_precision": None,
        "suspended_recall": 0,
    }
    assert (
        result.summary
        == json.loads(Path(folder, "held_out.json").read_text())
        == expected_metrics
    )


def test_every_gap_is_classified_without_training_data(spark, awkward_dir):
    causes_df = gap_cause(spark, awkward_dir).dropna(subset=["predicted", "score"])
    gaps = collect_rows(
        causes_df,
        "symbol",
        "exchange",
        "start_date",
        "end_date",
        "trading_days_without_bars",
    )
    assert gaps == run_reference_sql(MISSING_INTERVALS_SQL, awkward_dir)[1]
