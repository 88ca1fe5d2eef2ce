"""Per-instrument anomaly scoring of bars, to detect bad ticks that pass the fixed validation rules.

The model is the median and interquartile range (IQR) of a few features per instrument; both are robust to the bad
ticks themselves. A bar's score is its distance from the medians, scaled by the IQRs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, greatest, lag, lead, least, lit

from barloom.operators.bars import deduplicate_bars_by_day, nullify_non_finite
from barloom.schemas import BAR_KEY, INSTRUMENT_KEY, INSTRUMENT_DAY_KEY, PRICE_COLUMNS
from barloom.session import broadcast_if_small, materialize


class BarFeature(NamedTuple):
    """A log-scale bar feature, with bounds on its spread for instruments with near-constant or very few bars."""

    sql: str
    least_spread: float
    greatest_spread: float


BAR_FEATURES = {
    "level": BarFeature("ln(close)", 0.02, 0.25),
    "width": BarFeature(
        "ln(greatest(open, high, low, close)) - ln(least(open, high, low, close))",
        0.005,
        0.05,
    ),
    "price_paid": BarFeature("ln(turnover) - ln(volume) - ln(close)", 0.1, 5.0),
}
# Histogram bin width for the log-scale features, equivalent to 0.1%.
BIN_WIDTH = 0.001


def _with_features(bars: DataFrame) -> DataFrame:
    valid_bars = nullify_non_finite(deduplicate_bars_by_day(bars)).where(
        " AND ".join(f"{price} > 0" for price in PRICE_COLUMNS)
    )
    return valid_bars.selectExpr(
        "*", *(f"{feature.sql} AS {name}" for name, feature in BAR_FEATURES.items())
    )


def fit_baselines(bars: DataFrame) -> DataFrame:
    """Compute the ``*_centre`` (median) and ``*_spread`` (clamped IQR) of each feature per instrument.

    Quartiles are computed from histograms. Their size is bounded by the price range rather than the number of
    bars, and unlike a quantile sketch they don't depend on row order.
    """
    bin_exprs = ", ".join(
        f"'{name}', rint({name} / {BIN_WIDTH}D)" for name in BAR_FEATURES
    )
    quartiles = (
        _with_features(bars)
        .selectExpr(
            *INSTRUMENT_KEY, f"stack({len(BAR_FEATURES)}, {bin_exprs}) AS (trait, step)"
        )
        .groupBy(*INSTRUMENT_KEY, "trait", "step")
        .count()
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            *(
                expr(
                    f"percentile(step, array(0.25, 0.5, 0.75), count) FILTER (WHERE trait = '{name}') AS {name}"
                )
                for name in BAR_FEATURES
            )
        )
    )
    baseline_columns: dict[str, Column] = {}
    for name, feature in BAR_FEATURES.items():
        q1, median, q3 = (col(name)[index] * BIN_WIDTH for index in range(3))
        baseline_columns[f"{name}_centre"] = median
        spread = greatest(q3 - q1, lit(feature.least_spread))
        baseline_columns[f"{name}_spread"] = least(spread, lit(feature.greatest_spread))
    return materialize(quartiles.withColumns(baseline_columns).drop(*BAR_FEATURES))


def score_bars(bars: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute the anomaly ``score`` of every bar with four finite, positive prices, for instruments in ``baselines``.

    In addition to the features, the score measures how far the close spikes above or below both adjacent bars of the
    same day. This detects ticks that are outliers within their day but normal over a long history.
    """
    day_window = Window.partitionBy(*INSTRUMENT_DAY_KEY).orderBy("timestamp")
    distances = [f"({name} - {name}_centre) / {name}_spread" for name in BAR_FEATURES]
    distances.append(
        "greatest(level - greatest(before, after), least(before, after) - level, 0) / (4 * width_spread)"
    )
    sum_of_squares = " + ".join(
        f"coalesce(pow({distance}, 2), 0)" for distance in distances
    )
    return (
        _with_features(bars)
        .withColumns(
            {
                "before": lag("level").over(day_window),
                "after": lead("level").over(day_window),
            }
        )
        .join(broadcast_if_small(baselines), INSTRUMENT_KEY)
        .selectExpr(*BAR_KEY, "close", f"sqrt({sum_of_squares}) AS score")
    )
