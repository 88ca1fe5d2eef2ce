"""Compare raw bars with the published snapshot to find what an overlay (upsert) would insert or update."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    expr,
    first,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    row_number,
    to_date,
    trunc,
    when,
    xxhash64,
)

from barloom.functions.codes import extract_exchange, is_canonical, extract_symbol
from barloom.functions.numbers import (
    SHARES_PER_LOT,
    nan_as_null,
    price_changed,
    integer_divide,
)
from barloom.functions.text import (
    all_matching_labels,
    any_rule_matches,
    first_matching_label,
)
from barloom.operators.ordered import latest, with_running_total, runs
from barloom.schemas import (
    ARRIVAL_ORDER,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    INSTRUMENT_KEY,
    PRICE_COLUMNS,
    PUBLIC_COLUMNS,
)
from barloom.session import materialize

# Inclusive ranges of the median source-to-published volume ratio, keyed by the verdict on the published unit.
UNIT_RATIO_RANGES = {
    "published_too_small": (50, 200),
    "published_too_large": (0.005, 0.02),
    "ok": (0.5, 2),
}

COUNTER_COLUMNS = [
    "incoming_rows",
    "rows_before",
    "rows_after",
    "rows_added",
    "deduplicated",
    "overlap_rows",
    "changed_overlap_rows",
]


def public_value_columns() -> list[Column]:
    """Return expressions that map the raw time and value columns to their public names and types."""
    return [
        col("trade_time").alias("timestamp"),
        *(nan_as_null(price).alias(price) for price in PRICE_COLUMNS),
        col("vol").alias("volume"),
        col("amount").cast("double").alias("turnover"),
    ]


def to_public_schema(raw_bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert raw rows to the public schema, passing through ``extra_columns``. Codes must be canonical."""
    return raw_bars.select(
        extract_symbol("ts_code").alias("symbol"),
        extract_exchange("ts_code").alias("exchange"),
        *public_value_columns(),
        *extra_columns,
    )


def select_valid_rows(raw_bars: DataFrame) -> DataFrame:
    """Return raw rows with a non-null time and a canonical code, in the public schema plus ``ARRIVAL_ORDER``."""
    return to_public_schema(
        raw_bars.where(isnotnull("trade_time") & is_canonical("ts_code")),
        *ARRIVAL_ORDER,
    )


def select_invalid_rows(raw_bars: DataFrame) -> DataFrame:
    """Return raw rows with a null time or an invalid code, along with the rejection ``reason``."""
    reason = first_matching_label(
        {
            "null_time": isnull("trade_time"),
            "invalid_code": ~is_canonical("ts_code").eqNullSafe(True),
        }
    )
    return raw_bars.withColumn("reason", reason).dropna(subset="reason")


def get_latest_incoming_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the latest version of each bar by arrival order, in the public schema."""
    return latest(select_valid_rows(raw_bars), BAR_KEY, ARRIVAL_ORDER).select(
        *PUBLIC_COLUMNS
    )


def join_bar_versions(
    published: DataFrame,
    incoming: DataFrame,
    how: str = "inner",
    values: Sequence[str] = BAR_VALUE_COLUMNS,
) -> DataFrame:
    """Join published and incoming bars on the bar key.

    Returns one row per bar with ``values`` as ``old_*`` and ``new_*``, the published row count as ``copies``, and
    ``is_incoming``. Both sides are deduplicated before the join (``incoming`` by the caller), so it reuses those two
    shuffles and cannot be skewed.
    """
    old_bars = published.groupBy(*BAR_KEY).agg(
        count("*").alias("copies"),
        *(first(name).alias(f"old_{name}") for name in values),
    )
    new_bars = incoming.selectExpr(
        *BAR_KEY, "true AS is_incoming", *(f"{name} AS new_{name}" for name in values)
    )
    return old_bars.join(new_bars.hint("merge"), BAR_KEY, how)


def _change_flags() -> dict[str, Column]:
    """Return a change flag per value column. A missing price does not count as a change, but a missing volume does."""

    def has_changed(name: str) -> Column:
        old = col(f"old_{name}")
        new = col(f"new_{name}")
        return ~old.eqNullSafe(new) if name == "volume" else price_changed(old, new)

    return {name: has_changed(name) for name in BAR_VALUE_COLUMNS}


def overlay_counters(published: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute ``COUNTER_COLUMNS`` for each instrument with incoming bars. Published duplicates count as rows."""
    overlap = expr("if(is_incoming, coalesce(copies, 0), 0)")
    return (
        join_bar_versions(published, incoming, "full")
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            count("is_incoming").alias("incoming_rows"),
            expr("coalesce(sum(copies), 0) AS rows_before"),
            count("*").alias("rows_after"),
            F.sum(overlap).alias("overlap_rows"),
            F.sum(
                when(any_rule_matches(_change_flags().values()), overlap).otherwise(0)
            ).alias("changed_overlap_rows"),
        )
        .where("incoming_rows > 0")
        .selectExpr(
            "*",
            "rows_after - rows_before AS rows_added",
            "rows_before + incoming_rows - rows_after AS deduplicated",
        )
        .select(*INSTRUMENT_KEY, *COUNTER_COLUMNS)
    )


def find_changed_bars(published: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the published bars that ``incoming`` would update, with the fields that differ."""
    change_flags = _change_flags()
    return (
        join_bar_versions(published, incoming)
        .where(any_rule_matches(change_flags.values()))
        .select(
            *BAR_KEY,
            all_matching_labels(change_flags).alias("changed_fields"),
            nan_as_null("old_close").alias("old_close"),
            "new_close",
            "old_volume",
            "new_volume",
        )
    )


def reconcile_days(published: DataFrame, incoming: DataFrame) -> DataFrame:
    """Check per instrument and day that the source and snapshot have the same timestamps and total volume."""
    verdict = first_matching_label(
        {
            "source_only": "published_rows = 0",
            "published_only": "source_rows = 0",
            "match": "shared_rows = greatest(source_rows, published_rows) AND source_volume = published_volume",
        },
        "differs",
    )
    return (
        join_bar_versions(published, incoming, "full")
        .groupBy(*INSTRUMENT_KEY, to_date("timestamp").alias("trade_date"))
        .agg(
            count("is_incoming").alias("source_rows"),
            count("copies").alias("published_rows"),
            expr("count(is_incoming, copies) AS shared_rows"),
            expr("coalesce(sum(new_volume), 0) AS source_volume"),
            expr("coalesce(sum(old_volume), 0) AS published_volume"),
        )
        .withColumn("verdict", verdict)
    )


def compute_provenance_runs(published: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Split each merged series into runs of consecutive bars with the same ``origin``: 'overlay' or 'earlier'."""
    origins = (
        published.selectExpr(*BAR_KEY, "false AS is_incoming")
        .unionByName(
            select_valid_rows(raw_bars).selectExpr(*BAR_KEY, "true AS is_incoming")
        )
        .groupBy(*BAR_KEY)
        .agg(F.max("is_incoming").alias("is_incoming"))
    )
    return runs(
        origins,
        INSTRUMENT_KEY,
        "timestamp",
        trunc(to_date("timestamp"), "week"),
        "is_incoming",
    ).selectExpr(
        *INSTRUMENT_KEY,
        "first AS first_timestamp",
        "last AS last_timestamp",
        "if(is_incoming, 'overlay', 'earlier') AS origin",
        "rows AS records",
    )


def check_volume_units(published: DataFrame, incoming: DataFrame) -> DataFrame:
    """Detect lot/share unit mismatches per instrument from the exact median ratio of source to published volume.

    The median is computed from a running count over distinct ratios, so no task holds all of an instrument's ratios.
    """
    ratio_counts = materialize(
        join_bar_versions(published, incoming, values=["volume"])
        .where("old_volume > 0 AND new_volume > 0")
        .groupBy(*INSTRUMENT_KEY, expr("new_volume / old_volume AS ratio"))
        .count()
    )
    verdict_rules = {
        verdict: col("median_ratio").between(*bounds)
        for verdict, bounds in UNIT_RATIO_RANGES.items()
    }
    return (
        with_running_total(
            ratio_counts,
            INSTRUMENT_KEY,
            ["ratio"],
            floor(log2("ratio") * 256),
            col("count"),
        )
        .where("before <= total div 2 AND before + count > (total - 1) div 2")
        .groupBy(*INSTRUMENT_KEY)
        .agg(F.max("total").alias("pairs"), avg("ratio").alias("median_ratio"))
        .withColumn("verdict", first_matching_label(verdict_rules, "unclear"))
    )


def plan_unit_repairs(unit_checks: DataFrame) -> DataFrame:
    """Return the instruments that ``check_volume_units`` flagged as mismatched, with their correction ``factor``."""
    verdict = col("verdict")
    factor = when(verdict == "published_too_small", SHARES_PER_LOT).when(
        verdict == "published_too_large", 1 / SHARES_PER_LOT
    )
    return unit_checks.withColumn("factor", factor).dropna(subset="factor")


def rescale_volume(bars: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return the bars of the instruments in ``repairs``, with volume rescaled as integers, rounding half to even."""
    volume = when(col("factor") > 1, col("volume") * SHARES_PER_LOT).otherwise(
        integer_divide(bround("volume", -2), SHARES_PER_LOT)
    )
    return (
        bars.join(repairs, INSTRUMENT_KEY)
        .withColumn("volume", volume)
        .select(*PUBLIC_COLUMNS)
    )


def sample_for_audit(
    published: DataFrame, incoming: DataFrame, per_instrument: int = 5, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of the bars in both inputs, with their published and source values.

    Selects the bars with the smallest hashes in two stages: first per instrument and week, then per instrument.
    """
    instrument_window = Window.partitionBy(*INSTRUMENT_KEY)
    week_window = Window.partitionBy(*INSTRUMENT_KEY, "week")
    return (
        join_bar_versions(published, incoming)
        .withColumns(
            {
                "week": trunc(to_date("timestamp"), "week"),
                "lot": xxhash64(lit(seed), *BAR_KEY),
            }
        )
        .withColumns(
            {
                "place": row_number().over(week_window.orderBy("lot", "timestamp")),
                "size": count("*").over(week_window),
            }
        )
        .where(col("place") <= per_instrument)
        .select(
            *BAR_KEY,
            F.sum(when(col("place") == 1, col("size")))
            .over(instrument_window)
            .alias("candidates"),
            nan_as_null("old_close").alias("published_close"),
            col("new_close").alias("source_close"),
            col("old_volume").alias("published_volume"),
            col("new_volume").alias("source_volume"),
            row_number()
            .over(instrument_window.orderBy("lot", "timestamp"))
            .alias("draw"),
        )
        .where(col("draw") <= per_instrument)
        .drop("draw")
    )
