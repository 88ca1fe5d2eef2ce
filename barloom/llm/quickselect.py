"""Distributed quickselect: find the k-th smallest row of a table without sorting or shuffling it."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, lit, xxhash64

# Each iteration keeps about 1/16 of the candidate rows, so a trillion rows take about ten iterations.
PIVOTS = 32


def compare_key(key_cols: Sequence[str], op: str, values: Sequence[int]) -> Column:
    """Compare the integer columns ``key_cols`` lexicographically to ``values`` using an operator such as '<='."""
    columns = ", ".join(f"bigint(`{name}`) AS `{name}`" for name in key_cols)
    literals = ", ".join(
        f"{value}L AS `{name}`" for name, value in zip(key_cols, values)
    )
    return expr(f"struct({columns}) {op} struct({literals})")


def select_kth_smallest(
    df: DataFrame, key_cols: Sequence[str], k: int, num_pivots: int = PIVOTS
) -> tuple[int, ...]:
    """Return the ``k``-th smallest key (1-based) of ``df``, ordered by the non-null integer columns ``key_cols``.

    Each iteration samples random pivots from the candidate rows, counts exactly how many candidates are less than and
    equal to each pivot, and narrows the search to the interval containing rank ``k``. Only pivots and counts are
    collected to the driver. Duplicate keys are resolved together, however many there are. Every iteration scans
    ``df``, so materialize it first.
    """
    candidates = df = df.select(*key_cols)
    lower_bound = upper_bound = lit(True)
    for iteration in count():
        pivots = sorted(
            set(
                map(
                    tuple,
                    candidates.orderBy(xxhash64(lit(iteration), *key_cols)).take(
                        num_pivots
                    ),
                )
            )
        )
        if k < 1 or not pivots:
            raise ValueError("there is no row in that place")
        counts = candidates.select(
            *(
                count_if(compare_key(key_cols, op, pivot))
                for pivot in pivots
                for op in "<="
            )
        ).first()
        num_skipped = 0
        for pivot, num_less, num_equal in zip(pivots, counts[::2], counts[1::2]):
            if k <= num_less:
                upper_bound = compare_key(key_cols, "<", pivot)
                break
            if k <= num_less + num_equal:
                return pivot
            lower_bound = compare_key(key_cols, ">", pivot)
            num_skipped = num_less + num_equal
        candidates = df.where(lower_bound & upper_bound)
        k = k - num_skipped
