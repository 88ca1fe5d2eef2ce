"""Deterministic per-row random numbers that are reproducible across task retries and query engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat, conv, lit, log, sha2, substring

DRAW_RANGE = 1 << 32


def seeded_draws(seed: int, key_column: str, count: int = 4) -> Column:
    """Return the first ``count`` unsigned 32-bit words of the SHA-256 of ``SEED:KEY``, or nulls for a null key."""
    digest = sha2(concat(lit(f"{seed}:"), col(key_column).cast("string")), 256)
    return array(
        *(
            conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
            for i in range(count)
        )
    )


def gumbel_noise(seed: int, key_column: str) -> Column:
    """Return a standard Gumbel variate derived from the first value of ``seeded_draws``."""
    return -log(-log((seeded_draws(seed, key_column, 1)[0] + 0.5) / DRAW_RANGE))
