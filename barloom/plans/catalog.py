"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barloom.plans import (
    bars,
    builds,
    checks,
    coverage,
    exports,
    overlays,
    raw_files,
    responses,
    streams,
    universe,
)

QUERY_MODULES = (
    universe,
    responses,
    raw_files,
    bars,
    coverage,
    checks,
    overlays,
    builds,
    exports,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in ``QUERY_MODULES`` with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }
