"""The layout-independent interface for reading and updating published bars."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    raise_error,
    sha2,
    to_json,
    when,
)

from barloom.functions.numbers import nan_as_null
from barloom.functions.text import isin_large_list, matches
from barloom.operators.bundles import VERSION_ORDER, explode_bundles
from barloom.operators.ordered import latest
from barloom.schemas import (
    BAR_KEY,
    INSTRUMENT_KEY,
    PRICE_COLUMNS,
    PUBLIC_COLUMNS,
    PUBLIC_SCHEMA,
    to_arrow_schema,
)
from barloom.session import broadcast_if_small, few_values, materialize

FILE_SCHEMA = to_arrow_schema(PUBLIC_SCHEMA, required=BAR_KEY)

_SAFE_NAMES_PATTERN = "[A-Za-z0-9][A-Za-z0-9_.-]{0,63}/[A-Za-z0-9][A-Za-z0-9_.-]{0,63}"


def instrument_path_segments(fallback_exchange: str) -> tuple[Column, Column]:
    """Return the exchange and symbol as path segments, or ``fallback_exchange`` and a hash if they aren't path-safe."""
    is_path_safe = matches(concat("exchange", lit("/"), "symbol"), _SAFE_NAMES_PATTERN)
    digest = sha2(to_json(array("exchange", "symbol")), 256)
    exchange = when(is_path_safe, col("exchange")).otherwise(fallback_exchange)
    return exchange, when(is_path_safe, col("symbol")).otherwise(digest)


def prepare_for_storage(bars: DataFrame) -> DataFrame:
    """Replace NaN prices and turnover with null, and fail on null keys."""
    null_key_error = raise_error("symbol, exchange and timestamp must not be null")
    # These placeholders are never reached. They make the key columns non-nullable in the written schema.
    placeholders = {
        "symbol": lit(""),
        "exchange": lit(""),
        "timestamp": expr("TIMESTAMP_NTZ '1970-01-01'"),
    }
    keys = {
        name: coalesce(name, null_key_error, placeholder)
        for name, placeholder in placeholders.items()
    }
    return bars.withColumns(
        keys | {name: nan_as_null(name) for name in (*PRICE_COLUMNS, "turnover")}
    )


@dataclass(frozen=True)
class StoredBars(ABC):
    """Base class for a ``folder`` of bars in the public schema. Reads never modify the folder.

    Changes are first staged, invisible to readers, and then published. Layouts without releases support only one
    writer at a time.
    """

    spark: SparkSession
    folder: str

    @abstractmethod
    def read(self, columns: Sequence[str] = PUBLIC_COLUMNS) -> DataFrame:
        """Read all bars. ``columns`` must include the bar key.

        When tasks open the files directly, a later ``select`` is not pushed down, so request only the columns needed.
        """

    @abstractmethod
    def read_touched(self, keys: DataFrame) -> DataFrame:
        """Read the files or partitions that ``keys`` belong to, covering at least their full instrument-days."""

    @abstractmethod
    def data_files(self) -> DataFrame:
        """List the relative ``path`` and ``size_bytes`` of each data file."""

    @abstractmethod
    def stored_rows(self, columns: Sequence[str] = PUBLIC_COLUMNS) -> DataFrame:
        """Read the rows of all single-instrument files, with their ``file_path`` and ``row_no``."""

    @abstractmethod
    def stage_upsert(self, incoming: DataFrame) -> StoredBars:
        """Stage an upsert by bar key. ``incoming`` must be deduplicated and materialized."""

    @abstractmethod
    def stage_series(self, bars: DataFrame) -> StoredBars:
        """Stage the full series of some instruments. ``bars`` must be deduplicated and may be derived from ``read``."""

    @abstractmethod
    def publish(self) -> StoredBars:
        """Make the staged changes visible to readers."""

    @property
    def release_no(self) -> int | None:
        """The release number, or None if the layout has no releases."""
        return None

    def pinned(self) -> StoredBars:
        """Return a view of the current state, isolated from later changes if the layout supports it."""
        return self

    def read_days(self, keys: DataFrame) -> DataFrame:
        """Read at least the bars of the instrument-days in ``keys``, opening as few files as the layout allows."""
        return self.read_touched(keys)

    def stage_versions(self, rows: DataFrame, order: Sequence[str]) -> StoredBars:
        """Stage each bar's latest row by ``order``, as in ``stage_series``. One task may get an entire instrument."""
        return self.stage_series(latest(rows, BAR_KEY, order).select(PUBLIC_COLUMNS))

    def stage_bundles(self, bundles: DataFrame) -> StoredBars:
        """Stage the latest version of each bar in ``bundles``. See ``barloom.operators.bundles`` for the format."""
        return self.stage_versions(explode_bundles(bundles), VERSION_ORDER)

    def upsert(self, incoming: DataFrame) -> None:
        """Upsert already deduplicated ``incoming`` bars by key and publish. Only the affected files are rewritten."""
        self.stage_upsert(materialize(incoming)).publish()

    def upsert_recent(self, incoming: DataFrame) -> None:
        """Like ``upsert``, but intended for small, frequent batches."""
        self.upsert(incoming)

    def read_instruments(
        self, instruments: DataFrame, columns: Sequence[str] = PUBLIC_COLUMNS
    ) -> DataFrame:
        """Read all rows of ``instruments``. Unless there are very many, Spark skips the files of other symbols."""
        instruments = materialize(instruments.select(*INSTRUMENT_KEY))
        bars = self.read(columns)
        if (symbols := few_values(instruments, "symbol")) is not None:
            bars = bars.where(isin_large_list("symbol", symbols))
        return bars.join(broadcast_if_small(instruments), INSTRUMENT_KEY, "left_semi")

    def row_counts(self, instruments: DataFrame) -> DataFrame:
        """Count the stored ``records`` for each of ``instruments``, omitting those that have none."""
        return (
            self.read_instruments(instruments, BAR_KEY)
            .groupBy(*INSTRUMENT_KEY)
            .agg(count("*").alias("records"))
        )
