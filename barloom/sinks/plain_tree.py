"""Bar storage in the plain ``EXCHANGE/SYMBOL.parquet`` layout, for readers that don't support release manifests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    size,
    when,
)

from barloom.operators.ordered import latest
from barloom.schemas import (
    INSTRUMENT_KEY,
    PUBLIC_COLUMNS,
    PUBLIC_SCHEMA,
    SCHEMA_VERSION,
    select_schema,
)
from barloom.session import few_values, materialize
from barloom.sinks.files import (
    FILE_KEY,
    Encoder,
    repartition_by_file,
    commit_drafts,
    stage_files,
    parquet_encoder,
)
from barloom.sinks.manifest import HISTORY, RECENT
from barloom.sinks.stored_bars import (
    FILE_SCHEMA,
    StoredBars,
    instrument_path_segments,
    prepare_for_storage,
)
from barloom.sources.folders import (
    FOOTER,
    FileSource,
    describe_files,
    relative_input_path,
    batched_listing,
)
from barloom.sources.listed_parquet import exceeds_file_threshold, with_file_rows
from barloom.storage import list_subfolders

# Public files are written once and downloaded often, so they use a higher compression level than working files.
PUBLIC_ZSTD_LEVEL = 7


def instrument_file_path() -> Column:
    """Return a column with the relative path of each instrument's Parquet file."""
    exchange, symbol = instrument_path_segments("other")
    return concat(exchange, lit("/"), symbol, lit(".parquet"))


def public_parquet_encoder(
    zstd_level: int = PUBLIC_ZSTD_LEVEL, footer: Mapping[str, str] | None = None
) -> Encoder:
    """Return a Parquet encoder for the public schema that records the schema version in the file footer."""
    footer = {"dataset_schema_version": str(SCHEMA_VERSION), **(footer or {})}
    return parquet_encoder(
        FILE_SCHEMA, footer, compression_level=zstd_level, use_dictionary=INSTRUMENT_KEY
    )


@dataclass(frozen=True)
class PlainTree(StoredBars):
    """A store with one file per instrument at a stable path. Updates are atomic per file, but not across files."""

    drafts: DataFrame | None = None

    def exchange_folders(self) -> list[str]:
        return [
            name
            for name in list_subfolders(self.folder)
            if name not in (HISTORY, RECENT) and name[0] not in "._"
        ]

    def read(self, columns: Sequence[str] = PUBLIC_COLUMNS) -> DataFrame:
        return self._scan(self.exchange_folders()).select(*columns)

    def read_touched(self, keys: DataFrame) -> DataFrame:
        """Read the instruments' files in full. Fail if a file is missing a column, as rewriting it would lose data."""
        paths = (
            keys.select(*INSTRUMENT_KEY)
            .distinct()
            .select(instrument_file_path().alias("path"))
        )
        missing_cols = array_except(
            lit(PUBLIC_COLUMNS), coalesce("column_names", array())
        )
        schema_check = when(
            size(missing_cols) > 0,
            raise_error(concat_ws(" ", "path", lit("lacks"), missing_cols)),
        )
        files = describe_files(paths, self.folder, FOOTER).select(
            schema_check.otherwise(col("path")).alias("path")
        )
        if (existing_paths := few_values(files, "path")) is not None:
            return self._scan(existing_paths)
        return self.read().join(
            files, instrument_file_path() == col("path"), "left_semi"
        )

    def data_files(self) -> DataFrame:
        source = FileSource(self.spark, self.folder).under(*self.exchange_folders())
        return source.where(col("path").endswith(".parquet")).read()

    def stored_rows(self, columns: Sequence[str] = PUBLIC_COLUMNS) -> DataFrame:
        # Skip empty and hidden files, as Spark's reader does.
        files = materialize(
            self.data_files().where("size_bytes > 0 AND NOT path RLIKE '/[_.]'")
        )
        if exceeds_file_threshold(files.count()):
            rows = with_file_rows(
                files, self.folder, select_schema(PUBLIC_SCHEMA, columns)
            )
            return rows.select(*columns, col("path").alias("file_path"), "row_no")
        origin_cols = relative_input_path(self.folder).alias("file_path"), col(
            "_metadata.row_index"
        ).alias("row_no")
        return self._scan(self.exchange_folders()).select(*columns, *origin_cols)

    def stage_upsert(self, incoming: DataFrame) -> PlainTree:
        existing = self.read_touched(incoming).withColumn("is_new", lit(False))
        combined = self._by_file(
            existing.unionByName(incoming.withColumn("is_new", lit(True)))
        )
        return self._stage(latest(combined, [*FILE_KEY, "timestamp"], ["is_new"]))

    def stage_series(self, bars: DataFrame) -> PlainTree:
        return self._stage(self._by_file(bars))

    def publish(self) -> PlainTree:
        commit_drafts(self.drafts, self.folder)
        return replace(self, drafts=None)

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(PUBLIC_SCHEMA).options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        with batched_listing(self.spark):
            return reader.parquet(*(f"{self.folder}/{path}" for path in paths))

    def _by_file(self, bars: DataFrame) -> DataFrame:
        return repartition_by_file(
            prepare_for_storage(bars).withColumn("path", instrument_file_path())
        )

    def _stage(self, rows: DataFrame) -> PlainTree:
        return replace(
            self,
            drafts=materialize(
                stage_files(rows, self.folder, public_parquet_encoder(), ["timestamp"])
            ),
        )
