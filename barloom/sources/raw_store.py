"""The raw store of exported Parquet files and their receipts, backed by a folder or by tables that describe one."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    create_map,
    expr,
    lit,
    zip_with,
)

from barloom.functions.paths import LEGACY_ROOT, RAW_ROOT
from barloom.functions.text import string_array
from barloom.schemas import RAW_SCHEMA, TABLE_SCHEMAS, to_arrow_schema, column_types
from barloom.session import broadcast_if_small, few_values, materialize
from barloom.sources.folders import (
    FOOTER,
    TEXT,
    FileSource,
    convert_parquet_files,
    describe_files,
    relative_input_path,
    batched_listing,
)
from barloom.sources.listed_parquet import exceeds_file_threshold, with_file_rows
from barloom.storage import exists, make_folder, qualify_path

FILE_SCHEMA = to_arrow_schema(RAW_SCHEMA)

# External writers use different types, such as nanosecond timestamps. Their amounts may be fractional, and turnover
# preserves the fractions.
_EXTERNAL_RAW_SCHEMA = RAW_SCHEMA.replace("amount bigint", "amount double")


@dataclass(frozen=True)
class StoreContents:
    """A store's ``files``, ``bars`` and ``receipts``, in the ``store_files``, ``raw_bars`` and ``receipts`` schemas.

    ``row_counts`` has the ``path`` and ``file_rows`` of each file. ``is_archived`` flags files that exist only as
    table rows. Bars are loaded lazily.
    """

    files: DataFrame
    receipts: DataFrame
    row_counts: DataFrame
    open_bars: Callable[[], DataFrame]

    @cached_property
    def bars(self) -> DataFrame:
        return self.open_bars()

    @classmethod
    def of_tables(
        cls, files: DataFrame, bars: DataFrame, receipts: DataFrame
    ) -> StoreContents:
        bar_counts = bars.groupBy(col("file_path").alias("path")).count()
        row_counts = files.join(bar_counts, "path", "left").selectExpr(
            "path", "coalesce(count, 0) AS file_rows"
        )
        return cls(
            files.withColumn("is_archived", lit(True)),
            receipts,
            row_counts,
            lambda: bars,
        )

    @classmethod
    def of_files(cls, source: FileSource) -> StoreContents:
        """Load the files under a store's raw or legacy root. Only footers are read eagerly; receipts are lazy."""
        file_metadata = materialize(source.read(FOOTER)).withColumn(
            "content", lit(None).cast("string")
        )
        raw_files = file_metadata.where(
            f"startswith(path, '{RAW_ROOT}/') AND endswith(path, '.parquet')"
        )
        receipts = describe_files(
            file_metadata.where("endswith(path, '_complete.json')"), source.root, TEXT
        )

        return cls(
            file_metadata.selectExpr(
                *column_types(TABLE_SCHEMAS["store_files"]), "false AS is_archived"
            ),
            receipts.selectExpr("path", "modified_at AS written_at", "content AS body"),
            file_metadata.select("path", "file_rows"),
            lambda: _read_bars(raw_files, source),
        )

    def _where_path(self, predicate: Callable[[Column], Column]) -> StoreContents:
        """Filter the files, bars and receipts to those whose path satisfies ``predicate``."""
        path_filter = predicate(col("path"))
        return StoreContents(
            self.files.where(path_filter),
            self.receipts.where(path_filter),
            self.row_counts.where(path_filter),
            lambda: self.bars.where(predicate(col("file_path"))),
        )

    def of_asset(self, asset: str) -> StoreContents:
        return self._where_path(lambda path: path.startswith(f"{RAW_ROOT}/{asset}/"))

    def of_range(self, label: str) -> StoreContents:
        return self._where_path(lambda path: path.contains(label))

    def updated_with(self, updates: StoreContents) -> StoreContents:
        """Return these contents with the files in ``updates`` upserted by path."""
        replaced_paths = broadcast_if_small(
            updates.files.selectExpr("path AS replaced_path")
        )

        def upsert(
            existing_df: DataFrame, updates_df: DataFrame, join_key: str = "path"
        ) -> DataFrame:
            return existing_df.join(
                replaced_paths, col(join_key) == col("replaced_path"), "left_anti"
            ).unionByName(updates_df)

        return StoreContents(
            upsert(self.files, updates.files),
            upsert(self.receipts, updates.receipts),
            upsert(self.row_counts, updates.row_counts),
            lambda: upsert(self.bars, updates.bars, "file_path"),
        )


@dataclass(frozen=True)
class RawStore:
    """A store folder with the layout described in ``barloom.functions.paths``.

    ``archive`` holds older files of the same store that are kept as tables rather than in the folder. It is
    read-only; a file in the folder takes precedence over an archived file with the same path.
    """

    spark: SparkSession
    root: str
    archive: StoreContents | None = None

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> RawStore:
        """Return the store at ``root``, creating an empty one if it doesn't exist."""
        store = cls(spark, root)
        make_folder(store.raw_folder)
        return store

    @property
    def raw_folder(self) -> str:
        return f"{self.root}/{RAW_ROOT}"

    def scan(self) -> DataFrame:
        """Read the folder's raw files without inspecting them first. Use for folders written only by exports."""
        if not exists(self.raw_folder):
            return self.spark.createDataFrame([], TABLE_SCHEMAS["raw_bars"])
        return _scan_bars(self.spark, self.root, [RAW_ROOT])

    def contents(
        self,
        asset: str | None = None,
        *,
        only: DataFrame | None = None,
        with_legacy: bool = False,
    ) -> StoreContents:
        """Return the current contents for one ``asset`` or all assets. Other assets' files aren't listed or opened.

        If ``only`` is given, those paths are looked up directly instead of listing the folder. The folder's legacy
        copies are skipped unless ``with_legacy`` is set.
        """
        archive = (
            self.archive
            if self.archive is None or asset is None
            else self.archive.of_asset(asset)
        )
        if archive is not None and not exists(self.root):
            return archive
        folders = [
            RAW_ROOT if asset is None else f"{RAW_ROOT}/{asset}",
            *([LEGACY_ROOT] if with_legacy else []),
        ]
        folder_contents = StoreContents.of_files(
            FileSource(self.spark, self.root).under(*folders).among(only)
        )
        return (
            folder_contents
            if archive is None
            else archive.updated_with(folder_contents)
        )


def _is_spark_readable() -> Column:
    """Check that Spark's built-in reader supports a file: it isn't corrupt or hidden and has the expected types."""
    expected_types = create_map(
        *(lit(item) for field in FILE_SCHEMA for item in (field.name, str(field.type)))
    )
    type_matches = zip_with(
        "column_names",
        "column_types",
        lambda name, dtype: coalesce(expected_types[name], dtype) == dtype,
    )
    return coalesce(array_min(type_matches), lit(False)) & ~col("path").rlike("/[_.]")


def _read_bars(files: DataFrame, source: FileSource) -> DataFrame:
    """Read the rows of the raw ``files`` listed by ``source``, with ``amount`` as a double.

    Spark scans the compatible files, regardless of what else is in their folders, and only the incompatible ones are
    converted in Python. Large listings, and selections with too many paths to collect, are read by the tasks that
    hold the paths, so the paths are never collected on the driver.
    """
    spark = source.spark
    root = source.root
    compatible = files.where(_is_spark_readable())
    incompatible = files.where(~_is_spark_readable())
    incompatible_paths = few_values(incompatible, "path")
    if source.paths is None and exceeds_file_threshold(compatible.count()):
        bars = _read_listed_bars(compatible, root)
    elif (
        source.paths is None
        and not source.conditions
        and incompatible_paths is not None
    ):
        folders = [
            folder
            for folder in source.folders
            if folder.startswith(RAW_ROOT) and exists(f"{root}/{folder}")
        ]
        bars = _scan_bars(spark, root, folders)
        bars = (
            bars.where(
                ~array_contains(string_array(incompatible_paths), col("file_path"))
            )
            if incompatible_paths
            else bars
        )
    elif (compatible_paths := few_values(compatible, "path")) is not None:
        bars = _scan_bars(spark, root, compatible_paths)
    else:
        return convert_parquet_files(
            files.where("file_rows > 0"), root, _EXTERNAL_RAW_SCHEMA
        )
    bars = bars.withColumn("amount", col("amount").cast("double"))
    if incompatible_paths == []:
        return bars
    return bars.unionByName(
        convert_parquet_files(
            incompatible.where("file_rows > 0"), root, _EXTERNAL_RAW_SCHEMA
        )
    )


def _read_listed_bars(files: DataFrame, root: str) -> DataFrame:
    """Like ``_scan_bars``, for a listing of compatible files. Truncates mtimes to milliseconds to match Spark."""
    written_at = "modified_at - make_dt_interval(0, 0, 0, extract(SECOND FROM modified_at) % 0.001) AS written_at"
    bars = with_file_rows(
        files.selectExpr("path", "size_bytes", written_at), root, RAW_SCHEMA
    )
    return bars.select(
        *FILE_SCHEMA.names, col("path").alias("file_path"), "row_no", "written_at"
    )


def _scan_bars(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Scan the raw files at or under ``paths`` in ``root``, adding each row's file path, row index and file mtime."""
    reader = spark.read.schema(RAW_SCHEMA).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    with batched_listing(spark):
        bars = reader.parquet(
            *(re.sub(r"[][*?{}\\]", r"\\\g<0>", f"{root}/{path}") for path in paths)
        )
    return bars.select(
        "*",
        relative_input_path(root).alias("file_path"),
        col("_metadata.row_index").alias("row_no"),
        expr(
            "convert_timezone('UTC', CAST(_metadata.file_modification_time AS timestamp_ntz)) AS written_at"
        ),
    )
