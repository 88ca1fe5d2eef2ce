"""The published snapshot: partitioned Parquet, written and read by Spark and versioned by a release manifest.

::

    RELEASE.json, releases/NUMBER.json
    history/edition=EDITION/quarter=2025-07-01/market=SH/code=600000/part-*.parquet
    recent/edition=EDITION/day=2025-09-05/part-*.parquet

Each write is a single job that creates a new edition, which is invisible to readers until a manifest references it.
Every file contains all public columns, sorted by timestamp within each instrument.

The *history* tier has one file per instrument and quarter, or per instrument if the snapshot is not ``partitioned``.
Updates are copy-on-write: the affected partitions are rewritten, and the latest edition of each partition is live.
The *recent* tier holds appended batches, partitioned by day, which take precedence over history on read. A batch
therefore writes only its own bars until ``settle`` compacts it into history.

The number of history files grows with the number of instruments, so the driver does no per-file work: tasks write
and commit the files and, unless there are only a few, also list, prune and open them.

A single suspended instrument can keep an entire edition referenced. ``repack`` copies such remaining live partitions
to a new edition, so the number of files to list and retain doesn't grow with the number of updates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lag,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    to_date,
    trunc,
    when,
    xxhash64,
)

from barloom.functions.text import isin_large_list
from barloom.operators.bars import distinct_bars
from barloom.operators.bundles import get_latest_versions
from barloom.operators.ordered import CROWDED_ROWS, find_skewed_keys, latest
from barloom.schemas import (
    BAR_KEY,
    INSTRUMENT_KEY,
    PUBLIC_COLUMNS,
    PUBLIC_SCHEMA,
    SCHEMA_VERSION,
    select_schema,
)
from barloom.session import (
    batches_by_row_count,
    broadcast_if_small,
    repartition_by_path,
    get_file_parallelism,
    materialize,
)
from barloom.sinks.editions import LATEST_POINTER_FILE, format_timestamp
from barloom.sinks.files import ROW_GROUP_ROWS, Encoder, fill_folder, parquet_encoder
from barloom.sinks.manifest import (
    HISTORY,
    RECENT,
    ZSTD_LEVEL,
    ConcurrentRelease,
    Edition,
    Manifest,
)
from barloom.sinks.plain_tree import PlainTree
from barloom.sinks.stored_bars import (
    FILE_SCHEMA,
    StoredBars,
    instrument_path_segments,
    prepare_for_storage,
)
from barloom.sources.folders import FileSource, relative_input_path, batched_listing
from barloom.sources.listed_parquet import exceeds_file_threshold, with_file_rows
from barloom.storage import exists, write_text

# Compact the recent tier at this many batches: about once per trading session, at one batch per minute.
RECENT_BATCHES = 240
# Also compact at this many bars, so that a backlog doesn't stay in the recent tier, which every read has to join.
RECENT_BARS = 5_000_000
# Repack an edition when its ratio of live files drops below this. At 0.5, it never copies more files than it frees.
MIN_LIVE_RATIO = 0.5
# Maximum attempts to publish a batch or a compaction that conflicts with concurrent writers.
MAX_PUBLISH_ATTEMPTS = 10

# Market partition for instruments whose names are not path-safe. No safe name starts with an underscore.
_OTHER_MARKET = "_other"
_PARTITION_SCHEMAS = {
    HISTORY: "edition string, market string, code string",
    RECENT: "edition string, day date",
}
_VERSION_METADATA = {"dataset_schema_version": SCHEMA_VERSION}
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": ROW_GROUP_ROWS,
    "maxRecordsPerFile": 0,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    # Stop Hadoop from writing a checksum file next to each data file on mounted filesystems.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def _with_latest_flag(files: DataFrame) -> DataFrame:
    path_pattern = f"{HISTORY}/edition=([^/]+)/(.+)/[^/]+$"
    edition = regexp_extract("path", path_pattern, 1)
    latest_edition = F.max(edition).over(
        Window.partitionBy(regexp_replace("path", path_pattern, "$2"))
    )
    return files.withColumn("is_newest", edition == latest_edition)


def drop_superseded_files(files: DataFrame) -> DataFrame:
    """Drop history files whose partition also appears in a newer edition in ``files``."""
    return _with_latest_flag(files).where("is_newest").drop("is_newest")


def _retry_on_conflict(publish_fn: Callable[[], None]) -> None:
    """Call ``publish_fn``, retrying on write conflicts. Each attempt must start from the current live release."""
    for _ in range(MAX_PUBLISH_ATTEMPTS - 1):
        with suppress(ConcurrentRelease):
            return publish_fn()
    return publish_fn()


def _truncate_to_quarter(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "quarter")


def _deduplicate_if_skewed(published: DataFrame) -> DataFrame:
    """Deduplicate ``published`` in a separate shuffle if any instrument-quarter is skewed.

    The skew check reads only key columns. Without skew, the task that writes each file can drop its duplicates.
    """
    quarters = published.select(
        *INSTRUMENT_KEY, _truncate_to_quarter("timestamp").alias("quarter")
    )
    return (
        published
        if find_skewed_keys(quarters, quarters.columns, CROWDED_ROWS).isEmpty()
        else distinct_bars(published)
    )


def _with_instrument_from_path(history: DataFrame) -> DataFrame:
    """Derive ``symbol`` and ``exchange`` from the partition columns, so that filters on them prune partitions."""
    is_other = col("market") == _OTHER_MARKET
    path_safe_rows = history.where(~is_other).withColumns(
        {"symbol": col("code"), "exchange": col("market")}
    )
    return path_safe_rows.union(history.where(is_other))


def _list_written_files(
    spark: SparkSession, folder: str, editions: list[str]
) -> DataFrame:
    is_data_file = col("path").endswith(".parquet") & ~col("path").rlike("/[_.]")
    return FileSource(spark, folder).under(*editions).where(is_data_file).read()


def _list_live_files(
    spark: SparkSession, folder: str, editions: list[str]
) -> DataFrame:
    return drop_superseded_files(_list_written_files(spark, folder, editions))


# Editions are immutable, so the file listing can be cached for later batches and queries on the same editions.
@lru_cache(maxsize=8)
def _scan(
    spark: SparkSession,
    folder: str,
    tier: str,
    editions: tuple[Edition, ...],
    columns: str,
) -> DataFrame:
    reader = spark.read.schema(f"{PUBLIC_SCHEMA}, {columns}")
    if not editions:
        return reader.parquet()
    with batched_listing(spark):
        return reader.option("basePath", f"{folder}/{tier}").parquet(
            *(f"{folder}/{e.folder}" for e in editions)
        )


@lru_cache(maxsize=8)
def _get_latest_editions(
    spark: SparkSession, folder: str, history: tuple[Edition, ...]
) -> DataFrame:
    """Return the latest ``edition`` of each history ``partition``, with its file's ``path`` and ``size_bytes``."""
    parts = split(regexp_replace("path", f"^{HISTORY}/|[a-z]+=|/[^/]*$", ""), "/", 2)
    live_files = repartition_by_path(
        _list_live_files(spark, folder, [e.folder for e in history])
    )
    return materialize(
        live_files.select(
            parts[0].alias("edition"), parts[1].alias("partition"), "path", "size_bytes"
        )
    )


def _history_encoder(bars: DataFrame, zstd_level: int) -> Encoder:
    """Return a Parquet encoder with a Spark-style footer that exposes the schema version as ``symbol`` metadata."""
    schema = (
        bars.select(PUBLIC_COLUMNS).withMetadata("symbol", _VERSION_METADATA).schema
    )
    footer = {"org.apache.spark.sql.parquet.row.metadata": schema.json()}
    return parquet_encoder(
        FILE_SCHEMA, footer, compression_level=zstd_level, use_dictionary=INSTRUMENT_KEY
    )


def _observe_totals(bars: DataFrame, observation: Observation) -> DataFrame:
    timestamp_bounds = (
        expr(f"string({agg}(timestamp)) AS {agg}") for agg in ("min", "max")
    )
    return bars.observe(observation, count("*").alias("records"), *timestamp_bounds)


@dataclass(frozen=True)
class Snapshot(StoredBars):
    """A versioned store. Each call uses the live release, unless ``fixed`` pins it to a release or a draft."""

    fixed: Manifest | None = None

    @classmethod
    def blank(
        cls, spark: SparkSession, folder: str, *, partitioned: bool, zstd_level: int
    ) -> Snapshot:
        """Return an empty draft. Bars staged on it replace all existing bars in ``folder`` when published."""
        base_manifest = Manifest.read(folder) or Manifest()
        empty_manifest = replace(
            base_manifest,
            history=(),
            recent=(),
            partitioned=partitioned,
            zstd_level=zstd_level,
        )
        return cls(spark, folder, empty_manifest)

    @classmethod
    def draft(
        cls,
        bars: DataFrame,
        folder: str,
        *,
        partitioned: bool = True,
        zstd_level: int = ZSTD_LEVEL,
    ) -> Snapshot:
        """Stage already deduplicated ``bars`` as a full overwrite of ``folder``, in a single Spark write."""
        return cls.blank(
            bars.sparkSession, folder, partitioned=partitioned, zstd_level=zstd_level
        ).stage_series(bars)

    @classmethod
    def create(
        cls, bars: DataFrame, folder: str, *, partitioned: bool = True
    ) -> Snapshot:
        """Publish already deduplicated ``bars`` as a full overwrite of ``folder``."""
        return cls.draft(bars, folder, partitioned=partitioned).publish()

    @classmethod
    def draft_copy(
        cls, published: DataFrame, folder: str, *, partitioned: bool = True
    ) -> Snapshot:
        """Stage a deduplicated copy of a table of published bars. See ``draft``."""
        return cls.draft(
            _deduplicate_if_skewed(published), folder, partitioned=partitioned
        )

    @classmethod
    def copy_of(
        cls, published: DataFrame, folder: str, *, partitioned: bool = True
    ) -> Snapshot:
        """Write and publish a deduplicated copy of a table of published bars."""
        return cls.draft_copy(published, folder, partitioned=partitioned).publish()

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> StoredBars | None:
        """Return the store in ``folder``, if any. Exchange folders without a manifest are opened as a ``PlainTree``."""
        if Manifest.read(folder):
            return cls(spark, folder)
        if exists(f"{folder}/{LATEST_POINTER_FILE}"):
            raise ValueError(
                f"the snapshot in {folder} has an earlier layout and must be rebuilt"
            )
        tree = PlainTree(spark, folder)
        return tree if tree.exchange_folders() else None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> StoredBars:
        """Return the store in ``folder``, or an empty snapshot whose first update creates its first release."""
        return cls.find(spark, folder) or cls(spark, folder)

    @property
    def manifest(self) -> Manifest:
        return self.fixed or Manifest.read(self.folder) or Manifest()

    @property
    def release_no(self) -> int:
        return self.manifest.number

    def pinned(self) -> Snapshot:
        return replace(self, fixed=self.manifest)

    def amended(self, **fields: object) -> Snapshot:
        """Return a draft with the given manifest ``fields`` replaced."""
        return replace(self, fixed=replace(self.manifest, **fields))

    def publish(self) -> Snapshot:
        self.manifest.publish(self.folder)
        return replace(self, fixed=None)

    def read(self, columns: Sequence[str] = PUBLIC_COLUMNS) -> DataFrame:
        """Read all bars. Filters on ``symbol`` or ``exchange`` prune the history partitions of other instruments."""
        release = self.pinned()
        return release._overlaid(
            _with_instrument_from_path(release._history(columns=columns)),
            release._recent(),
            columns,
        )

    def read_touched(self, keys: DataFrame) -> DataFrame:
        """Read the bars of the partitions that ``keys`` belong to. All other history partitions are pruned."""
        release = self.pinned()
        partitions = release._partitions(keys)
        recent = release._recent().withColumns(release._folders())
        recent = recent.join(
            partitions, release._partition() == col("partition"), "left_semi"
        )
        return release._overlaid(release._history(partitions), recent)

    def read_days(self, keys: DataFrame) -> DataFrame:
        """Read at least the bars of the instrument-days in ``keys``, pruning all other partitions in both tiers."""
        release = self.pinned()
        if not release.manifest.recent:
            return release._history_of_days(keys).select(PUBLIC_COLUMNS)
        days = materialize(
            keys.select(*INSTRUMENT_KEY, to_date("timestamp").alias("day")).distinct()
        )
        history = release._history_of_days(days.withColumnRenamed("day", "timestamp"))
        tiers = (
            history.withColumns({"day": to_date("timestamp"), "edition": lit("")}),
            release._recent(),
        )
        # As in _history, the filter on this side of the join enables dynamic partition pruning of the recent tier.
        day_filter = broadcast_if_small(days).where("symbol >= ''")
        old, new = (
            tier.join(day_filter, days.columns, "left_semi").select(
                *PUBLIC_COLUMNS, "edition"
            )
            for tier in tiers
        )
        return latest(old.union(new), BAR_KEY, ["edition"]).select(PUBLIC_COLUMNS)

    def read_instruments(
        self, instruments: DataFrame, columns: Sequence[str] = PUBLIC_COLUMNS
    ) -> DataFrame:
        """Read all rows of ``instruments``. A large history opens only their files, however many are requested."""
        release = self.pinned()
        if not release._has_many_files():
            return super().read_instruments(instruments, columns)
        instruments = materialize(instruments.select(*INSTRUMENT_KEY))
        partition_filter = instruments.select(
            *instrument_path_segments(_OTHER_MARKET)
        ).toDF("market", "code")
        recent = release._recent().join(instruments, INSTRUMENT_KEY, "left_semi")
        return release._overlaid(
            release._large_history(partition_filter, columns), recent, columns
        )

    def data_files(self) -> DataFrame:
        return _list_live_files(self.spark, self.folder, self.manifest.bar_folders)

    def stored_rows(self, columns: Sequence[str] = PUBLIC_COLUMNS) -> DataFrame:
        return (
            self.pinned()
            ._history(columns=columns, with_origin=True)
            .select(*columns, "file_path", "row_no")
        )

    def stage_upsert(self, incoming: DataFrame) -> Snapshot:
        """Merge the recent bars and ``incoming``, which takes precedence, into the affected history partitions."""
        release = self.pinned()
        columns = [*PUBLIC_COLUMNS, "edition"]
        # Edition names start with a digit, so "incoming" sorts after all of them.
        updates = (
            release._recent()
            .select(columns)
            .unionByName(incoming.withColumn("edition", lit("incoming")))
        )
        existing = release._history(release._partitions(updates)).select(columns)
        # Each input is bounded per partition, so the merge and the write can share one shuffle and one sort.
        return release._with_history(
            release._file_by_file(existing.union(updates), ["edition"])
        ).amended(recent=())

    def stage_series(self, bars: DataFrame) -> Snapshot:
        release = self.pinned()
        if release.manifest.recent:
            return release.stage_upsert(materialize(bars))
        return release._with_history(release._file_by_file(bars))

    def stage_versions(self, rows: DataFrame, order: Sequence[str]) -> Snapshot:
        """Stage each bar's latest version. Without recent bars, deduplication shares the write's shuffle and sort."""
        release = self.pinned()
        if release.manifest.recent:
            return super().stage_versions(rows, order)
        return release._with_history(release._file_by_file(rows, order))

    def stage_bundles(self, bundles: DataFrame) -> Snapshot:
        """Stage bundled bars. Without recent bars, each bundle is exploded only in the task that writes its file."""
        release = self.pinned()
        if release.manifest.recent:
            return super().stage_bundles(bundles)
        return release._with_history(release._merged_by_file(bundles))

    def upsert_recent(self, incoming: DataFrame) -> None:
        """Append already deduplicated bars to the recent tier and publish them, without reading existing bars.

        Reaching ``RECENT_BATCHES`` or ``RECENT_BARS`` compacts the recent tier and repacks history.
        On a write conflict the batch is rewritten on top of the new release, so a stream tolerates concurrent jobs.
        """
        batch = (
            prepare_for_storage(incoming)
            .withColumn("day", to_date("timestamp"))
            .hint("rebalance", "day")
        )

        def publish() -> None:
            live = self.pinned()
            if new_editions := live._write_recent(batch):
                live.amended(recent=live.manifest.recent + new_editions).publish()

        _retry_on_conflict(publish)
        recent = self.manifest.recent
        if (
            len(recent) >= RECENT_BATCHES
            or sum(edition.records for edition in recent) >= RECENT_BARS
        ):
            # Conflicts are safe to ignore: either the other writer merged the recent bars or the next batch will.
            with suppress(ConcurrentRelease):
                self.settle()
                self.repack()

    def settle(self) -> None:
        """Compact the recent tier into history. Readers get the same bars, from fewer files and without a join.

        Batches appended by a concurrent stream stay in the recent tier. Any other change to the bars is a conflict.
        """
        base = self.pinned()
        if base.manifest.recent:
            draft = base.stage_upsert(self.spark.read.schema(PUBLIC_SCHEMA).parquet())
            self._publish_under_later_batches(base.manifest, draft.manifest)

    def edition_usage(self) -> DataFrame:
        """Count the total ``files`` and the ``live_files`` (not superseded) in each history edition's ``folder``."""
        files = _list_written_files(
            self.spark, self.folder, [e.folder for e in self.manifest.history]
        )
        by_edition = _with_latest_flag(files).groupBy(
            substring_index("path", "/", 2).alias("folder")
        )
        return by_edition.agg(
            count("*").alias("files"), count_if("is_newest").alias("live_files")
        )

    def repack(self) -> list[str]:
        """Retire editions below ``MIN_LIVE_RATIO``, copying their live partitions, and return the retired folders.

        Readers get the same bars, and earlier releases stay readable. A stream may run concurrently, as in ``settle``.
        """
        base = self.pinned()
        if len(base.manifest.history) < 2:
            return []
        sparse_editions = (
            base.edition_usage()
            .where(col("live_files") < MIN_LIVE_RATIO * col("files"))
            .collect()
        )
        retired_folders = sorted(edition.folder for edition in sparse_editions)
        history = tuple(
            e for e in base.manifest.history if e.folder not in retired_folders
        )
        if editions_to_copy := [
            edition.folder.rpartition("=")[2]
            for edition in sparse_editions
            if edition.live_files
        ]:
            latest_editions = _get_latest_editions(
                self.spark, self.folder, base.manifest.history
            )
            live_rows = base._history(
                latest_editions.where(
                    isin_large_list("edition", editions_to_copy)
                ).select("partition")
            )
            history += base._write_history(base._file_by_file(live_rows))
        if retired_folders:
            self._publish_under_later_batches(
                base.manifest, replace(base.manifest, history=history)
            )
        return retired_folders

    def _publish_under_later_batches(self, base: Manifest, draft: Manifest) -> None:
        """Publish ``draft``, which holds the same bars as ``base``, preserving any batches appended since ``base``."""

        def publish() -> None:
            live = self.pinned()
            new_batches = live.manifest.batches_since(base, self.folder)
            live.amended(
                history=draft.history, recent=draft.recent + new_batches
            ).publish()

        _retry_on_conflict(publish)

    def _folders(self) -> dict[str, Column]:
        """Return the expressions that derive the history partition columns from a bar's key."""
        instrument_cols = dict(
            zip(("market", "code"), instrument_path_segments(_OTHER_MARKET))
        )
        return (
            {"quarter": _truncate_to_quarter("timestamp"), **instrument_cols}
            if self.manifest.partitioned
            else instrument_cols
        )

    def _partition(self, *prefix_cols: str) -> Column:
        return concat_ws("/", *prefix_cols, *self._folders())

    def _partitions(self, keys: DataFrame) -> DataFrame:
        quarters = keys.select(
            *INSTRUMENT_KEY, _truncate_to_quarter("timestamp").alias("timestamp")
        ).distinct()
        return materialize(
            quarters.withColumns(self._folders()).select(
                self._partition().alias("partition")
            )
        )

    def _recent(self) -> DataFrame:
        return _scan(
            self.spark,
            self.folder,
            RECENT,
            self.manifest.recent,
            _PARTITION_SCHEMAS[RECENT],
        )

    def _history(
        self,
        partitions: DataFrame | None = None,
        *,
        columns: Sequence[str] = PUBLIC_COLUMNS,
        with_origin: bool = False,
    ) -> DataFrame:
        """Read the latest edition of each history partition, optionally limited to ``partitions``.

        The result has at least ``columns`` and the partition columns. ``with_origin`` adds ``file_path`` and ``row_no``.
        """
        if self._has_many_files():
            return self._large_history(partitions, columns=columns)
        editions = self.manifest.history
        partition_schema = _PARTITION_SCHEMAS[HISTORY] + (
            ", quarter date" if self.manifest.partitioned else ""
        )
        rows = _scan(self.spark, self.folder, HISTORY, editions, partition_schema)
        if with_origin:
            rows = rows.withColumns(
                {
                    "file_path": relative_input_path(self.folder),
                    "row_no": col("_metadata.row_index"),
                }
            )
        if len(editions) > 1:
            latest_editions = _get_latest_editions(self.spark, self.folder, editions)
            partitions = (
                latest_editions
                if partitions is None
                else latest_editions.join(partitions, "partition", "left_semi")
            )
            join_key = self._partition("edition")
            key_values = partitions.select(concat_ws("/", "edition", "partition"))
        elif editions and partitions is not None:
            join_key = self._partition()
            key_values = partitions
        else:
            return rows
        # Spark applies dynamic partition pruning only if the broadcast side of the join has a filter.
        key_values = broadcast_if_small(key_values.toDF("wanted")).where("wanted > ''")
        return rows.join(key_values, join_key == col("wanted"), "left_semi")

    def _history_of_days(self, keys: DataFrame) -> DataFrame:
        """Read at least the history rows of the instrument-days in ``keys``."""
        if not (self._has_many_files() and self.manifest.partitioned):
            return self._history(self._partitions(keys))
        # Push each file's own days (at most 92) down to its reader, so other days are dropped at any request size.
        quarters = keys.groupBy(*INSTRUMENT_KEY, _truncate_to_quarter("timestamp")).agg(
            collect_set(to_date("timestamp"))
        )
        quarters = quarters.toDF(*INSTRUMENT_KEY, "timestamp", "days").withColumns(
            self._folders()
        )
        files = self._history_files(
            quarters.select(self._partition().alias("partition"), "days"), "inner"
        )
        return with_file_rows(files, self.folder, PUBLIC_SCHEMA, "timestamp")

    def _has_many_files(self) -> bool:
        file_counts = [e.files for e in self.manifest.history]
        return None in file_counts or exceeds_file_threshold(sum(file_counts))

    def _history_files(
        self, partitions: DataFrame | None, how: str = "left_semi"
    ) -> DataFrame:
        """List the live history files with their partition columns, joined with ``partitions`` if given."""
        partition_cols = {
            name: split("partition", "/")[index]
            for index, name in enumerate(self._folders())
        }
        if self.manifest.partitioned:
            partition_cols["quarter"] = partition_cols["quarter"].cast("date")
        files = _get_latest_editions(
            self.spark, self.folder, self.manifest.history
        ).withColumns(partition_cols)
        if partitions is not None:
            join_keys = [name for name in partitions.columns if name in files.columns]
            files = materialize(
                repartition_by_path(files.join(partitions, join_keys, how))
            )
        return files

    def _large_history(
        self, partitions: DataFrame | None, columns: Sequence[str] = PUBLIC_COLUMNS
    ) -> DataFrame:
        """Read history from its file listing, where filters and a join with ``partitions`` prune the files to open."""
        rows = with_file_rows(
            self._history_files(partitions),
            self.folder,
            select_schema(PUBLIC_SCHEMA, columns),
        )
        return rows.withColumnRenamed("path", "file_path")

    def _overlaid(
        self,
        history: DataFrame,
        recent: DataFrame,
        columns: Sequence[str] = PUBLIC_COLUMNS,
    ) -> DataFrame:
        """Merge the latest version of each ``recent`` bar over ``history``, joining only the overlapping quarters."""
        editions = self.manifest.recent
        if not editions:
            return history.select(*columns)
        min_ts = min(e.first_timestamp for e in editions)
        max_ts = max(e.last_timestamp for e in editions)
        quarter = (
            col("quarter")
            if self.manifest.partitioned
            else _truncate_to_quarter("timestamp")
        )
        overlaps_recent = quarter.between(
            _truncate_to_quarter(lit(min_ts)), _truncate_to_quarter(lit(max_ts))
        )
        unmatched_history = history.where(overlaps_recent).join(
            recent, BAR_KEY, "left_anti"
        )
        parts = (
            history.where(~overlaps_recent),
            unmatched_history,
            latest(recent, BAR_KEY, ["edition"]),
        )
        return reduce(DataFrame.union, (part.select(*columns) for part in parts))

    def _file_path(self) -> Column:
        """Return a column with each bar's file path, relative to its history edition."""
        partition_dirs = (
            concat(lit(f"{name}="), value.cast("string"))
            for name, value in self._folders().items()
        )
        return concat_ws("/", *partition_dirs, lit("part-00000.parquet"))

    def _merged_by_file(self, bundles: DataFrame) -> DataFrame:
        """Like ``_file_by_file``, for ``bundles``. No bundle spans quarters, so its first timestamp determines its file."""
        keyed = bundles.withColumnRenamed("timestamp", "times").withColumn(
            "timestamp", col("times")[0]
        )
        with_path = (
            keyed.withColumn("path", self._file_path())
            .drop("timestamp")
            .withColumnRenamed("times", "timestamp")
        )
        return prepare_for_storage(
            get_latest_versions(repartition_by_path(with_path), "path")
        )

    def _file_by_file(self, rows: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Keep each bar's latest row by ``order``, with each file's bars contiguous in one task and sorted by timestamp.

        ``path`` is expensive to compute, so it is set only on the first row of each file.
        """
        file_key = (
            [*INSTRUMENT_KEY, "file_quarter"]
            if self.manifest.partitioned
            else INSTRUMENT_KEY
        )
        keyed = prepare_for_storage(rows).withColumn(
            "file_quarter", _truncate_to_quarter("timestamp")
        )
        # Spark's sort compares a prefix of the first sort column, so lead with a hash that distinguishes files.
        repartitioned = keyed.withColumn("file_hash", xxhash64(*file_key)).repartition(
            get_file_parallelism(self.spark), "file_hash"
        )
        file_window = Window.partitionBy("file_hash", *file_key).orderBy(
            "timestamp", *map(desc, order)
        )
        path = when(isnull("time_before"), self._file_path())
        return (
            repartitioned.withColumn("time_before", lag("timestamp").over(file_window))
            .where("time_before IS DISTINCT FROM timestamp")
            .sortWithinPartitions("file_hash", *file_key, "timestamp")
            .select(*PUBLIC_COLUMNS, path.alias("path"))
        )

    def _with_history(self, rows: DataFrame) -> Snapshot:
        """Return a draft with ``rows`` as the latest edition, dropping editions that were already fully superseded."""
        editions = self.manifest.history
        if len(editions) > 1:
            live_editions = (
                _get_latest_editions(self.spark, self.folder, editions)
                .select(collect_set("edition"))
                .first()[0]
            )
            editions = tuple(
                e for e in editions if e.folder.rpartition("=")[2] in live_editions
            )
        return self.amended(history=editions + self._write_history(rows))

    def _new_edition(self, tier: str) -> str:
        """Return a new edition folder name that sorts after those of all earlier releases."""
        return f"{tier}/edition={self.release_no + 1:09}_{format_timestamp()}"

    def _write_history(self, rows: DataFrame) -> tuple[Edition, ...]:
        """Write the output of ``_file_by_file`` as a history edition. Return it in a tuple, or ``()`` if it is empty."""
        edition = self._new_edition(HISTORY)
        observation = Observation()
        bars = _observe_totals(rows, observation)
        with batches_by_row_count(self.spark):
            file_count = fill_folder(
                bars,
                f"{self.folder}/{edition}",
                _history_encoder(bars, self.manifest.zstd_level),
            )
        write_text(f"{self.folder}/{edition}/_SUCCESS", "")
        return (
            (Edition(edition, *observation.get.values(), file_count),)
            if file_count
            else ()
        )

    def _write_recent(self, bars: DataFrame) -> tuple[Edition, ...]:
        """Write ``bars`` as a recent edition partitioned by ``day``. Return it in a tuple, or ``()`` if it is empty."""
        edition = self._new_edition(RECENT)
        observation = Observation()
        options = {
            **_WRITER_OPTIONS,
            "parquet.compression.codec.zstd.level": self.manifest.zstd_level,
        }
        (
            _observe_totals(
                bars.select(*PUBLIC_COLUMNS, "day").withMetadata(
                    "symbol", _VERSION_METADATA
                ),
                observation,
            )
            .sortWithinPartitions("day", "exchange", "symbol", "timestamp")
            .write.options(**options)
            .parquet(f"{self.folder}/{edition}", partitionBy="day")
        )
        return (
            (Edition(edition, *observation.get.values()),)
            if observation.get["records"]
            else ()
        )


@dataclass(frozen=True)
class WorkingCopy(Snapshot):
    """A snapshot that jobs use as usual, but whose updates accumulate in ``drafts`` and stay invisible to readers."""

    drafts: list[Manifest] = field(default_factory=list)

    @classmethod
    def of(cls, snapshot: Snapshot) -> WorkingCopy:
        return cls(snapshot.spark, snapshot.folder, drafts=[snapshot.manifest])

    @property
    def manifest(self) -> Manifest:
        return self.fixed or self.drafts[-1]

    def publish(self) -> WorkingCopy:
        self.drafts.append(self.manifest)
        return replace(self, fixed=None)

    def as_draft(self) -> Snapshot:
        """Return all updates so far as a single draft, whose ``publish`` makes them visible to readers."""
        return Snapshot(self.spark, self.folder, self.manifest)
