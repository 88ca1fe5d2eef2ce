"""Exact substring deduplication using a suffix array that is sharded by content.

A *window* is a substring of ``length`` bytes within one document, and its *anchor* (minimizer) is the minimum hash of
the shorter substrings in it. Equal windows have equal anchors regardless of position, so the suffix array can be
partitioned by anchor without losing matches. Consecutive windows usually share an anchor and form one *segment*.

1. Shuffle only the anchors to find those that occur more than once. All other windows are unique and need no sorting.
2. Extract the segments of shared anchors. Identical segments are deduplicated before the shuffle, so a passage that
   appears in a third of all documents costs one row per task.
3. Split anchors that are still skewed, such as those at the edge of a common passage, using longer anchors.
4. In each task, sort the suffixes of the segments (``suffix_sort``) and emit the first occurrence of every window.
5. Mark the windows of shared anchors that are not first occurrences as duplicates.

Hashes only determine where bytes are compared, so a collision costs time but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
)

from barloom.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    changes,
    chunk_slices,
    flatten_to_bytes,
    sliding_uint64,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    release_memory,
    releasing_memory,
    rebatch_by_text_size,
)
from barloom.llm.frames import (
    select_unique_docs,
    deduplicate_by_id,
    stored,
    materialize_with_cleanup,
)
from barloom.llm.suffix_sort import sort_suffixes
from barloom.session import broadcast_if_small, get_file_parallelism

# Approximate number of suffixes sorted at once. Anchors with more suffixes than this are split.
SHARD_SUFFIXES = 1 << 16
_SEGMENT_WINDOWS = 256
# Text is hashed in chunks that fit the CPU cache. A position within a chunk fits in this bit mask.
_HASHED_BYTES = 1 << 15
_PLACE_BITS = np.uint64(0xFFFF)
# An anchor that repeats within this many bytes of text is sent to its unsalted shuffle key only once.
_COMBINED_BYTES = 4 << 20

_SEGMENTS_SCHEMA = "anchor long, doc_id long, start int, text binary"


class _Segments(NamedTuple):
    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def _iter_anchor_runs(
    data: np.ndarray, length: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Yield rows of (first window, anchor position, anchor). Rolling hashes and minima double their width each pass."""
    yield np.empty((0, 3), np.int64)
    for start in range(0, len(data) - length + 1, _HASHED_BYTES):
        hashes = (
            sliding_uint64(data[start : start + _HASHED_BYTES + length - 1])[:-7]
            * GOLDEN_RATIO_64
        )
        width = 8
        while width < anchor_bytes:
            step = min(width, anchor_bytes - width)
            hashes = (
                (hashes[:-step] ^ (hashes[:-step] >> 29)) + hashes[step:]
            ) * GOLDEN_RATIO_64
            width = width + step
        minima = (hashes & ~_PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width <= length - anchor_bytes:
            step = min(width, length - anchor_bytes + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = np.flatnonzero(changes(minima))
        positions = (minima[run_starts] & _PLACE_BITS).view(np.int64)
        yield np.column_stack(
            [start + run_starts, start + positions, hashes[positions].view(np.int64)]
        )


def _find_segments(
    texts: pa.Array, length: int, anchor_bytes: int
) -> tuple[_Segments, np.ndarray]:
    """Return the segments of ``texts`` and whether each may contain its anchor more than once, as in periodic text."""
    data, offsets = flatten_to_bytes(texts)
    runs = np.concatenate(list(_iter_anchor_runs(data, length, anchor_bytes)))
    runs = runs[changes(runs[:, 1])]
    merged = np.flatnonzero(changes(runs[:, 2]))
    run_starts = runs[merged, 0]
    anchors = runs[merged, 2]
    is_periodic = np.diff(merged, append=len(runs)) > 1

    bounds = np.sort(np.concatenate([run_starts, offsets]))
    row = np.minimum(np.searchsorted(offsets, bounds[:-1], "right"), len(texts)) - 1
    windows = np.maximum(
        np.minimum(bounds[1:], offsets[row + 1] - length + 1) - bounds[:-1], 0
    )
    segment_counts = -(-windows // _SEGMENT_WINDOWS)
    span = counts_to_group_ids(segment_counts)
    shift = ranges(0, segment_counts) * _SEGMENT_WINDOWS
    run = np.searchsorted(run_starts, bounds[span], "right") - 1
    start = bounds[span] + shift - offsets[row[span]]
    count = np.minimum(windows[span] - shift, _SEGMENT_WINDOWS)
    return (
        _Segments(
            anchors[run], row[span], start.astype(np.int32), count.astype(np.int32)
        ),
        is_periodic[run],
    )


def _extract_segments(
    batch: pa.RecordBatch, segments: _Segments, length: int
) -> pa.RecordBatch:
    """Return ``segments`` with their bytes. ``start`` in ``batch`` is each text's offset within its document."""
    anchor, row, start, windows = segments
    data, offsets = flatten_to_bytes(batch["text"])
    sizes = windows + (length - 1)
    text = to_binary_array(
        data[ranges(offsets[row] + start, sizes)], counts_to_offsets(sizes)
    )
    columns = [
        anchor,
        batch["doc_id"].take(row),
        batch["start"].to_numpy()[row] + start,
        text,
    ]
    return pa.record_batch(columns, ["anchor", "doc_id", "start", "text"])


def _find_shared_segments(docs: DataFrame, length: int) -> DataFrame:
    """Collect each document's segments whose anchor occurs more than once into the array column ``shared``."""

    @releasing_memory
    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _COMBINED_BYTES):
            (anchor, row, start, windows), is_periodic = _find_segments(
                batch["text"], length, max(length // 3, 8)
            )
            _, first_idx, inverse, counts = np.unique(
                anchor, return_index=True, return_inverse=True, return_counts=True
            )
            # Later occurrences are already known to be shared, so they can be salted across tasks to avoid skew.
            salt = np.arange(1, len(anchor) + 1, dtype=np.int32)
            salt[first_idx] = 0
            columns = [
                anchor,
                salt,
                is_periodic | (counts[inverse] > 1),
                batch["doc_id"].take(row),
                start,
                windows,
            ]
            yield pa.record_batch(
                columns, ["anchor", "salt", "is_shared", "doc_id", "start", "windows"]
            )

    return (
        docs.mapInArrow(
            emit_anchors,
            "anchor long, salt int, is_shared boolean, doc_id long, start int, windows int",
        )
        .withColumn(
            "occurrences", F.count("*").over(Window.partitionBy("anchor", "salt"))
        )
        .where("is_shared OR occurrences > 1")
        .groupBy("doc_id")
        .agg(collect_list(struct("anchor", "start", "windows")).alias("shared"))
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest of each set of identical segments, since only it can contain a first occurrence."""
    earliest = F.min(struct("doc_id", "start")).alias("place")
    return stored(
        segments.groupBy("anchor", "text")
        .agg(earliest)
        .select("anchor", "place.*", "text"),
        "segments",
    )


def _split_skewed_segments(
    docs: DataFrame, length: int, shard_suffixes: int
) -> DataFrame:
    """Extract the ``shared`` segments of ``docs``, split so that no anchor has many more windows than a shard."""

    @releasing_memory
    def extract_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 1 << 18):
            anchor, start, windows = (
                field.to_numpy() for field in batch["shared"].flatten().flatten()
            )
            row = counts_to_group_ids(batch["shared"].value_lengths().to_numpy())
            yield _extract_segments(
                batch, _Segments(anchor, row, start, windows), length
            )

    def resegment(segments: DataFrame, anchor_bytes: int) -> DataFrame:
        @releasing_memory
        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, 1 << 15):
                yield _extract_segments(
                    batch,
                    _find_segments(batch["text"], length, anchor_bytes)[0],
                    length,
                )

        return segments.repartition(num_partitions, "doc_id", "start").mapInArrow(
            split_batches, _SEGMENTS_SCHEMA
        )

    num_partitions = get_file_parallelism(docs.sparkSession)
    balanced_dfs = []
    segments = _deduplicate_segments(
        docs.withColumn("start", lit(0)).mapInArrow(extract_shared, _SEGMENTS_SCHEMA)
    )
    # In the last pass an anchor covers a whole window, so all of its segments are identical.
    for anchor_bytes in (max(length * 5 // 6, 8), length):
        sizes = segments.groupBy("anchor").agg(
            F.sum(F.length("text") - (length - 1)).alias("windows")
        )
        skewed_anchors = stored(
            sizes.where(col("windows") > shard_suffixes).select("anchor"),
            "crowded-anchors",
        )
        if skewed_anchors.isEmpty():
            break
        skewed_anchors = broadcast_if_small(skewed_anchors)
        balanced_dfs.append(segments.join(skewed_anchors, "anchor", "anti"))
        segments = _deduplicate_segments(
            resegment(segments.join(skewed_anchors, "anchor", "semi"), anchor_bytes)
        )
    return reduce(DataFrame.unionByName, balanced_dfs, segments)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Regroup segments sorted by anchor into tables, never splitting an anchor across tables."""
    pending: list[pa.RecordBatch] = []
    for batch in rebatch_by_text_size(batches, shard_bytes):
        anchors = batch["anchor"].to_numpy()
        split_idx = (
            np.searchsorted(anchors, pending[-1]["anchor"][-1].as_py(), "right")
            if pending
            else len(batch)
        )
        pending.append(batch[:split_idx])
        if split_idx < len(batch):
            yield pa.Table.from_batches(pending)
            pending = [batch[split_idx:]]
    if pending:
        yield pa.Table.from_batches(pending)


def _find_first_occurrences(
    segments: DataFrame, length: int, shard_suffixes: int
) -> DataFrame:
    """Collect each document's runs of windows with no earlier occurrence in ``segments`` into the array ``firsts``."""

    @releasing_memory
    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, 4 * shard_suffixes):
            # After this sort, the earlier of two windows is the one with the lower buffer offset.
            (batch,) = (
                shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
                .combine_chunks()
                .to_batches()
            )
            data, offsets = flatten_to_bytes(batch["text"])
            order, ties = sort_suffixes(
                data, ranges(offsets[:-1], np.diff(offsets) - (length - 1)), length
            )
            is_first = np.zeros(len(data), bool)
            is_first[np.minimum.reduceat(order, np.flatnonzero(~ties))] = True
            begin, end = (
                np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
            )
            row = np.searchsorted(offsets, begin, "right") - 1
            start = batch["start"].to_numpy()[row] + begin - offsets[row]
            columns = [
                batch["doc_id"].take(row),
                start.astype(np.int32),
                (end - begin).astype(np.int32),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "windows"])

    return (
        segments.repartition(get_file_parallelism(segments.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(sort_shards, "doc_id long, start int, windows int")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "windows")).alias("firsts"))
    )


def _compute_duplicate_spans(
    shared_runs: pa.ListArray, first_runs: pa.ListArray, length: int
) -> pa.ListArray:
    """Return each row's maximal byte spans covered by windows in ``shared_runs`` but not in ``first_runs``."""
    endpoints = []
    for runs in (shared_runs, first_runs):
        row = counts_to_group_ids(runs.value_lengths().fill_null(0).to_numpy())
        fields = runs.flatten()
        start = (row << 32) + fields.field("start").to_numpy()
        endpoints += [start, start + fields.field("windows").to_numpy()]
    # First occurrences lie within shared runs, so the set difference starts or stops where an odd number of runs do.
    points, counts = np.unique(np.concatenate(endpoints), return_counts=True)
    start, stop = points[counts % 2 == 1].reshape(-1, 2).T + [[0], [length - 1]]
    has_gap = np.ones(len(start) + 1, bool)
    has_gap[1:-1] = start[1:] > stop[:-1]
    start = start[has_gap[:-1]]
    stop = stop[has_gap[1:]]
    offsets = np.searchsorted(start >> 32, np.arange(len(shared_runs) + 1)).astype(
        np.int32
    )
    spans = pa.StructArray.from_arrays(
        [start.astype(np.int32), stop.astype(np.int32)], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(offsets, spans)


def repeated_spans(
    docs: DataFrame, length: int = 100, shard_suffixes: int = SHARD_SUFFIXES
) -> DataFrame:
    """Return ``doc_id`` and sorted ``spans`` (``start``, ``stop``) of duplicate UTF-8 bytes for documents with any.

    A byte is a duplicate if it lies in a substring of ``length`` bytes that also starts earlier: in a document with a
    smaller id, or earlier in the same document, overlapping or not. The first of several identical texts is therefore
    left intact. Null, empty and shorter texts have no spans. Rows with a null ``doc_id`` are dropped, duplicate ids
    resolve to the smallest text, and other columns are ignored. Texts are never truncated. Empty input returns no rows.
    """
    if not 8 <= length <= _HASHED_BYTES:
        raise ValueError(f"the length must be 8 to {_HASHED_BYTES} bytes, not {length}")

    @arrow_udf("array<struct<start: int, stop: int>>")
    def compute_spans(shared_runs: pa.Array, first_runs: pa.Array) -> pa.Array:
        return _compute_duplicate_spans(shared_runs, first_runs, length)

    def build_spans_df() -> DataFrame:
        texts = select_unique_docs(docs)
        shared = stored(_find_shared_segments(texts, length), "shared-anchors")
        segments = _split_skewed_segments(
            texts.join(shared.hint("merge"), "doc_id"), length, shard_suffixes
        )
        runs = shared.join(
            _find_first_occurrences(segments, length, shard_suffixes), "doc_id", "left"
        )
        return runs.select("doc_id", compute_spans("shared", "firsts").alias("spans"))

    return materialize_with_cleanup(build_spans_df, "repeated-spans")


def remove_duplicate_spans(
    docs: DataFrame, length: int = 100, shard_suffixes: int = SHARD_SUFFIXES
) -> DataFrame:
    """Return one row per document with its ``spans`` from ``repeated_spans`` and the remaining bytes in ``kept``.

    Both columns may be empty but are never null. They replace columns of the same name; other columns are preserved.
    """

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(texts)
        counts = spans.value_lengths().to_numpy()
        start, stop = (
            offsets[counts_to_group_ids(counts)] + field.to_numpy()
            for field in spans.flatten().flatten()
        )
        sizes = np.diff(
            np.column_stack([start, stop]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
        return to_binary_array(
            kept_bytes,
            offsets - counts_to_offsets(stop - start)[counts_to_offsets(counts)],
        )

    spans = repeated_spans(docs, length, shard_suffixes)
    return (
        deduplicate_by_id(docs.drop("spans"), "doc_id", "text")
        .join(spans.hint("merge"), "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
        .withColumn("kept", remove_spans("text", "spans"))
    )


def deduplicate_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove duplicate substrings from ``text`` and drop documents that become empty as a result.

    A multi-byte character split by a span boundary is removed entirely. Texts without duplicates, including null and
    empty texts, are unchanged.
    """

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["stop"] for span in spans)]
        stops = [*(span["start"] for span in spans), len(text)]
        return "".join(
            text[start:stop].decode(errors="ignore")
            for start, stop in zip(starts, stops)
        ).encode()

    # Batch size here depends on the caller's session config, so copy one chunk at a time to bound memory use.
    @arrow_udf("string")
    def deduplicate_texts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk in chunk_slices(texts):
                rows = zip(
                    texts[chunk].cast(pa.binary()).to_pylist(), spans[chunk].to_pylist()
                )
                yield pa.array(
                    [remove_spans(*row) if row[1] else row[0] for row in rows],
                    pa.binary(),
                ).view(pa.string())
        release_memory()

    rows = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", struct("*").alias("row")
    )
    return (
        rows.join(repeated_spans(docs, length).hint("merge"), "doc_id", "left")
        .withColumn(
            "row", col("row").withField("text", deduplicate_texts("row.text", "spans"))
        )
        .where("spans IS NULL OR row.text != ''")
        .select("row.*")
    )
