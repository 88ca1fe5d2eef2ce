"""Find and remove documents that contain exact or edited copies of benchmark items.

Tasks index the items in blocks (``item_index``) and write each index to shared storage. The corpus is then scanned
once, regardless of the number of blocks: each task embeds a chunk of texts and probes every block with it. Documents
are never shuffled, so neither a hot source nor a widely copied item can skew the job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, struct, xxhash64

from barloom.llm.arrays import release_memory, releasing_memory, rebatch_by_text_size
from barloom.llm.cgk import LshTable
from barloom.llm.frames import new_intermediate_folder, materialize_with_cleanup
from barloom.llm.item_index import (
    ItemIndex,
    ItemVerifier,
    MatchTolerance,
    search_blocks,
)
from barloom.session import broadcast_if_small, get_file_parallelism
from barloom.storage import locate, make_folder, qualify_path

# Index size is proportional to the length of the item texts, so this bounds the index that a task builds.
BLOCK_CHARS = 150_000
# Index bytes cached in memory per scan task. Anything beyond this is reloaded for each chunk of texts.
MAX_CACHE_BYTES = 256 << 20
MATCHES_SCHEMA = "doc_id long, item_id long, edits int, start int, stop int"
_CHUNK_BYTES = 4 << 20


class _IndexFileCache:
    """Loads index files and caches those that fit within ``capacity_bytes``, in read order and without eviction."""

    def __init__(self, folder: str, capacity_bytes: int) -> None:
        (self.system, self.root), self.room = locate(folder), capacity_bytes
        self.held: dict[str, Any] = {}

    def load(self, name: str) -> Any:
        if name in self.held:
            return self.held[name]
        with self.system.open_input_file(f"{self.root}/{name}") as stream:
            value = cloudpickle.loads(stream.read())
            size = stream.size()
        if size <= self.room:
            self.held[name], self.room = value, self.room - size
        return value


@dataclass(frozen=True)
class _StoredBlock:
    """An ``IndexBlock`` backed by shared storage, with one file per walk."""

    files: _IndexFileCache
    name: str
    walks: int
    reach: int

    def tables(self, walk: int) -> list[LshTable]:
        return self.files.load(f"{self.name}-{walk}")

    def verifier(self) -> ItemVerifier:
        return self.files.load(f"{self.name}-items")

    def item_ids(self) -> np.ndarray:
        return self.files.load(f"{self.name}-ids")


def _decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _assign_item_blocks(items: DataFrame, block_chars: int) -> DataFrame:
    """Drop null and duplicate items, then assign each by hash to a ``block`` of about ``block_chars`` characters."""
    valid_items = items.select(col("item_id").cast("long"), "text").dropna().distinct()
    num_blocks = (
        valid_items.agg(F.sum(length("text"))).first()[0] or 0
    ) // block_chars + 1
    return valid_items.withColumn(
        "block", pmod(xxhash64("item_id", "text"), lit(num_blocks))
    )


def _write_indexes(
    items: DataFrame, folder: str, tolerance: MatchTolerance, block_chars: int
) -> list[tuple]:
    """Write each block's index to ``folder`` and return the ``(name, walks, reach)`` metadata for ``_StoredBlock``."""
    make_folder(folder)

    def write_block_index(block: pa.Table) -> pa.Table:
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        index = ItemIndex(_decode_texts(block["text"]), tolerance)
        parts = {"items": index.verifier(), "ids": block["item_id"].to_numpy()}
        # Each task attempt uses unique file names, so a partially written file is never read.
        (filesystem, root), name = locate(folder), uuid.uuid4().hex
        for part, value in (
            parts | {walk: index.tables(walk) for walk in range(index.walks)}
        ).items():
            with filesystem.open_output_stream(f"{root}/{name}-{part}") as stream:
                stream.write(cloudpickle.dumps(value))
        release_memory()
        return pa.table(
            {"name": [name], "walks": [index.walks], "reach": [index.reach]}
        )

    blocks = _assign_item_blocks(items, block_chars).repartition(
        get_file_parallelism(items.sparkSession), "block"
    )
    index_metadata = blocks.groupBy("block").applyInArrow(
        write_block_index, "name string, walks long, reach long"
    )
    return list(map(tuple, index_metadata.collect()))


def _scan(
    docs: DataFrame,
    items: DataFrame,
    tolerance: MatchTolerance,
    block_chars: int,
    resident_bytes: int,
) -> DataFrame:
    folder = qualify_path(new_intermediate_folder(items.sparkSession, "item-indexes"))
    if not (index_metadata := _write_indexes(items, folder, tolerance, block_chars)):
        return docs.sparkSession.createDataFrame([], MATCHES_SCHEMA)

    @releasing_memory
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _IndexFileCache(folder, resident_bytes)
        blocks = [_StoredBlock(cache, *metadata) for metadata in index_metadata]
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            for block, matches in zip(
                blocks, search_blocks(_decode_texts(batch["text"]), blocks)
            ):
                if matches:
                    doc_indices, item_indices, *match_columns = np.array(
                        matches, np.int32
                    ).T
                    columns = [
                        batch["doc_id"].take(doc_indices),
                        block.item_ids()[item_indices],
                        *match_columns,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "item_id", "edits", "start", "stop"]
                    )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        scan_partition, MATCHES_SCHEMA
    )


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
    resident_bytes: int = MAX_CACHE_BYTES,
) -> DataFrame:
    """Return one row per document and matching item: ``doc_id``, ``item_id``, ``edits``, ``start`` and ``stop``.

    ``edits`` is the exact edit distance of the closest passage found, ignoring case, punctuation and whitespace.
    ``start`` and ``stop`` are zero-based character offsets into ``text``. Ties resolve to the first passage.

    The full text of each row of ``docs`` is searched independently, so duplicate rows produce duplicate matches and a
    null ``doc_id`` is passed through. Null and empty texts never match. Items are deduplicated, and those with a null
    id or no letters or digits are skipped. Other columns are ignored, and the result is empty if either input is
    empty.
    """
    return materialize_with_cleanup(
        lambda: _scan(docs, items, tolerance, block_chars, resident_bytes),
        "item-matches",
    )


def remove_contaminated_docs(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``find_benchmark_matches``, keeping all columns. Null ids compare as equal."""
    contaminated_ids = find_benchmark_matches(docs, items, tolerance).select(
        struct("doc_id").alias("id")
    )
    keyed_docs = docs.select(
        struct(col("doc_id").cast("long").alias("doc_id")).alias("id"),
        struct("*").alias("row"),
    )
    return keyed_docs.join(broadcast_if_small(contaminated_ids), "id", "anti").select(
        "row.*"
    )
