"""Near-duplicate document grouping using SuperMinHash signatures, LSH banding, verification and union-find.

Documents whose signatures match on a band share a bucket. A bucket may contain a third of the corpus, so its pairs
are never enumerated:

1. Exact duplicates are reduced to one representative.
2. Every member of a bucket is verified against the bucket's *leader*, the member that shares buckets with the most
   documents. This is the text that a group's copies were derived from, or the one closest to it.
3. A bucket is resolved if its other members are now in one group, since no further edge in it could change the result.
   Among the members of unresolved buckets, prefix filtering (Xiao et al., "Efficient Similarity Joins for Near
   Duplicate Detection", 2008) prunes pairs that cannot reach the threshold, and all others are verified.
4. When many groups share a prefix shingle, that filter prunes almost nothing. ``crowds`` handles these dense clusters.

The resulting groups are the same as if every pair in every bucket had been verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from barloom.llm.arrays import releasing_memory, rebatch_by_text_size
from barloom.llm.crowds import find_dense_cluster_edges
from barloom.llm.frames import (
    select_unique_docs,
    deduplicate_by_id,
    stored,
    materialize_with_cleanup,
)
from barloom.llm.superminhash import (
    compute_band_keys,
    hash_shingles,
    shingle_set,
    compute_signatures,
)
from barloom.operators.components import find_component_roots
from barloom.session import prepare_lookup, broadcast_if_small

# A task flushes its union-find forest and starts a new one once it exceeds this many documents.
_FOREST_NODES = 500_000
_MAX_SLOTS = 255
# A prefix shingle is flagged ``is_crowded`` if more than this many documents outside its largest group contain it.
CROWD_STRAYS = 32


@dataclass(frozen=True)
class SimilaritySpec:
    """Documents match if the Jaccard similarity of their ``width``-word shingle sets is at least ``percent`` percent.

    LSH banding misses a pair exactly at the threshold with a probability of at most ``miss_rate``.
    """

    width: int = 5
    percent: int = 80
    miss_rate: float = 5e-6

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100 or not 0 < self.miss_rate < 1:
            raise ValueError(f"not a usable similarity: {self}")

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the longest bands that meet the miss rate within ``_MAX_SLOTS``."""
        threshold = min(self.percent, 99) / 100
        choices = [
            (math.ceil(math.log(self.miss_rate) / math.log1p(-(threshold**n))), n)
            for n in range(16, 0, -1)
        ]
        return next(
            (choice for choice in choices if math.prod(choice) <= _MAX_SLOTS),
            choices[-1],
        )


def _compute_sketches(docs: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Compute each document's text ``digest``, ``n_shingles`` and LSH ``buckets``."""
    width, (bands, rows) = similarity.width, similarity.banding()

    @releasing_memory
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes, offsets = hash_shingles(batch["text"], width)
            keys = compute_band_keys(
                compute_signatures(hashes, offsets, bands * rows), rows
            )
            buckets = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype=np.int32) * bands, keys.ravel()
            )
            columns = [batch["doc_id"], batch["digest"], np.diff(offsets), buckets]
            yield pa.record_batch(
                columns, ["doc_id", "digest", "n_shingles", "buckets"]
            )

    with_digests = docs.withColumn("digest", unhex(sha2("text", 256)))
    return with_digests.mapInArrow(
        sketch_batches,
        "doc_id long, digest binary, n_shingles long, buckets array<long>",
    )


def _pair_with_bucket_leaders(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``leader`` for every bucket member except the leader."""
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").count().where("count > 1")
    degree = F.sum(col("count") - 1).over(Window.partitionBy("doc_id")).alias("reach")
    members = stored(
        members.join(prepare_lookup(sizes), "bucket").select(
            "bucket", "doc_id", degree
        ),
        "bucket-members",
    )
    leaders = members.groupBy("bucket").agg(
        min_by("doc_id", struct(-col("reach"), "doc_id")).alias("leader")
    )
    return (
        members.join(prepare_lookup(leaders), "bucket")
        .where("doc_id != leader")
        .drop("reach")
    )


class _UnionFind:
    """Disjoint sets of ids with path halving. The root of a set is its smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, node: int) -> int:
        while (parent := self.parent.get(node, node)) != node:
            grandparent = self.parent.get(parent, parent)
            self.parent[node], node = grandparent, grandparent
        return node

    def union(self, node: int, other: int) -> None:
        root, child = sorted((self.find(node), self.find(other)))
        self.parent[child] = root

    def drain(self) -> pa.RecordBatch:
        """Return each ``node`` with its root as ``parent``, and clear the sets."""
        nodes = list(self.parent)
        columns = [
            pa.array(ids, pa.int64())
            for ids in (nodes, [self.find(node) for node in nodes])
        ]
        self.parent = {}
        return pa.record_batch(columns, ["node", "parent"])


def _build_verified_forests(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySpec
) -> DataFrame:
    """Verify ``doc_id``/``partner`` pairs by exact Jaccard similarity, and reduce each task's edges by union-find."""
    width = similarity.width
    percent = similarity.percent

    @releasing_memory
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = _UnionFind()
        last_partner = None
        partner_shingles = set()
        for batch in rebatch_by_text_size(batches):
            for doc_id, partner, text, partner_text in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if forest.find(doc_id) == forest.find(partner):
                    continue
                if partner != last_partner:
                    last_partner = partner
                    partner_shingles = shingle_set(partner_text, width)
                doc_shingles = shingle_set(text, width)
                overlap = len(doc_shingles & partner_shingles)
                if 100 * overlap >= percent * (
                    len(doc_shingles) + len(partner_shingles) - overlap
                ):
                    forest.union(doc_id, partner)
            if len(forest.parent) > _FOREST_NODES:
                yield forest.drain()
        yield forest.drain()

    texts = texts.select("doc_id", col("text").cast("binary")).hint("merge")
    with_texts = pairs.join(texts, "doc_id").join(
        texts.toDF("partner", "partner_text"), "partner"
    )
    return with_texts.select("doc_id", "partner", "text", "partner_text").mapInArrow(
        verify, "node long, parent long"
    )


def _with_component(
    rows: DataFrame, roots: DataFrame, key: str = "doc_id"
) -> DataFrame:
    joined = rows.join(roots.toDF(key, "root"), key, "left")
    return joined.withColumn("component", coalesce("root", key)).drop("root")


def _find_unresolved_docs(followers: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each follower's ``doc_id``, ``component`` and the ``buckets`` whose followers span multiple groups."""
    members = _with_component(followers.select("doc_id", "bucket"), roots)
    mixed = (
        members.groupBy("bucket")
        .agg(expr("min(component) < max(component) AS is_mixed"))
        .where("is_mixed")
    )
    mixed_members = members.join(prepare_lookup(mixed), "bucket", "semi")
    return mixed_members.groupBy("doc_id", "component").agg(
        collect_list("bucket").alias("buckets")
    )


def _compute_prefixes(docs: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Return each document's prefix: its rarest shingles, one of which any match from another group must share.

    ``rest`` is an upper bound on the overlap of two documents if this shingle is the first that they share.
    Shingles that occur in only one group sort first and need no row.
    """
    width = similarity.width

    @arrow_udf("array<long>")
    def hash_texts(texts: pa.Array) -> pa.Array:
        parts = (
            hash_shingles(batch["text"], width)
            for batch in rebatch_by_text_size([pa.record_batch([texts], ["text"])])
        )
        lists = [
            pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))
            for hashes, offsets in parts
        ]
        return pa.concat_arrays(lists)

    shingle_sets = stored(
        docs.select("doc_id", "component", hash_texts("text").alias("shingles")),
        "shingle-sets",
    )
    postings = shingle_sets.select(
        "doc_id", "component", explode("shingles").alias("shingle")
    )
    frequencies = (
        postings.groupBy("shingle")
        .agg(
            expr("count(*) AS frequency"),
            expr("min(component) < max(component) AS is_mixed"),
        )
        .where("is_mixed")
    )
    return (
        postings.join(prepare_lookup(frequencies), "shingle")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("frequency", "shingle"))).alias("shared"))
        .join(
            shingle_sets.select(
                "doc_id", "component", size("shingles").cast("long").alias("size")
            ),
            "doc_id",
        )
        .selectExpr(
            "doc_id",
            "component",
            "size",
            "bigint(size(shared)) AS n",
            "posexplode(shared.shingle)",
        )
        .selectExpr("col AS shingle", "doc_id", "component", "size", "n - pos AS rest")
        .where(100 * col("rest") >= similarity.percent * col("size"))
    )


def _flag_prefixes(prefixes: DataFrame) -> DataFrame:
    """Flag documents outside their shingle's largest group (``is_stray``) and skewed shingles (``is_crowded``)."""
    shingle_stats = (
        prefixes.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            expr("max_by(component, struct(count, component)) AS largest"),
            expr(f"sum(count) - max(count) > {CROWD_STRAYS} AS is_crowded"),
        )
    )
    return prefixes.join(prepare_lookup(shingle_stats), "shingle").withColumn(
        "is_stray", expr("component != largest")
    )


def _remaining_pairs(
    prefixes: DataFrame, unsettled: DataFrame, percent: int
) -> DataFrame:
    """Return candidate pairs from different groups that share an unresolved bucket and pass the prefix filter."""
    # Join members of a shingle's largest group only to documents outside it, so they are never paired with each other.
    smaller = prefixes.where(f"rest * (100 + {percent}) >= 2 * {percent} * size")
    larger = prefixes.selectExpr(
        "shingle",
        "explode(if(is_stray, array(true, false), array(true))) AS is_stray",
        "struct(doc_id, component, size, rest) AS other",
    )
    buckets = unsettled.select("doc_id", "buckets")
    return (
        smaller.join(larger, ["shingle", "is_stray"])
        .where(
            "component != other.component AND (size, doc_id) < (other.size, other.doc_id)"
        )
        .where(
            f"least(rest, other.rest) * (100 + {percent}) >= {percent} * (size + other.size)"
        )
        .selectExpr("doc_id", "other.doc_id AS partner")
        .distinct()
        .join(buckets, "doc_id")
        .join(buckets.toDF("partner", "partner_buckets"), "partner")
        .where(arrays_overlap("buckets", "partner_buckets"))
        .select("doc_id", "partner")
    )


def _find_remaining_edges(
    unsettled: DataFrame, texts: DataFrame, similarity: SimilaritySpec
) -> Iterator[DataFrame]:
    """Yield edge DataFrames for the matches in unresolved buckets, or nothing if no candidates remain."""
    prefixes = stored(
        _compute_prefixes(unsettled.join(texts.hint("merge"), "doc_id"), similarity),
        "prefixes",
    )
    prefixes = stored(_flag_prefixes(prefixes), "marked-prefixes")
    pairs = stored(
        _remaining_pairs(
            prefixes.where("NOT is_crowded"), unsettled, similarity.percent
        ),
        "remaining-pairs",
    )
    if not pairs.isEmpty():
        yield _build_verified_forests(pairs, texts, similarity)
    if not (dense_prefixes := prefixes.where("is_crowded")).isEmpty():
        yield find_dense_cluster_edges(
            dense_prefixes, texts, similarity.width, similarity.percent
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySpec = SimilaritySpec()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``.

    A text that is null or has no words has no shingles and matches nothing, not even an identical text. Texts are
    never truncated. Rows with a null ``doc_id`` are dropped, duplicate ids keep the text that sorts first, and other
    columns are ignored. Empty input returns no rows.
    """
    docs = select_unique_docs(docs)
    sketches = stored(_compute_sketches(docs, similarity), "sketches")
    non_empty = sketches.where("n_shingles > 0")
    originals = (
        non_empty.groupBy("digest")
        .agg(expr("min(doc_id) AS original"), expr("count(*) AS n"))
        .where("n > 1")
    )
    duplicates = (
        non_empty.join(prepare_lookup(originals), "digest")
        .where("doc_id != original")
        .select("doc_id", "original")
    )
    duplicates = stored(duplicates, "copies")

    followers = stored(
        _pair_with_bucket_leaders(
            non_empty.join(broadcast_if_small(duplicates), "doc_id", "anti")
        ),
        "followers",
    )
    pairs = stored(
        followers.selectExpr("doc_id", "leader AS partner").distinct(), "pairs"
    )
    paired_ids = broadcast_if_small(
        pairs.selectExpr("explode(array(doc_id, partner)) AS doc_id").distinct()
    )
    texts = stored(docs.join(paired_ids, "doc_id", "semi"), "paired-texts")
    roots = find_component_roots(
        _build_verified_forests(pairs, texts, similarity).distinct()
    )

    unresolved = stored(_find_unresolved_docs(followers, roots), "unsettled")
    if not unresolved.isEmpty() and (
        edges := list(_find_remaining_edges(unresolved, texts, similarity))
    ):
        roots = find_component_roots(
            reduce(DataFrame.union, edges).union(roots).distinct()
        )

    all_docs = sketches.select("doc_id", "n_shingles").join(
        duplicates, "doc_id", "left"
    )
    grouped = _with_component(
        all_docs.withColumn("original", coalesce("original", "doc_id")),
        roots,
        "original",
    )
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id = component AS kept",
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilaritySpec = SimilaritySpec()
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``, with all columns."""
    duplicate_ids = materialize_with_cleanup(
        lambda: find_near_duplicate_groups(docs, similarity).where("NOT kept")[
            ["doc_id"]
        ],
        "dropped",
    )
    return deduplicate_by_id(docs, "doc_id", "text").join(
        broadcast_if_small(duplicate_ids), "doc_id", "anti"
    )
