"""Sample documents that resemble a target dataset using importance resampling on hashed n-grams.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The corpus and the target
are each modelled as a distribution over hash buckets. A document's weight is the mean log ratio of the two over its
n-grams, looked up in an array. Adding Gumbel noise and taking the top scores (Gumbel top-k) gives a weighted sample
without replacement.

Texts are scanned twice and never shuffled. Quickselect finds the cutoff, and only the sampled rows are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from barloom.llm.arrays import group_sums, releasing_memory
from barloom.llm.draws import gumbel_noise
from barloom.llm.frames import select_unique_docs, deduplicate_by_id, stored
from barloom.llm.ngram_hashes import HashedNgrams
from barloom.llm.quickselect import compare_key, select_kth_smallest
from barloom.operators.ordered import numbered
from barloom.session import broadcast_if_small, run_concurrently

# Log ratios, weights and scores are fixed-point integers in units of 1/SCALE nats, so sums are exact in any order.
SCALE = 1000

_SORT_COLUMNS = ["loss", "doc_id"]


def bucket_counts(texts: DataFrame, ngrams: HashedNgrams) -> np.ndarray:
    """Count the n-gram features of ``text`` per hash bucket over all rows. Each task emits one count per bucket."""

    @releasing_memory
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ngrams.buckets, np.int64)
        for batch in batches:
            for features in ngrams.of_texts(batch["text"]):
                np.add.at(counts, features.buckets, 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonempty_buckets, counts[nonempty_buckets]], ["bucket", "count"]
        )

    partial_counts = texts.select(col("text").cast("binary")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = partial_counts.groupBy("bucket").sum("count").toArrow()
    counts = np.zeros(ngrams.buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def compute_bucket_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's scaled log ratio of target to corpus probability, from counts with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus, target)
    )
    return np.floor(
        SCALE * np.log((target + 1.0) * corpus_total / ((corpus + 1.0) * target_total))
    ).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, ngrams: HashedNgrams
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the features' mean log ratio rounded down."""
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    @releasing_memory
    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, totals = np.zeros((3, len(batch)), np.int64)
            for length, rows, buckets in ngrams.of_texts(batch["text"]):
                offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
                n_words += np.diff(offsets) * (length == 1)
                n_features += np.diff(offsets)
                totals += group_sums(broadcast_ratios.value.take(buckets), offsets)
            columns = [
                batch["doc_id"],
                n_words,
                n_features,
                totals // np.maximum(n_features, 1),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_words", "n_features", "weight"]
            )

    texts = docs.select("doc_id", col("text").cast("binary"))
    return texts.mapInArrow(
        compute_weights, "doc_id long, n_words long, n_features long, weight long"
    )


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    *,
    min_words: int = 0,
    seed: int = 0,
    ngrams: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words``, rounded down, favouring those like ``target``.

    Returns every ``doc_id`` with its ``n_features``, ``weight``, ``score`` and, if sampled, its 1-based ``rank``.
    The highest scores are selected, with ties broken by the smaller id.

    Null texts are treated as empty in both inputs. A text without words has no features and weight 0, and texts are
    never truncated. Rows with a null ``doc_id`` are dropped, duplicate ids resolve to the smallest text, and other
    columns are ignored. Every row of ``target`` is counted, including duplicates; an empty target is treated as
    uniform over the buckets. An empty corpus returns no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError(
            f"the share to draw must lie between 0 and 100 percent, not {percent}"
        )
    docs = select_unique_docs(docs)
    counts = run_concurrently(
        docs.sparkSession,
        lambda: bucket_counts(docs, ngrams),
        lambda: bucket_counts(target, ngrams),
    )
    score = col("weight") + floor(SCALE * gumbel_noise(seed, "doc_id"))
    scored = compute_importance_weights(
        docs, compute_bucket_log_ratios(*counts), ngrams
    ).withColumn("score", score)
    scored = stored(scored, "scores").withColumn("loss", -col("score"))

    is_eligible = col("n_words") >= min_words
    is_sampled = lit(False)
    if sample_size := percent * scored.where(is_eligible).count() // 100:
        is_sampled = is_eligible & compare_key(
            _SORT_COLUMNS,
            "<=",
            select_kth_smallest(scored.where(is_eligible), _SORT_COLUMNS, sample_size),
        )
    # The noise spreads even equal weights over thousands of scores, so the block of rows for each score stays small.
    ranked = numbered(scored.where(is_sampled), [], ["doc_id"], col("loss")).withColumn(
        "rank", col("position") + 1
    )
    result = ranked.unionByName(scored.where(~is_sampled), allowMissingColumns=True)
    return result.select("doc_id", "n_features", "weight", "score", "rank")


def select_sampled_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the documents ranked in ``sample``, a result of ``importance_resample``, with all columns and ``rank``.

    The top n ranks are themselves a valid sample of size n, so one result serves any smaller budget. Rows with a null
    ``doc_id`` are dropped, and duplicate ids resolve to the row that was scored. An existing ``rank`` column is
    replaced. Returns no rows if either input is empty. Texts are shuffled only for duplicate ids or very large samples.
    """
    ranks = stored(sample.select("doc_id", "rank").dropna(), "winners")
    return deduplicate_by_id(docs.drop("rank"), "doc_id", "text").join(
        broadcast_if_small(ranks), "doc_id"
    )


def kl_divergence(target: np.ndarray, corpus: np.ndarray) -> float:
    """Return the Kullback-Leibler divergence KL(target || corpus) in nats, from counts with add-one smoothing."""
    target_probs, corpus_probs = (
        (counts + 1.0) / (counts.sum() + len(counts)) for counts in (target, corpus)
    )
    return float(np.sum(target_probs * np.log(target_probs / corpus_probs)))


def kl_reduction(
    docs: DataFrame,
    sampled_docs: DataFrame,
    target: DataFrame,
    ngrams: HashedNgrams = HashedNgrams(),
) -> float:
    """Return how much closer ``sampled_docs`` is to ``target`` than ``docs`` is, as KL divergence in nats.

    This is the paper's metric for comparing samples before training a model on them. The full ``text`` of every row
    is counted, including duplicates. Null texts are treated as empty, and an empty input as uniform over the buckets.
    """
    count_jobs = (
        partial(bucket_counts, texts, ngrams) for texts in (docs, sampled_docs, target)
    )
    corpus_counts, sample_counts, target_counts = run_concurrently(
        docs.sparkSession, *count_jobs
    )
    return kl_divergence(target_counts, corpus_counts) - kl_divergence(
        target_counts, sample_counts
    )
