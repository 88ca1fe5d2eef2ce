"""Document quality classifier: an additive model over features computed from the full text.

The model is trained on a bounded sample of the labelled documents. It has only a few thousand parameters, so it is
serialized in the task closure, and scoring a corpus takes a single pass with no shuffle. Scores depend only on the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, xxhash64

from barloom.llm.additive_model import AdditiveModel, fit_additive_model
from barloom.llm.arrays import chunk_slices, release_memory
from barloom.llm.frames import select_unique_docs, stored
from barloom.llm.text_features import FEATURES, extract_text_features
from barloom.session import broadcast_if_small

MAX_TRAINING_ROWS = 100_000
_CHUNK_BYTES = 1 << 19


def _extract_features(texts: pa.Array) -> np.ndarray:
    features = np.concatenate(
        [
            extract_text_features(texts[chunk])
            for chunk in chunk_slices(texts, _CHUNK_BYTES)
        ]
    )
    release_memory()
    return features


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Train a model of ``labels.quality`` on up to ``training_rows`` labelled documents, sampled by ``doc_id`` hash.

    Labels other than 0 and 1, labels with no matching document and rows with a null id are ignored. Multiple labels
    for a document are averaged into one example, and documents are deduplicated by id, keeping the minimum text. If
    there are no labels, the model scores every text 0.5.
    """

    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(offsets, _extract_features(texts).ravel())

    docs = select_unique_docs(docs)
    targets_df = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    sample_df = (
        targets_df.join(docs, "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    labelled_df = docs.join(
        broadcast_if_small(stored(sample_df, "training-labels")), "doc_id"
    )
    table = (
        labelled_df.select("doc_id", "target", features_udf("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, table["target"].to_numpy())


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability that the full ``text`` is high quality. Never null: null text is scored as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_extract_features(texts)))

    return score(text)


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, unchanged and regardless of id. Empty input stays empty."""
    return docs.where(quality_score("text", model) >= threshold)
