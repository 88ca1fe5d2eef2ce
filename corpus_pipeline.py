"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the table directory. All stages except the last
preserve the input columns, regardless of their names. Every stage processes texts of any length without truncation,
and returns an empty result for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barloom.llm.decontamination import remove_contaminated_docs
from barloom.llm.frames import materialize_with_cleanup
from barloom.llm.near_duplicates import SimilaritySpec, remove_near_duplicates
from barloom.llm.quality import filter_by_quality
from barloom.llm.queries import (
    QUALITY_THRESHOLD,
    REPEAT_BYTES,
    fit_quality_model,
    read_table,
    sequence_pieces,
)
from barloom.llm.repeats import deduplicate_substrings


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Rows are scored on text alone, so duplicates get the same result and no ID is needed. Null text is treated as empty.
    """
    return filter_by_quality(docs, fit_quality_model(docs, sf_dir), QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using 80% similarity on five-word shingles.

    Null and empty texts never match and are kept. Rows with a null ID are dropped, and duplicate IDs keep the
    lexicographically smallest text.
    """
    return remove_near_duplicates(docs, SimilaritySpec(width=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage, and drop documents that become empty as a result.

    Null and empty texts are unchanged. Rows with a null ID are dropped, and duplicate IDs keep the lexicographically
    smallest text. The ``n_chars`` column is recomputed if present.
    """
    deduplicated_docs = deduplicate_substrings(docs, REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated_docs
    return deduplicated_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts never match. Rows with the same ID, including a null ID, are kept or dropped together.
    """
    return remove_contaminated_docs(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each segment with its token IDs, sequence and offset.

    A null or empty text yields one segment containing only the EOS token. Rows with a null ID are dropped, duplicate
    IDs keep the lexicographically smallest text, and other columns are ignored.
    """
    return sequence_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir``, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir), name)
    return docs
