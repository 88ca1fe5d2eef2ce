"""Queries that run each corpus operator with its production settings on a full table from a Parquet data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, sha2

from barloom.llm.additive_model import AdditiveModel
from barloom.llm.decontamination import find_benchmark_matches
from barloom.llm.extraction import extract_main_text
from barloom.llm.frames import stored
from barloom.llm.infilling import InfillingSpec, fill_in_middle, restore_text
from barloom.llm.near_duplicates import SimilaritySpec, find_near_duplicate_groups
from barloom.llm.ngram_hashes import HashedNgrams
from barloom.llm.packing import pack_pieces
from barloom.llm.pieces import decode_pieces, encode_pieces
from barloom.llm.quality import quality_score, train_quality_model
from barloom.llm.repeats import remove_duplicate_spans
from barloom.llm.resampling import importance_resample
from barloom.llm.sharding import assign_shards, compute_shard_id
from barloom.llm.tokens import tokenize_documents
from barloom.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from barloom.llm.vector_search import quantize, top_inner_products
from barloom.llm.warc import read_index, read_records, write_archive
from barloom.session import new_work_dir

QUALITY_THRESHOLD = 0.7
REPEAT_BYTES = 100
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
PIECE_MODEL_FILE = "piece_bpe_32k.model"
INFILLING_SPEC = InfillingSpec(seed=42, percent=50, suffix_first_percent=80)
NUM_SHARDS = 8
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on ``docs`` and the ``labels`` table in ``data_dir``, excluding the holdout set."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    )


def _tokenize_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_documents(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


def sequence_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece of ``docs`` with its token ``ids``, their checksum, and its position in the packed sequences.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return pack_pieces(_tokenize_with_checksums(docs, tokenizer_dir), SEQUENCE_TOKENS)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Like ``sequence_pieces``, but drop ``ids`` before packing to avoid materializing or shuffling them."""
    return pack_pieces(
        _tokenize_with_checksums(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, with match positions and edit distances."""
    return find_benchmark_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other embeddings by inner product for every 50th embedding, quantizing to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(col("embedding"), 256)
    )
    queries = vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return top_inner_products(vectors, queries, 5, skip_own=True)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score("text", fit_quality_model(docs, data_dir))
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per piece."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard.

    Assignment depends only on the document key, as recorded in the ``law`` column.
    """
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "octet_length(nvl(text, '')) + 1L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(docs, "doc_id", NUM_SHARDS).withColumn(
        "grown_shard", compute_shard_id("doc_id", NUM_SHARDS + 1)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word-bigram similarity and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilaritySpec(width=2, percent=80)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a WARC archive. Revisit records report the size of the response they refer to."""
    archive_dir = new_work_dir(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_records(read_index(spark, archive_dir), archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS stored_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    records = stored(records, "records")
    payloads = records.where("refers_to IS NULL").selectExpr(
        "page_id AS holder", "stored_bytes AS payload_bytes"
    )
    resolved_df = records.withColumn("holder", coalesce("refers_to", "page_id")).join(
        payloads, "holder", "left"
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and the digest of the deduplicated text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_spans(docs, REPEAT_BYTES).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format, split points, and digests of the output and restored text."""
    docs = fill_in_middle(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        INFILLING_SPEC,
    )
    return docs.select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form"), INFILLING_SPEC), 256).alias(
            "restored_sha256"
        ),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if it is in the 25% sample."""
    docs = read_table(spark, data_dir, "documents")
    target = read_table(spark, data_dir, "benchmark")
    return importance_resample(
        docs,
        target,
        25,
        min_words=20,
        seed=7,
        ngrams=HashedNgrams(longest=2, buckets=10_000),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), model_file
    )
    return decode_pieces(encoded_df.drop("text"), model_file).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
