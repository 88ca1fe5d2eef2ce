"""Test the built-in corpus queries and the corpus pipeline on the sample tables."""

import base64
import hashlib
import html
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from barloom.llm import queries, queries_sql
from barloom.llm.frames import stored
from barloom.llm.packing import build_packed_sequences
from tests.llm.support import (
    DOCS_SCHEMA,
    prose,
    perturb_words,
    collect_rows,
    fetch_sql_rows,
)
from tests.llm.test_repeats import reference_repeated_spans
from tests.llm.test_sharding import reference_jump_hash


def read_table_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    "query, sql, source",
    [
        pytest.param(
            queries.nearest_vectors,
            queries_sql.NEAREST_VECTORS_SQL,
            "embeddings",
            id="nearest_vectors",
        ),
        pytest.param(
            queries.near_duplicates,
            queries_sql.NEAR_DUPLICATES_SQL,
            "documents",
            id="near_duplicates",
        ),
        pytest.param(
            queries.url_verdicts,
            queries_sql.URL_VERDICTS_SQL,
            "pages",
            id="url_verdicts",
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql, source):
    assert collect_rows(query(spark, sample_dir)) == fetch_sql_rows(
        sql, sample_dir, source
    )


def test_benchmark_leaks_include_all_verbatim_matches(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    verbatim = {
        (doc_id, item_id, 0)
        for doc_id, text in docs
        for item_id, item in items
        if item.lower() in text.lower()
    }
    leaks = set(
        collect_rows(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_id", "edits"
        )
    )
    assert verbatim and verbatim <= leaks and len(leaks) <= 1.2 * len(verbatim)


def test_quality_model_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, sample_dir)
    rows = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_page_texts_match_article_content(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_rows(queries.page_texts(spark, sample_dir)) == sorted(
        expected, key=repr
    )


def test_document_shards_report_size_checksum_and_shard_for_every_document(
    spark, sample_dir
):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    rows = queries.document_shards(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 1, zlib.crc32(text)) for n, text in texts.items()
    )
    assert {row.shard for row in rows} == set(range(8)) and all(
        row.grown_shard in (row.shard, 8) for row in rows
    )
    keys = {
        row.doc_id: xxh64_intdigest(str(row.doc_id).encode(), seed=42) for row in rows
    }
    assert all(
        (row.shard, row.grown_shard)
        == tuple(reference_jump_hash(keys[row.doc_id], n) for n in (8, 9))
        for row in rows
    )


def test_archived_pages_are_deduplicated_by_payload(spark, sample_dir):
    payloads = {
        page_id: (page or "").encode()
        for page_id, page in read_table_rows(sample_dir, "pages", "page_id", "html")
    }
    canonical_ids = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    expected = []
    for page_id, payload in payloads.items():
        record_fields = (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    assert collect_rows(queries.archived_pages(spark, sample_dir)) == sorted(
        expected, key=repr
    )


def test_archived_pages_report_full_payload_size_and_digest(spark, folder):
    pages = {"page_id": [1, 2, 3], "url": ["http://a/"] * 3, "html": ["é", "é", None]}
    pq.write_table(pa.table(pages), f"{folder}/pages.parquet")
    full_digest, empty_digest = (
        base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        for text in ("é", "")
    )
    expected = [
        (1, 2, full_digest, "revisit", 2),
        (2, 2, full_digest, "response", None),
        (3, 0, empty_digest, "response", None),
    ]
    assert collect_rows(queries.archived_pages(spark, folder)) == expected


def test_repeated_passages_match_brute_force(spark, sample_dir):
    expected = []
    for doc_id, (spans, retained) in reference_repeated_spans(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 100
    ).items():
        num_removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                len(retained) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert collect_rows(queries.repeated_passages(spark, sample_dir)) == sorted(
        expected, key=repr
    )


def test_each_pipeline_stage_removes_only_its_target_content(spark, folder):
    rng = random.Random(0)
    benchmark_item = prose(rng, 30)
    passage = prose(rng, 60)
    texts = {n: prose(rng, rng.randint(150, 400)) for n in range(300)}
    # Synthetic prose, deliberately corrupted for this test.
    texts |= {n: "$$$ ".join(prose(rng, 200).split()) for n in range(300, 360)}
    texts |= {
        360: texts[0],
        361: perturb_words(rng, texts[1], 1),
        362: f"{prose(rng, 200)} {benchmark_item}",
    }
    texts |= {
        2: f"{texts[2]}\n{passage}",
        3: f"{(original_text := texts[3])} {passage}",
    }
    docs = [
        {"doc_id": n, "text": text, "lang": None, "source": "s", "n_chars": len(text)}
        for n, text in texts.items()
    ]
    docs[0]["lang"] = "en"
    pq.write_table(pa.Table.from_pylist(docs), f"{folder}/documents.parquet")
    pq.write_table(
        pa.table({"doc_id": range(360), "quality": [1] * 300 + [0] * 60}),
        f"{folder}/labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_item]}),
        f"{folder}/benchmark.parquet",
    )

    df = input_df = queries.read_table(spark, folder, "documents")
    remaining_ids = set(texts)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(300, 360), [360, 361], [], [362]]
    ):
        df, remaining_ids = stored(stage(spark, df, folder), name), remaining_ids - set(
            removed_ids
        )
        assert df.dtypes == input_df.dtypes and sorted(
            row.doc_id for row in df.collect()
        ) == sorted(remaining_ids)
    texts[3] = f"{original_text} "
    assert collect_rows(df, "doc_id", "text", "n_chars") == sorted(
        ((n, texts[n], len(texts[n])) for n in remaining_ids), key=repr
    )
    packed_df = corpus_pipeline.run(spark, folder)
    assert collect_rows(packed_df.drop("ids")) == collect_rows(
        queries.sequence_layout(df)
    )
    assert all(zlib.crc32(row.ids) == row.ids_crc32 for row in packed_df.collect())


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_pipeline_stage_handles_edge_cases_and_empty_input(
    spark, folder, name, stage
):
    rng = random.Random(2)
    rows = [
        (1, None),
        (2, ""),
        (3, prose(rng, 60_000)),
        *2 * [(4, prose(rng, 50))],
        (None, prose(rng, 50)),
    ]
    colliding_columns = [
        "id",
        "row",
        "kept",
        "spans",
        "digest",
        "piece",
        "score",
        "target",
    ]
    docs = (
        spark.createDataFrame(rows, DOCS_SCHEMA)
        .coalesce(1)
        .selectExpr("*", *(f"'mine' AS {name}" for name in colliding_columns))
    )
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3, 4, None], "quality": [1] * 5}),
        f"{folder}/labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0, 1], "text": [prose(rng, 30), None]}),
        f"{folder}/benchmark.parquet",
    )
    result = stage(spark, docs, folder)
    if name == "packing":
        pieces = collect_rows(result, "doc_id", "length")
        assert (
            pieces[:2] == [(1, 1), (2, 1)]
            and [doc_id for doc_id, _ in pieces[-2:]] == [3, 4]
            and len(pieces) > 60
        )
    else:
        expected = rows if name in ("quality", "decontamination") else rows[:4]
        assert result.dtypes == docs.dtypes and collect_rows(result) == [
            (*row, *len(colliding_columns) * ["mine"]) for row in expected
        ]
    assert stage(spark, docs.limit(0), folder).isEmpty()


def test_packing_stage_preserves_token_ids(spark, folder):
    rng = random.Random(1)
    texts = [prose(rng, num_words) for num_words in (3, 40, 200, 900)]
    pieces = corpus_pipeline.pack_sequences(
        spark, spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA), folder
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<i4").tolist()
        for row in build_packed_sequences(pieces).collect()
    }
    ids = [[] for _ in texts]
    for row in pieces.orderBy("piece").collect():
        ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    assert ids == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, queries.END_ID]
        for text in texts
    ]
