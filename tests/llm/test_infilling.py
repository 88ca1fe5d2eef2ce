"""Tests for fill-in-the-middle (FIM), using SQL and Python reference implementations and round-trip checks."""

import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barloom.llm.infilling import (
    UNIT_PATTERNS,
    InfillingSpec,
    UnitMatcher,
    fill_in_middle,
    restore_text,
)
from barloom.llm.queries import infilled_documents
from barloom.llm.queries_sql import INFILLED_DOCUMENTS_SQL
from tests.llm.support import (
    DOCS_SCHEMA,
    prose,
    collect_rows,
    fetch_sql_rows,
    write_texts,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "one",
    " a\t\r\nb  ",
    "x <P> y",
    "<M>",
    "a < P> <S <",
    "😀 é b c \0 d\x1c e\x85f",
]


def reference_infill(doc_id, text, spec):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[spec.unit], text)
    digest = hashlib.sha256(f"{spec.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    if (
        not text
        or any(sentinel in text for sentinel in spec.marks)
        or draws[2] % 100 >= spec.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, stop = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:stop], units[stop:])
    )
    segments = {
        "p": spec.prefix_mark + prefix,
        "s": spec.suffix_mark + suffix,
        "m": spec.middle_mark + middle,
    }
    fim_format = "spm" if draws[3] % 100 < spec.suffix_first_percent else "psm"
    return (
        doc_id,
        len(units),
        fim_format,
        len(prefix),
        len(middle),
        "".join(map(segments.get, fim_format)),
    )


@given(st.text("ab \n\t😀"), st.sampled_from(sorted(UNIT_PATTERNS)), st.integers(1, 40))
def test_unit_end_offsets_are_independent_of_chunk_size(text, unit, match_chars):
    assert list(UnitMatcher(unit, match_chars).ends(text)) == [
        match.end() for match in re.finditer(UNIT_PATTERNS[unit], text)
    ]


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_output_matches_reference_and_round_trips(spark, unit):
    spec = InfillingSpec(5, 90, 40, unit, "<|pre|>", "<|suf|>", "<|mid|>")
    rows = list(
        enumerate(
            12 * [*EDGE_CASE_TEXTS, "a\nb c\n\nd", "has <|mid|> inside", "<|pre| <| |>"]
        )
    )
    result_df = fill_in_middle(spark.createDataFrame(rows, DOCS_SCHEMA), spec)
    assert collect_rows(result_df.drop("text")) == sorted(
        (reference_infill(*row, spec) for row in rows), key=repr
    )
    restored_df = result_df.select(
        "doc_id", restore_text(col("output"), col("form"), spec)
    )
    assert dict(restored_df.collect()) == {doc_id: text or "" for doc_id, text in rows}


def test_query_matches_reference_sql(spark, sample_dir):
    assert collect_rows(infilled_documents(spark, sample_dir)) == fetch_sql_rows(
        INFILLED_DOCUMENTS_SQL, sample_dir, "documents"
    )


def test_query_matches_reference_sql_on_edge_cases_and_long_texts(spark, folder):
    write_texts(
        folder,
        "documents",
        10 * EDGE_CASE_TEXTS
        + 4 * [prose(random.Random(0), 1000) * 400, " " * 2_000_000],
    )
    assert collect_rows(infilled_documents(spark, folder)) == fetch_sql_rows(
        INFILLED_DOCUMENTS_SQL, folder, "documents"
    )


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    schema = f"{DOCS_SCHEMA}, Form int, row string, cuts string, `a.b` int"
    docs_df = spark.createDataFrame(
        2 * [(1, "a b c", 0, "r", "c", 7)] + [(None, "a b", 0, None, None, None)],
        schema,
    )
    result_df = fill_in_middle(docs_df, InfillingSpec(percent=100))
    _, *expected = reference_infill(1, "a b c", InfillingSpec(percent=100))
    null_id_row = (None, "a b", None, None, None, 2, "plain", None, None, "a b")
    assert collect_rows(result_df) == 2 * [(1, "a b c", "r", "c", 7, *expected)] + [
        null_id_row
    ]
    assert fill_in_middle(docs_df.limit(0)).collect() == []


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The input is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF2062') AS text")
    assert collect_rows(
        fill_in_middle(docs_df, InfillingSpec(percent=0)), "n_units", "output"
    ) == [(2, "a� b")]


def test_plan_computes_cut_offsets_once_without_shuffle(spark, folder, capsys):
    write_texts(folder, "documents", ["a b"])
    infilled_documents(spark, folder).explain()
    plan = capsys.readouterr().out
    assert plan.count("cut_offsets(") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "settings",
    [
        {"unit": "page"},
        {"percent": 101},
        {"prefix_mark": ""},
        {"prefix_mark": "<S>"},
        {"middle_mark": "##"},
    ],
)
def test_rejects_invalid_or_irreversible_settings(settings):
    with pytest.raises(ValueError):
        InfillingSpec(**settings)
