"""Table-driven tests for column expressions."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barloom.functions import codes, documents, numbers, paths, times
from tests.support import parse_ts, day


def evaluate(spark, column_fn, values):
    input_df = spark.createDataFrame(pa.table({"value": list(values)}))
    return input_df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()


def with_timestamp_input(column_fn):
    return lambda col: column_fn(col.cast("timestamp_ntz"))


CASES = {
    "canonical_code": (
        codes.canonical_code,
        {
            "510300.sh": "510300.SH",
            " 000001. szse\n": "000001.SZ",
            "830001.BSE": "830001.BJ",
        }
        | dict.fromkeys(
            [
                "510300",
                "51030.SH",
                "510300.HK",
                "510300 .SH",
                "510300.x.SH",
                "SH",
                "",
                None,
            ]
        ),
    ),
    "is_canonical": (
        codes.is_canonical,
        {"600000.SH": True, "600000.SH\n": False, "600000.sh": False},
    ),
    "loose_date": (
        times.loose_date,
        {
            "20240229": day("2024-02-29"),
            "on 2024/01/02 at 9": day("2024-01-02"),
            "15820105": day("1582-01-05"),
        }
        | dict.fromkeys(["20230229", "2024-1-2", "00000101", "nan", "", None]),
    ),
    "range_end": (
        lambda col: times.parse_range_bound(col, is_end=True),
        {
            "2025-09-05": parse_ts("2025-09-05 23:59:59"),
            "20250309023000": parse_ts("2025-03-09 02:30"),
        }
        | dict.fromkeys(["202509051", "20250905240000", "20250905235960", None]),
    ),
    "strict_time": (
        times.strict_time,
        {"2025-09-05 09:30:00": parse_ts("2025-09-05 09:30")}
        | dict.fromkeys(
            [
                "2025-09-05 9:30:00",
                "2025-09-05",
                "2025-09-31 09:30:00",
                " 2025-09-05 09:30:00",
            ]
        ),
    ),
    "compact_time": (
        with_timestamp_input(times.compact_time),
        {"2025-03-09 02:30:00.5": "20250309023000"},
    ),
    "session_slot": (
        with_timestamp_input(times.session_slot),
        {
            f"2025-09-05 {time}": slot
            for time, slot in {
                "09:30": 0,
                "11:30": 120,
                "13:01": 121,
                "15:00": 240,
            }.items()
        }
        | {
            f"2025-09-05 {time}": None
            for time in ("09:29", "11:31", "13:00", "15:01", "10:00:00.000001")
        },
    ),
    "whole_amount": (
        numbers.whole_amount,
        {0.5: 0, 1.5: 2, 2.5: 2, -2.5: -2, 13260.6: 13261, None: 0, 1e30: None},
    ),
    "decimal_number": (
        numbers.decimal_number,
        {" -1.5e2 ": -150.0, ".5": 0.5, "+7.": 7.0}
        | dict.fromkeys(["NaN", "Infinity", "1d", "0x1p3", "1,5", ""]),
    ),
    "raw_file_of": (
        paths.raw_file_of,
        {
            "a/_b/_1_2_complete.json": "a/_b/bars_1_2.parquet",
            "_x_complete.json": "bars_x.parquet",
            "a/x.json": None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    column_fn, cases = CASES[name]
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


def test_safe_name_preserves_plain_names_and_hashes_others_without_collisions(spark):
    names = ["600000_SH", "a.b-c", "..", "../x", "_hidden", "", "x" * 300, "板块", "a*"]
    safe_names = evaluate(spark, paths.safe_name, names)
    assert safe_names[:2] == names[:2]
    assert len(set(safe_names)) == len(names)
    assert all(
        name.isalnum() and name.isascii() and len(name) == 64 for name in safe_names[2:]
    )


def test_malformed_json_handling_matches_strict_parser(spark):
    # Fuzz a synthetic document with truncations and random single-character edits.
    valid_json = '{"status": "complete", "rows": 12, "more": {"a": [1.5, null, true, "x\\"y"]}, "name": "z"}'
    rng = random.Random(3)
    texts = [valid_json[:length] for length in range(len(valid_json) + 1)]
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:pos]
            + rng.choice([*"{}[],:\"'\\ \n0x", ""])
            + valid_json[pos + rng.randrange(2) :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    def parses_as_struct(col):
        return documents.parse_json_object(
            col, "status: string, rows: variant, name: string"
        ).isNotNull()

    expected = {text: is_json_object(text) for text in texts}
    assert dict(zip(texts, evaluate(spark, parses_as_struct, texts))) == expected
    assert (
        dict(
            zip(
                texts,
                evaluate(
                    spark,
                    lambda col: documents.parse_json_variant(col).isNotNull(),
                    texts,
                ),
            )
        )
        == expected
    )
