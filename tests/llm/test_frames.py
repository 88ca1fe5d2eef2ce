"""Tests for materializing and cleaning up intermediate tables in shared storage."""

from pathlib import Path
from urllib.parse import urlparse

from barloom.llm.frames import stored, materialize_with_cleanup
from tests.llm.support import collect_rows


def test_cleanup_removes_only_intermediate_tables(spark):
    table_paths = {}

    def record_path(name, df):
        table_paths[name] = Path(urlparse(df.inputFiles()[0]).path).parent
        return df

    def double_ids():
        return record_path(
            "inner", stored(input_df.selectExpr("2 * id AS id"), "inner")
        )

    def increment_ids():
        return record_path(
            "middle", materialize_with_cleanup(double_ids, "middle")
        ).selectExpr("id + 1 AS id")

    input_df = record_path("given", stored(spark.range(3), "given"))
    result_df = record_path("result", materialize_with_cleanup(increment_ids, "result"))
    assert collect_rows(result_df) == [(1,), (3,), (5,)]
    assert {name for name, path in table_paths.items() if path.exists()} == {
        "given",
        "result",
    }
