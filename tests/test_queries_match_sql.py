"""Tests that compare each built-in query with its reference SQL."""

import importlib
from functools import partial

import pytest

from barloom.plans.catalog import discover_queries
from barloom.session import run_concurrently
from tests.support import assert_matches_sql


def get_queries_with_sql():
    for name, query in discover_queries().items():
        sql_module = importlib.import_module(f"{query.__module__}_sql")
        if sql := getattr(sql_module, f"{name.upper()}_SQL", None):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(get_queries_with_sql()))
def test_query_matches_sql(spark, query, sql, table_dirs):
    def check_query(data_dir):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    run_concurrently(
        spark, *(partial(check_query, data_dir) for data_dir in table_dirs)
    )
