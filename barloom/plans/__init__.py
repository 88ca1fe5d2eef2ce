"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module provides
reference DuckDB SQL for the corresponding query module, which the tests use to verify its results.
"""
