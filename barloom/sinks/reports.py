"""Writers that save reports as editions of CSV, JSON Lines or Parquet part files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.sinks.editions import new_edition

# Follow RFC 4180: escape quotes by doubling them and preserve whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV, globally sorted by ``order`` when the part files are read in filename order.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    rows = df.orderBy(*order) if order else df
    rows.selectExpr(*(f"string(`{column}`)" for column in df.columns)).write.csv(
        path, header=True, **CSV_DIALECT
    )


def write_csv_report(
    df: DataFrame, folder: str, order: Sequence[str] = (), name: str | None = None
) -> None:
    """Write a CSV report to a new edition, optionally named ``name``. See ``write_csv`` for the format."""
    with new_edition(folder, name) as path:
        write_csv(df, path, order)


def write_json_report(df: DataFrame, folder: str) -> None:
    """Write a JSON Lines report to a new edition, with one object per row."""
    with new_edition(folder) as path:
        df.write.json(path, ignoreNullFields=False)


def write_parquet_report(df: DataFrame, folder: str) -> DataFrame:
    """Write a Parquet report to a new edition and return a DataFrame that reads it back."""
    with new_edition(folder) as path:
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
