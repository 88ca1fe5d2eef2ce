"""Read input tables from a folder with one ``TABLE.parquet`` per input, using the schemas in ``TABLE_SCHEMAS``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.functions.paths import PUBLIC_ROOT
from barloom.operators.calendars import listed_days, extract_trading_dates
from barloom.schemas import TABLE_SCHEMAS
from barloom.session import ensure_parallelism, new_work_dir
from barloom.sinks.reports import write_csv_report
from barloom.sources.raw_store import RawStore, StoreContents


@dataclass(frozen=True)
class Tables:
    """The tables in ``folder``, accessed by name, e.g. ``tables["raw_bars"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def store(self) -> StoreContents:
        """Return the store contents described by the tables."""
        return StoreContents.of_tables(
            self["store_files"], self["raw_bars"], self["receipts"]
        )

    def writable_store(self) -> RawStore:
        """Return a store backed by the tables that writes to a new folder, so jobs don't modify the tables."""
        return RawStore(
            self.spark, new_work_dir(self.spark, "store"), archive=self.store()
        )

    def public_files(self) -> DataFrame:
        return self["store_files"].where(col("path").startswith(f"{PUBLIC_ROOT}/"))

    def calendar_days(self) -> DataFrame:
        return listed_days(extract_trading_dates(self["calendar_files"]))

    def responses(self) -> DataFrame:
        """Return ``bar_responses``, partitioned so that payload parsing uses all cores."""
        return ensure_parallelism(self["bar_responses"], "response_id")

    def as_csv(self, name: str) -> str:
        """Export a list or manifest table to CSV, the input format that jobs expect, and return the output path."""
        path = new_work_dir(self.spark, name)
        write_csv_report(self[name], path)
        return path
