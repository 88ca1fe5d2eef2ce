"""Append-only Parquet sink for streaming queries in update mode."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.ordered import latest
from barloom.storage import exists


@dataclass(frozen=True)
class KeyedTable:
    """A table partitioned by ``batch_id`` and deduplicated on read, keeping the latest batch's row for each key.

    It holds output only; streaming state lives in Spark's state store. A micro-batch replayed after a restart
    appends the same rows again, which does not affect the deduplicated result.
    """

    folder: str
    schema: str
    keys: Sequence[str]

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(
            self._batch_folder(batch_id), mode="append", compression="zstd"
        )

    def changes(self, spark: SparkSession) -> DataFrame:
        """Return every version of every row, with its ``batch_id``."""
        return spark.read.schema(f"{self.schema}, batch_id bigint").parquet(
            *filter(exists, [self.folder])
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return latest(self.changes(spark), self.keys, ["batch_id"]).drop("batch_id")

    def without_stored(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Drop rows whose keys were already written by an earlier attempt of this batch. No other batch is read."""
        if not exists(batch_dir := self._batch_folder(batch_id)):
            return df
        return df.join(
            df.sparkSession.read.schema(self.schema).parquet(batch_dir),
            list(self.keys),
            "left_anti",
        )

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"
