"""Stored tables that are replaced whole, while readers keep what they have.

New content goes to new folders. One record file then names the new folder of
every table written together, so readers see all of them change at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.operators.changes import table_exists


def empty_dataset(spark: SparkSession, path: str) -> None:
    """Remove all rows stored at ``path``; only for folders that the calling run wrote itself."""
    nothing = spark.createDataFrame([], spark.read.parquet(path).schema)
    nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


class TableFolders:
    """Tables below ``folder``, each standing for the folder named last; one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.records = f"{folder}/records"
        self._written: set[str] = set()

    def new_path(self, table: str) -> str:
        path = f"{self.folder}/{table}-{uuid.uuid4().hex}"
        self._written.add(path)
        return path

    def history(self) -> DataFrame:
        """``number, table_name, path`` of every folder that was ever published."""
        if table_exists(self.spark, self.records):
            return self.spark.read.parquet(self.records)
        return self.spark.createDataFrame([], "number int, table_name string, path string")

    def paths(self) -> dict[str, str]:
        latest = self.history().groupBy("table_name").agg(F.max_by("path", "number").alias("path"))
        return {r.table_name: r.path for r in latest.collect()}  # one row per table

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.paths()[table])

    def publish(self, paths: dict[str, str]) -> None:
        number = (self.history().agg(F.max("number")).first()[0] or 0) + 1
        rows = [(number, table, path) for table, path in paths.items()]
        records = self.spark.createDataFrame(rows, "number int, table_name string, path string")
        records.coalesce(1).write.mode("append").parquet(self.records)

    def empty_replaced(self, paths: list[str]) -> list[str]:
        """Empty replaced folders that this object wrote; returns the others, left to whoever keeps the storage."""
        own = [path for path in paths if path in self._written]
        for path in own:
            empty_dataset(self.spark, path)
        return [path for path in paths if path not in own]
