"""Parquet datasets: scans, overwrites, clustered layouts and one-off copies."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_parquet(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, schema=None
) -> DataFrame:
    """Batch scan by path; only ``columns`` are read from the files."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a dataset (or one batch folder of it). Returns the path."""
    df.write.mode(mode).parquet(path)
    return path


def write_clustered(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str] = (),
    max_records_per_file: int = 2_000_000,
    mode: str = "errorifexists",
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Lay rows out by ``keys`` so range reads skip files and row groups.

    Rows are range-partitioned on the keys (the boundaries come from a
    sample, so files get similar sizes) and sorted inside each file. Each
    file then covers a narrow key range that overlaps its neighbours at most
    on a boundary value, and the parquet min/max statistics let a pushed
    filter skip everything outside it. ``spread_by`` adds a high-cardinality
    column to the range key so that one hot key value (a peak sales day) can
    span several files instead of landing in a single task. ``finish`` adds
    columns after rows have moved to their file, so these are not shuffled; it
    must not shuffle rows itself.
    """
    dealt = df.repartitionByRange(*[F.col(k) for k in (*keys, *spread_by)])
    (
        (finish(dealt) if finish else dealt)
        .sortWithinPartitions(*keys)
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .parquet(path)
    )
    return path


def bootstrap_table(
    spark: SparkSession, source_path: str, table: str, schema=None
) -> bool:
    """Copy the files under ``source_path`` (read recursively) into a managed table.

    Does nothing when ``table`` already exists; returns whether it copied.
    """
    if spark.catalog.tableExists(table):
        return False
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    reader.parquet(source_path).write.mode("ignore").saveAsTable(table)
    return True
