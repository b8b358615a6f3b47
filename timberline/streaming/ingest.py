"""Append-only bronze tables fed incrementally from landing files.

A file stream with a declared schema lists the landing folder (recursively,
so nested batch folders are found), loads every file present on the first
run and only new files afterwards; the set of files already loaded is kept
in the stream's checkpoint beside the table. Runs use the ``availableNow``
trigger: process what has landed, then stop, which suits a scheduled job.
The parquet sink commits each micro-batch through its own log, so a retried
batch never duplicates rows and readers only see committed files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from timberline.session import run_dir


@dataclass(frozen=True)
class BronzeLayout:
    """Bronze table ``name`` lives at ``{root}/{name}``; its checkpoint at
    ``{root}/_checkpoints/{name}`` (the leading underscore keeps it out of scans)."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def start_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    schema: T.StructType,
    *,
    max_files_per_trigger: int | None = None,
    transform=None,
    archive_dir: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a file stream from ``source`` into ``table_path``.

    By default it processes what has landed and stops (``availableNow``), for
    scheduled runs; ``every="1 minute"`` keeps it running on that interval.

    With ``archive_dir``, loaded files are moved there after their batch has
    committed (Spark does this when the following batch runs, so the last
    batch of a run moves at the start of the next run). Later runs then list
    only recent files. The landing folder must be one this job may change,
    and ``archive_dir`` must lie outside it.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    stream: DataFrame = reader.parquet(source)
    if transform is not None:
        stream = transform(stream)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start(table_path)


def ingest_files(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    schema: T.StructType,
    **kwargs,
) -> str:
    """Load every not-yet-loaded file under ``source`` into the bronze table and wait."""
    query = start_ingest(spark, source, table_path, checkpoint, schema, **kwargs)
    query.awaitTermination()
    return table_path


def full_refresh(
    spark: SparkSession, source: str, name: str, schema: T.StructType, **kwargs
) -> BronzeLayout:
    """Discard ingest progress: reload every file into a new table with a new checkpoint.

    The previous table is neither appended to nor removed, so readers keep a
    complete table until they are pointed at the new one.
    """
    layout = BronzeLayout(run_dir(spark, f"bronze_refresh_{name}"))
    ingest_files(spark, source, layout.table(name), layout.checkpoint(name), schema, **kwargs)
    return layout
