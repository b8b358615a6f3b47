"""Streaming type-1 merge: each micro-batch of landed files is merged on arrival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from timberline.operators.changes import merge_into_table, table_exists
from timberline.sources.folders import empty_dataset


def stream_merge(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    table_path: str,
    checkpoint: str,
    keys: Sequence[str],
    sequence_by: str,
    *,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
    partition_value=None,
) -> str:
    """Merge every landed file under ``source`` into the bucketed table, batch by batch.

    ``foreachBatch`` is at-least-once: after a failure Spark replays the
    batch with the same id. The merge is idempotent (latest sequence wins,
    ties identical) and its staging folder is named by batch id, so a replay
    changes nothing. Results do not depend on batch boundaries. A batch starts
    only when the one before can no longer be replayed; what that one staged
    in this run is then emptied. See ``merge_into_table`` for ``partition_value``.
    """
    staged: list[str] = []

    def empty_staged() -> None:
        while staged:
            empty_dataset(spark, staged.pop())

    def merge(batch: DataFrame, batch_id: int) -> None:
        empty_staged()
        exists = table_exists(spark, table_path)
        staging = f"{checkpoint}_staging/batch={batch_id}"
        new = not table_exists(spark, staging)
        merge_into_table(
            spark, table_path, batch, keys, sequence_by, staging,
            buckets=buckets, exists=exists, partition_value=partition_value,
        )
        if new:
            staged.append(staging)

    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    empty_staged()
    return table_path
