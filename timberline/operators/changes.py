"""Change handling: type-1 upserts, merges into a stored table, change feeds.

Type-1 rule: per key, the row with the greatest sequence value wins, whatever
order rows arrive in; on a tie the incoming change wins. Applying the same
changes twice, or in another order, gives the same table.

``merge_into_table`` keeps a parquet table upserted in place: the table is
stored in hash buckets of the key (``bucket`` partition column), and a merge
rewrites only the buckets its changes touch. Untouched buckets are never
read or written, so the cost of a merge follows the size of the change, not
of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.operators.dedupe import latest_per_key, latest_values

BUCKET = "bucket"
_PRIORITY = "__change_priority"


def apply_changes(
    target: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Type-1 upsert of ``changes`` into ``target`` (or into nothing).

    Changes win ties against the target. ``exclude`` names change columns
    that are not stored (for instance a load-bookkeeping column).
    """
    changes = changes.drop(*exclude)
    if target is None:
        return latest_per_key(changes, keys, sequence_by)
    both = target.select(*changes.columns).withColumn(_PRIORITY, F.lit(0)).unionByName(
        changes.withColumn(_PRIORITY, F.lit(1))
    )
    return latest_per_key(both, keys, sequence_by, tie_breakers=[_PRIORITY]).drop(_PRIORITY)


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """Stable hash bucket of a key (the same on every run and cluster size)."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def merge_into_table(
    spark: SparkSession,
    table_path: str,
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    staging_path: str,
    *,
    buckets: int = 64,
    exists: bool = True,
    partition_value: Column | None = None,
) -> None:
    """Upsert ``changes`` into the bucketed parquet table at ``table_path``.

    ``partition_value`` replaces the hash bucket with an expression that
    groups keys that change together (for order lines, the order month), so
    a large batch rewrites only the partitions it touches. It must never
    change for a key: a version landing in another partition would leave the
    old one in place. Hash buckets are always safe; they spread keys evenly
    but let a large batch touch every bucket.

    1. tag changes with their bucket; the touched buckets are few values;
    2. read only those buckets of the table (partition pruning) and apply the
       type-1 rule to them and the changes;
    3. write the merged buckets to ``staging_path`` (never to a path being
       read), then swap exactly those buckets into the table with a dynamic
       partition overwrite.

    ``staging_path`` belongs to this one merge. Once the staged copy is whole,
    a record beside it says so, and a replay after a crash only repeats the
    swap: a swap cut short may have removed buckets, so the table is no longer
    a safe source. Large buckets are written by several tasks.
    """
    complete = f"{staging_path}_complete"
    if not table_exists(spark, complete):
        _stage_merge(spark, table_path, changes, keys, sequence_by, staging_path, buckets, exists, partition_value)
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(complete)
    staged = spark.read.parquet(staging_path)
    (
        # A first merge appends: after a failed first attempt the folder may
        # exist with no committed files, and the replay must still succeed.
        staged.write.mode("overwrite" if exists else "append")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(table_path)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _stage_merge(
    spark: SparkSession,
    table_path: str,
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    staging_path: str,
    buckets: int,
    exists: bool,
    partition_value: Column | None,
) -> None:
    """Write the new content of every bucket that ``changes`` touch to ``staging_path``."""
    bucket = bucket_of(keys, buckets) if partition_value is None else partition_value
    tagged = changes.withColumn(BUCKET, bucket)
    if exists:
        touched = tagged.select(BUCKET).distinct()
        current = spark.read.parquet(table_path).join(F.broadcast(touched), BUCKET, "left_semi")
        both = current.select(*tagged.columns).withColumn(_PRIORITY, F.lit(0)).unionByName(
            tagged.withColumn(_PRIORITY, F.lit(1))
        )
    else:
        both = tagged.withColumn(_PRIORITY, F.lit(1))
    merged = latest_per_key(both, [BUCKET, *keys], sequence_by, tie_breakers=[_PRIORITY]).drop(
        _PRIORITY
    )
    merged.hint("rebalance", F.col(BUCKET)).write.mode("overwrite").partitionBy(BUCKET).parquet(staging_path)


def _same(a: str, b: str, columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def _classify(old: str, new: str, columns: Sequence[str]) -> Column:
    return (
        F.when(F.col(old).isNull() & F.col(new).isNotNull(), F.lit("insert"))
        .when(F.col(old).isNotNull() & F.col(new).isNull(), F.lit("delete"))
        .when(F.col(old).isNotNull() & ~_same(old, new, columns), F.lit("update"))
    )


def change_feed(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rows inserted, deleted or updated between two snapshots keyed by ``keys``.

    Output: the keys, ``change_type`` and ``before`` / ``after`` structs with
    all snapshot columns (NULL on the side where the row is absent). Columns
    compare with NULL equal to NULL; unchanged keys are absent.
    """
    cols = [c for c in new.columns if c not in keys]
    o = old.select(*keys, F.struct(*cols).alias("before"))
    n = new.select(*keys, F.struct(*cols).alias("after"))
    joined = o.join(n, list(keys), "full_outer")
    typed = joined.withColumn("change_type", _classify("before", "after", cols))
    return typed.where(F.col("change_type").isNotNull()).select(*keys, "change_type", "before", "after")


def change_feed_at(
    df: DataFrame, keys: Sequence[str], sequence_by: str, cutoff
) -> DataFrame:
    """Change feed between the type-1 snapshot as of ``cutoff`` and the latest one.

    Both snapshots come from one aggregation of ``df`` by the keys: each
    column's latest value overall, and its latest value among rows with a
    sequence before the cutoff. Partial aggregation keeps a hot key from
    concentrating in one task.
    """
    cols = [c for c in df.columns if c not in keys]
    seen_at = F.when(F.col(sequence_by) < F.lit(cutoff), F.col(sequence_by))
    folded = df.groupBy(*keys).agg(
        F.when(F.max(seen_at).isNotNull(), F.struct(*latest_values(cols, seen_at))).alias("before"),
        F.struct(*latest_values(cols, F.col(sequence_by))).alias("after"),
    )
    typed = folded.withColumn("change_type", _classify("before", "after", cols))
    return typed.where(F.col("change_type").isNotNull()).select(*keys, "change_type", "before", "after")
