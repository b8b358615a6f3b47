"""Referential checks of a fact against its dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyCheck:
    """Fact column ``fact_key`` must match ``dim_key`` of ``dim``."""

    dimension: str
    fact_key: str
    dim: DataFrame
    dim_key: str


def orphan_keys(fact: DataFrame, checks: Sequence[KeyCheck]) -> DataFrame:
    """Per dimension: lines with a NULL key, lines whose key matches nothing,
    and the number of distinct unmatched keys.

    The fact is scanned once: its keys are unpivoted into
    ``(dimension, key)`` pairs and counted with map-side partial aggregation,
    so a hot key (one customer holding a large share of lines) collapses to
    one row per task before any shuffle. Only these counts meet the distinct
    dimension keys; repeated dimension rows cannot change the result. Every
    dimension has a row, also when the fact is empty.
    """
    pairs = ", ".join(f"'{c.dimension}', CAST(`{c.fact_key}` AS BIGINT)" for c in checks)
    keyed = fact.selectExpr(f"stack({len(checks)}, {pairs}) AS (dimension, key)")
    counts = keyed.groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("lines"))
    known = None
    for c in checks:
        part = c.dim.select(
            F.lit(c.dimension).alias("dimension"), F.col(c.dim_key).cast("bigint").alias("key")
        ).where(F.col("key").isNotNull())
        known = part if known is None else known.unionByName(part)
    known = known.distinct().withColumn("matched", F.lit(True))
    joined = counts.join(known, ["dimension", "key"], "left")
    orphan = F.col("key").isNotNull() & F.col("matched").isNull()
    def lines_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("lines"))), F.lit(0)).cast("long")

    per_dim = joined.groupBy("dimension").agg(
        lines_where(F.col("key").isNull()).alias("null_rows"),
        lines_where(orphan).alias("orphan_rows"),
        F.count_if(orphan).cast("long").alias("orphan_keys"),
    )
    names = fact.sparkSession.createDataFrame([(c.dimension,) for c in checks], "dimension string")
    return names.join(per_dim, "dimension", "left").fillna(0)
