"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Label the nodes of ``edges`` (``a``, ``b``) by the smallest node of their component.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, at the smallest node it knows. Each step
    is one aggregation and one join; neighbours are never gathered in one place.
    Steps are written below ``folder``, so lost executors cost one step at most.
    Returns ``node`` and ``component`` for every node that has an edge.
    """
    spark = edges.sparkSession
    current, before, step = edges.where("a <> b").select("a", "b"), None, 0
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        if step % 2 == 0:  # larger neighbours
            following = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:  # smaller neighbours, and the node itself
            smaller = both.where("b < a")
            reach = smaller.groupBy("a").agg(F.min("b").alias("least"))
            moved = smaller.join(reach, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            following = moved.union(reach.select("a", F.col("least").alias("b")))
        following.where("a <> b").distinct().write.parquet(f"{folder}/step-{step}")
        current = spark.read.parquet(f"{folder}/step-{step}")
        step += 1
        if step % 2 == 0:
            now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
            if now == before:
                break
            before = now
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(current.select("b", "b").distinct())
