"""Training examples from logged conversations, without their earlier snapshots.

Chat logs often store a conversation again after every turn, so most records
are beginnings of longer ones. A rolling hash over the turns identifies every
beginning; a conversation whose full hash is a beginning of a longer one is
removed by an anti-join, and of equal conversations the smallest id stays.
Only what is left is rendered.

Everything runs as DataFrame operations. A rendered conversation is one row, so
the turns of one conversation meet in one task; common turns, common beginnings
and repeated conversations do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with ``place`` from 1, ``size`` and the rolling hash ``h1``, ``h2`` up to each.

    The hash combines position, role and text of all turns so far.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order))
    for name, seed in (("h1", 1), ("h2", 2)):
        own = F.xxhash64(F.lit(seed), "place", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
        placed = placed.withColumn(name, F.bit_xor(own).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return placed.withColumn("size", F.count("*").over(Window.partitionBy("conv_id")))


def longest_conversations(placed: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_copies`` of the conversations that begin no longer one."""
    whole = placed.where("place = size").groupBy(F.col("size").alias("place"), "h1", "h2")
    whole = whole.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    beginnings = placed.where("place < size").select("place", "h1", "h2").distinct()
    return whole.join(beginnings, ["place", "h1", "h2"], "left_anti").select("conv_id", "n_copies")


def rendered(turns: str) -> Column:
    """One text for all turns. Turn markers inside a text are broken up, so none can be forged."""

    def safe(text: Column) -> Column:
        return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))

    def one(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit("unknown"))
        return F.concat(F.lit(TURN_START), safe(role), F.lit("\n"), safe(turn["text"]), F.lit(f"{TURN_END}\n"))

    return F.array_join(F.transform(turns, one), "")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render every maximal conversation of ``conv_id``, ``turn``, ``role``, ``text`` rows.

    Returns ``conv_id``, ``n_turns``, ``n_copies`` (equal conversations, itself
    included) and ``text``. Repeated rows count once. Turns that share a number
    follow by role and text, turns without a number come last. A null text is
    empty, a null role reads "unknown". Rows without ``conv_id`` belong to no
    conversation and are left out. Other columns are ignored.
    """
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    placed = numbered_turns(turns)
    kept = placed.join(longest_conversations(placed), "conv_id")
    whole = kept.groupBy("conv_id", "n_copies").agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns")
    )
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), "n_copies", rendered("turns").alias("text")
    )


def chat_examples(spark: SparkSession, root: str) -> DataFrame:
    """All logged conversations as training texts."""
    return format_conversations(spark.read.parquet(f"{root}/conversations.parquet"))
