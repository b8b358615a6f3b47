"""Business analyses over the sales star and the plant facts.

Each operator aggregates first and combines afterwards: facts are reduced to
one row per (small) group with map-side partial aggregation before any
join, so a skewed key never moves a large share of raw rows through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timberline.functions.ratios import ratio_or_null, ratio_or_zero


def mix_adjusted_margin(
    lines: DataFrame,
    cell: Sequence[str],
    mix: str,
    net: str = "net_sales",
    cost: str = "cogs_total",
) -> DataFrame:
    """Margin per cell with the ``mix`` dimension's shares held fixed.

    ``w_c`` is the share of mix value ``c`` in all rows' net sales; the
    adjusted margin is ``sum(w_c * margin_c) / sum(w_c)`` over the mix values
    present in the cell, next to the cell's plain margin. Everything after
    the first aggregation works on one row per (cell, mix value), a table
    bounded by the dimensions, not by the data.
    """
    per = lines.groupBy(*cell, mix).agg(F.sum(net).alias("__net"), F.sum(cost).alias("__cost"))
    # Weights come from the same small aggregate through windows, so the
    # lines are scanned and aggregated once.
    mix_net = F.sum("__net").over(Window.partitionBy(mix))
    total = F.sum("__net").over(Window.partitionBy())
    joined = per.withColumn("__w", ratio_or_null(mix_net, total))
    joined = joined.withColumn("__margin", ratio_or_zero(F.col("__net") - F.col("__cost"), F.col("__net")))
    out = joined.groupBy(*cell).agg(
        F.sum("__net").alias("__cell_net"),
        F.sum("__cost").alias("__cell_cost"),
        F.sum(F.col("__w") * F.col("__margin")).alias("__wm"),
        F.sum("__w").alias("__ws"),
    )
    return out.select(
        *cell,
        ratio_or_zero(F.col("__cell_net") - F.col("__cell_cost"), F.col("__cell_net")).alias(
            "gross_margin_percent"
        ),
        ratio_or_null(F.col("__wm"), F.col("__ws")).alias("mix_adjusted_margin"),
    )


def margin_bridge(
    lines: DataFrame,
    segment: str,
    period: str,
    *,
    qty: str = "qty",
    revenue: str = "net_sales",
    standard_cost: str = "standard_cost",
    cost: str = "cogs_total",
) -> DataFrame:
    """Split the change in margin dollars between period 0 and 1 into
    volume, mix, price, cost and yield effects (one row).

    Per segment and period: units ``q``, share ``w = q / N``, unit price
    ``p``, unit standard cost ``b``, cost factor ``k = (cogs / q) / b`` and
    unit margin ``m = p - b k``. A segment missing from a period has ``q = 0``
    and borrows the other period's ``p``, ``b`` and ``k``. The five effects
    add up to ``margin_current - margin_prior`` exactly (up to rounding).
    """
    aggs = []
    for t in (0, 1):
        inp = F.col(period) == t
        aggs += [
            F.sum(F.when(inp, F.col(qty))).alias(f"q{t}"),
            F.sum(F.when(inp, F.col(revenue))).alias(f"r{t}"),
            F.sum(F.when(inp, F.col(standard_cost))).alias(f"s{t}"),
            F.sum(F.when(inp, F.col(cost))).alias(f"c{t}"),
        ]
    seg = lines.groupBy(segment).agg(*aggs)
    for t in (0, 1):
        q = F.col(f"q{t}")
        seg = (
            seg.withColumn(f"p{t}", ratio_or_null(F.col(f"r{t}"), q))
            .withColumn(f"b{t}", ratio_or_null(F.col(f"s{t}"), q))
            .withColumn(f"k{t}", ratio_or_null(ratio_or_null(F.col(f"c{t}"), q), F.col(f"b{t}")))
        )
    for x in ("p", "b", "k"):
        seg = seg.withColumn(f"{x}0", F.coalesce(F.col(f"{x}0"), F.col(f"{x}1"))).withColumn(
            f"{x}1", F.coalesce(F.col(f"{x}1"), F.col(f"{x}0"))
        )
    seg = seg.withColumn("q0", F.coalesce("q0", F.lit(0))).withColumn("q1", F.coalesce("q1", F.lit(0)))
    everything = Window.partitionBy()
    seg = (
        seg.withColumn("N0", F.sum("q0").over(everything))
        .withColumn("N1", F.sum("q1").over(everything))
        .withColumn("m0", F.col("p0") - F.col("b0") * F.col("k0"))
        .withColumn("m1", F.col("p1") - F.col("b1") * F.col("k1"))
        .withColumn("w0", ratio_or_null(F.col("q0"), F.col("N0")))
        .withColumn("w1", ratio_or_null(F.col("q1"), F.col("N1")))
    )
    c = F.col
    return seg.agg(
        F.sum(c("q0") * c("m0")).alias("margin_prior"),
        F.sum(c("q1") * c("m1")).alias("margin_current"),
        ((F.first("N1") - F.first("N0")) * F.sum(c("w0") * c("m0"))).alias("volume"),
        (F.first("N1") * F.sum((c("w1") - c("w0")) * c("m0"))).alias("mix"),
        F.sum(c("q1") * (c("p1") - c("p0"))).alias("price"),
        (-F.sum(c("q1") * (c("b1") - c("b0")) * c("k0"))).alias("cost"),
        (-F.sum(c("q1") * c("b1") * (c("k1") - c("k0")))).alias("yield_effect"),
    )


def rate_change_cells(
    lines: DataFrame,
    cell: Sequence[str],
    period: str,
    flag: str = "on_time_flag",
) -> DataFrame:
    """Cells whose on-time rate fell from period 0 to period 1.

    ``rate = lines with flag = 1 / lines``; only cells with lines in both
    periods are compared. ``late_lines_last`` counts period-1 lines not on time.
    """
    on_time = F.coalesce(F.col(flag) == 1, F.lit(False))
    agg = lines.groupBy(*cell).agg(
        F.count_if(F.col(period) == 0).alias("__n0"),
        F.count_if((F.col(period) == 0) & on_time).alias("__o0"),
        F.count_if(F.col(period) == 1).alias("__n1"),
        F.count_if((F.col(period) == 1) & on_time).alias("__o1"),
        F.count_if((F.col(period) == 1) & ~on_time).alias("late_lines_last"),
    )
    rated = agg.where((F.col("__n0") > 0) & (F.col("__n1") > 0)).select(
        *cell,
        (F.col("__o0") / F.col("__n0")).alias("rate_prev"),
        (F.col("__o1") / F.col("__n1")).alias("rate_last"),
        "late_lines_last",
    )
    return rated.where(F.col("rate_last") < F.col("rate_prev")).select(
        *cell,
        "rate_prev",
        "rate_last",
        (F.col("rate_last") - F.col("rate_prev")).alias("rate_change"),
        F.col("late_lines_last").cast("long"),
    )


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank_no"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a 1-based rank.

    A rank filter over a window: Spark plans a partial per-group limit before
    the shuffle (``WindowGroupLimit``), so at most ``k`` rows per group and
    task are moved, however many rows a hot group has.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w).cast("long"))
    return ranked.where(F.col(rank_name) <= k)


def fallen_cell_customers(
    lines: DataFrame,
    cell: Sequence[str],
    period: str,
    customer: str = "customer_id",
    flag: str = "on_time_flag",
    net: str = "net_sales",
) -> DataFrame:
    """Per (cell, customer) late net sales and lines of period 1, for cells
    whose on-time rate fell from period 0 to period 1.

    The lines are aggregated once per (cell, customer), carrying both the
    cell's rate inputs and the customer's late sales. That aggregate is
    checkpointed to the shared checkpoint folder, so the cell totals and the
    customer rows both read it without recomputing the lines. Cell totals are
    an ordinary aggregation (no cell ever sits in one task); the fallen cells,
    bounded by the cell dimensions, are broadcast back. Late means flag 0 or NULL.
    """
    on_time = F.coalesce(F.col(flag) == 1, F.lit(False))
    late = (F.col(period) == 1) & (F.col(flag).isNull() | (F.col(flag) == 0))
    per = lines.groupBy(*cell, customer).agg(
        F.count_if(F.col(period) == 0).alias("__n0"),
        F.count_if((F.col(period) == 0) & on_time).alias("__o0"),
        F.count_if(F.col(period) == 1).alias("__n1"),
        F.count_if((F.col(period) == 1) & on_time).alias("__o1"),
        F.sum(F.when(late, F.col(net))).alias("late_net_sales"),
        F.count_if(late).alias("late_lines"),
    ).checkpoint(eager=True)
    totals = per.groupBy(*cell).agg(*[F.sum(c).alias(c) for c in ("__n0", "__o0", "__n1", "__o1")])
    fallen = totals.where(
        (F.col("__n0") > 0)
        & (F.col("__n1") > 0)
        & (F.col("__o1") / F.col("__n1") < F.col("__o0") / F.col("__n0"))
    ).select(*[F.col(c).alias(f"__{c}") for c in cell])
    fallen = F.broadcast(fallen)
    cond = F.lit(True)
    for c in cell:
        cond = cond & per[c].eqNullSafe(fallen[f"__{c}"])
    return per.where(F.col("late_lines") > 0).join(fallen, cond, "left_semi").select(
        *cell, customer, "late_net_sales", "late_lines"
    )
