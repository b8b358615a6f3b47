"""Realised selling prices against the external ERP price list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.functions.keys import sku_key


def price_per_sku(price_list: DataFrame) -> DataFrame:
    """One price per SKU: the mean of its non-NULL prices (NULL when none).

    Collapsing repeated SKUs first means a repeated price row can never
    repeat a sales line in the join that follows.
    """
    return price_list.groupBy("sku").agg(F.avg("list_price_usd").alias("list_price_usd"))


def match_price_list(
    lines: DataFrame, prices: DataFrame, family: str = "product_family", product_id: str = "product_id"
) -> DataFrame:
    """Add ``sku_key`` (family-0042, never truncated) and the matched list price.

    Matching is exact and case-sensitive. No join hint: the per-SKU price
    table grows with the product range, so the planner broadcasts it only
    while its measured size allows and otherwise sort-merges with skewed
    SKUs split by adaptive execution.
    """
    keyed = lines.withColumn("sku_key", sku_key(family, product_id))
    per_sku = price_per_sku(prices).withColumnRenamed("sku", "__sku")
    return keyed.join(per_sku, keyed["sku_key"] == per_sku["__sku"], "left").drop("__sku")


def realised_vs_list(totals: DataFrame, by: list[str]) -> DataFrame:
    """Revenue, units, mean list price and realised discount per group.

    ``totals`` holds sums over lines that share a list price. Revenue and units
    count every line; the mean list price only matched lines. Discount ``(L - revenue / units) / L`` is NULL when units are 0 or
    no line matched, and 0 when ``L`` is 0.
    """
    lines = F.col("order_lines")
    matched = F.sum(F.when(F.col("list_price_usd").isNotNull(), lines))
    agg = totals.groupBy(*by).agg(
        F.sum("total_net_sales").alias("realized_sales"),
        F.sum("units_sold").alias("units"),
        (F.sum(F.col("list_price_usd") * lines) / matched).alias("avg_list_price"),
    )
    lp = F.col("avg_list_price")
    discount = (
        F.when((F.col("units") == 0) | lp.isNull(), F.lit(None).cast("double"))
        .when(lp == 0, F.lit(0.0))
        .otherwise((lp - F.col("realized_sales") / F.col("units")) / lp)
    )
    return agg.withColumn("avg_discount_pct", discount)
