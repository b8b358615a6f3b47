"""Freight shared out over the order lines that a mill's shipments carried.

Shipments name no order. Those of one month, mill and product form a cell, whose
cost the lines shipped in that month from that mill share in proportion to units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["ship_month", "mill_id", "product_id"]


def shipped_sums(lines: DataFrame) -> DataFrame:
    """Units, net sales and gross margin per cell and customer, of lines with a shipping date."""
    return lines.where("ship_date_key IS NOT NULL").groupBy(
        F.expr("ship_date_key div 100").alias("ship_month"), "mill_id", "product_id", "customer_id"
    ).agg(
        F.sum("qty").alias("units"),
        F.sum(F.col("net_price") * F.col("qty")).alias("net_sales"),
        F.sum((F.col("net_price") - F.col("cogs")) * F.col("qty")).alias("gross_margin"),
    )


def margin_after_freight(sums: DataFrame, shipments: DataFrame) -> DataFrame:
    """What each customer leaves after product cost and freight, and the freight that no line explains.

    ``sums`` comes from ``shipped_sums`` and is read three times, so pass a
    stored table. Freight over all rows adds up to the cost of all shipments:
    the row of kind ``unassigned`` holds that of cells without lines.
    """
    costs = shipments.groupBy(F.expr("date_key div 100").alias("ship_month"), "mill_id", "product_id").agg(
        F.coalesce(F.sum("ship_cost_usd"), F.lit(0.0)).alias("cost")
    )
    carried = sums.groupBy(*CELL).agg(F.sum("units").alias("cell_units"))
    rates = costs.join(carried, CELL).select(*CELL, (F.col("cost") / F.col("cell_units")).alias("unit_freight"))
    customers = sums.join(rates, CELL, "left").groupBy("customer_id").agg(
        F.sum("net_sales").alias("net_sales"),
        F.sum("gross_margin").alias("gross_margin"),
        F.coalesce(F.sum(F.col("unit_freight") * F.col("units")), F.lit(0.0)).alias("freight"),
    )
    rest = costs.join(carried, CELL, "left_anti").agg(F.coalesce(F.sum("cost"), F.lit(0.0)).alias("freight"))
    return customers.select(
        F.lit("customer").alias("row_kind"), "*", (F.col("gross_margin") - F.col("freight")).alias("margin_after_freight")
    ).unionByName(rest.withColumn("row_kind", F.lit("unassigned")), allowMissingColumns=True)
