"""Jobs that look after stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timberline.operators import star
from timberline.operators.erasure import CustomerTables
from timberline.session import run_dir
from timberline.sources.landing import Landing


def customer_tables(spark: SparkSession, root: str, folder: str) -> CustomerTables:
    """Every layer that names customers, stored below ``folder``: accounts and order lines as
    landed and as cleaned, and the sales star."""
    land = Landing(spark, root)
    kept = CustomerTables(
        spark, folder, accounts=("bronze_accounts", "silver_accounts"), clustered={"gold_sales": ("order_date", "order_line_id")}
    )
    kept.store({"bronze_accounts": land.accounts, "bronze_order_lines": land.order_lines})
    kept.store({
        "silver_accounts": star.current_accounts(kept.tables.read("bronze_accounts")),
        "silver_order_lines": star.current_order_lines(kept.tables.read("bronze_order_lines")),
    })
    kept.store({
        "gold_sales": star.gold_sales(
            kept.tables.read("silver_order_lines"), star.clean_products(land.products),
            land.market_regions, land.channels, land.mills, land.calendar_days,
        )
    })
    return kept


def forget_customers(spark: SparkSession, root: str, requests: DataFrame, folder: str | None = None) -> DataFrame:
    """Store the layers that name customers and clear them of those in ``requests``; reports rows per table."""
    return customer_tables(spark, root, folder or run_dir(spark, "customer_tables")).forget(requests)
