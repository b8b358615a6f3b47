"""Cleaned and curated tables, their quality report and referential checks.

Jobs whose result is a stored table write it to a new folder under the
shared working folder and return the table read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.functions.dates import date_from_key
from timberline.operators import star
from timberline.operators.calendar import build_calendar as make_calendar
from timberline.operators.integrity import KeyCheck
from timberline.operators.integrity import orphan_keys as orphan_key_counts
from timberline.operators.quality import (
    SALES_RULE_NAME,
    SALES_RULES,
    all_rules_hold,
    expectation_report,
    rule_holds,
)
from timberline.plans.sales import CURRENT_LINES_SQL, GOLD_SALES_SQL, SalesData
from timberline.session import run_dir
from timberline.sources.files import write_clustered, write_parquet


def silver_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each order line, dropped when it breaks the quality rule."""
    return SalesData(spark, root).current_lines


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """One row per product: its latest delivery that has a SKU."""
    return SalesData(spark, root).products


def gold_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales star, written as the curated sales table laid out by order date."""
    path = write_clustered(
        SalesData(spark, root).gold_sales, run_dir(spark, "gold_sales"), ["order_date"],
        spread_by=["order_line_id"],
    )
    return spark.read.parquet(path)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return spark.read.parquet(write_parquet(df, run_dir(spark, name)))


def gold_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every stock snapshot with its mill name, written as the curated table."""
    land = SalesData(spark, root).landing
    return _written(spark, star.gold_inventory(land.stock_levels, land.mills), "gold_inventory")


def gold_production(spark: SparkSession, root: str) -> DataFrame:
    """Every production record with its mill name, written as the curated table."""
    land = SalesData(spark, root).landing
    return _written(spark, star.gold_production(land.mill_output, land.mills), "gold_production")


def gold_logistics(spark: SparkSession, root: str) -> DataFrame:
    """Every shipment record with its mill name, written as the curated table."""
    land = SalesData(spark, root).landing
    return _written(spark, star.gold_logistics(land.shipments, land.mills), "gold_logistics")


def sales_expectation_report(spark: SparkSession, root: str) -> DataFrame:
    """Passed and failed line counts per part of the sales quality rule."""
    latest = star.latest_order_lines(SalesData(spark, root).landing.order_lines)
    return expectation_report(latest, SALES_RULES, SALES_RULE_NAME)


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Current sales lines checked against every dimension they reference."""
    data = SalesData(spark, root)
    land = data.landing
    checks = [
        KeyCheck("product", "product_id", data.products, "product_id"),
        KeyCheck("customer", "customer_id", land.accounts, "customer_id"),
        KeyCheck("region", "region_id", land.market_regions, "region_id"),
        KeyCheck("channel", "channel_id", land.channels, "channel_id"),
        KeyCheck("mill", "mill_id", land.mills, "mill_id"),
        KeyCheck("order_date", "order_date_key", land.calendar_days, "date_key"),
    ]
    return orphan_key_counts(data.current_lines, checks)


def quality_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed per delivery folder and how many break each part of the sales rule.

    Counts every landed row as delivered (before the version pick), so a
    batch that brought bad rows is visible even when later corrections fix
    them. One aggregation pass with a conditional count per rule part.
    """
    lines = SalesData(spark, root).landing.order_lines
    fails = [
        F.count_if(~rule_holds(expr)).alias(f"failed_{name}") for name, expr in SALES_RULES.items()
    ]
    return lines.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.countDistinct("order_line_id").alias("order_lines"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        *fails,
        F.count_if(~all_rules_hold(SALES_RULES)).alias("failed_rows"),
    )


def build_calendar(spark: SparkSession, root: str, days: int = 1100) -> DataFrame:
    """Calendar dimension starting on the first day of the first order month.

    The calendar has at least ``days`` days and always reaches the last order
    date. Both ends come from the order lines themselves (one aggregated row).
    """
    ends = SalesData(spark, root).landing.order_lines.agg(
        F.min("order_date_key").alias("first"), F.max("order_date_key").alias("last")
    )
    start = F.trunc(date_from_key("first"), "month")
    start_day, span = ends.select(start, F.date_diff(date_from_key("last"), start)).first()
    return make_calendar(spark, F.lit(start_day), max(days, (span or 0) + 1))


# First refresh of the late-dimension replay: what had landed by this time.
FIRST_REFRESH_AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def late_dimension_refresh(
    spark: SparkSession, root: str, first_refresh_at: dt.datetime = FIRST_REFRESH_AT
) -> DataFrame:
    """Lines of an early refresh, with the product family each refresh gave them.

    Both refreshes rebuild the star from all lines seen so far (a
    stream-to-static join would never repair lines already written), so a
    product that lands late fills the family of old lines too. The two
    versions of every line come from a single shuffle of the order lines.
    """
    data = SalesData(spark, root)
    first_products = SalesData(spark, root, landed_before=first_refresh_at).products
    both = star.versions_at(data.landing.order_lines, first_refresh_at, columns=["product_id"])
    early = both.where(F.col("first.valid")).select(
        "order_line_id",
        F.col("first.product_id").alias("product_id"),
        F.when(F.col("second.valid"), F.col("second.product_id")).alias("__second_product"),
    )
    known_first = first_products.select(
        F.col("product_id").alias("__p1"), F.col("family").alias("family_first")
    )
    known_second = data.products.select(
        F.col("product_id").alias("__p2"), F.col("family").alias("family_second")
    )
    joined = early.join(known_first, early["product_id"] == known_first["__p1"], "left").join(
        known_second, F.col("__second_product") == known_second["__p2"], "left"
    )
    return joined.select("order_line_id", "product_id", "family_first", "family_second")

# --- DuckDB twins -----------------------------------------------------------

SILVER_ORDER_LINES_SQL = "WITH" + CURRENT_LINES_SQL + "\nSELECT * FROM current_lines"

CLEAN_PRODUCTS_SQL = "WITH" + CURRENT_LINES_SQL + "\nSELECT * FROM clean_products"

GOLD_SALES_TABLE_SQL = GOLD_SALES_SQL + "\nSELECT * FROM gold_sales"

GOLD_INVENTORY_SQL = """
SELECT s.date_key, m.mill_name, s.product_id, s.qty_on_hand
FROM stock_levels s LEFT JOIN mills m ON s.mill_id = m.mill_id
"""

GOLD_PRODUCTION_SQL = """
SELECT o.date_key, m.mill_name, o.product_id, o.shift, o.qty_produced
FROM mill_output o LEFT JOIN mills m ON o.mill_id = m.mill_id
"""

GOLD_LOGISTICS_SQL = """
SELECT s.date_key, m.mill_name, s.product_id, s.carrier, s.lead_time_days, s.ship_cost_usd
FROM shipments s LEFT JOIN mills m ON s.mill_id = m.mill_id
"""

SALES_EXPECTATION_REPORT_SQL = "WITH" + CURRENT_LINES_SQL + """
, checks AS (
    SELECT coalesce(qty > 0, false) AS a, coalesce(net_price >= 0, false) AS b,
           coalesce(cogs >= 0, false) AS c FROM latest_lines
)
SELECT 'qty_positive' AS rule, count(*) FILTER (WHERE a) AS passed, count(*) FILTER (WHERE NOT a) AS failed FROM checks
UNION ALL SELECT 'net_price_nonnegative', count(*) FILTER (WHERE b), count(*) FILTER (WHERE NOT b) FROM checks
UNION ALL SELECT 'cogs_nonnegative', count(*) FILTER (WHERE c), count(*) FILTER (WHERE NOT c) FROM checks
UNION ALL SELECT 'valid_values', count(*) FILTER (WHERE a AND b AND c),
                 count(*) FILTER (WHERE NOT (a AND b AND c)) FROM checks
"""

ORPHAN_KEYS_SQL = "WITH" + CURRENT_LINES_SQL + """
, keyed AS (
    SELECT 'product' AS dimension, product_id AS key, product_id IN (SELECT product_id FROM clean_products) AS hit FROM current_lines
    UNION ALL SELECT 'customer', customer_id, customer_id IN (SELECT customer_id FROM accounts) FROM current_lines
    UNION ALL SELECT 'region', region_id, region_id IN (SELECT region_id FROM market_regions) FROM current_lines
    UNION ALL SELECT 'channel', channel_id, channel_id IN (SELECT channel_id FROM channels) FROM current_lines
    UNION ALL SELECT 'mill', mill_id, mill_id IN (SELECT mill_id FROM mills) FROM current_lines
    UNION ALL SELECT 'order_date', order_date_key, order_date_key IN (SELECT date_key FROM calendar_days) FROM current_lines
)
SELECT dimension,
       count(*) FILTER (WHERE key IS NULL) AS null_rows,
       count(*) FILTER (WHERE key IS NOT NULL AND NOT hit) AS orphan_rows,
       count(DISTINCT key) FILTER (WHERE key IS NOT NULL AND NOT hit) AS orphan_keys
FROM keyed GROUP BY 1
"""

_SEEN_BEFORE = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"

LATE_DIMENSION_REFRESH_SQL = f"""
WITH first_lines AS (
    SELECT * FROM order_lines WHERE landed_at < {_SEEN_BEFORE}
    QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY landed_at DESC) = 1
),
first_current AS (
    SELECT * FROM first_lines
    WHERE coalesce(qty > 0, false) AND coalesce(net_price >= 0, false) AND coalesce(cogs >= 0, false)
),
first_products AS (
    SELECT * FROM products WHERE sku IS NOT NULL AND landed_at < {_SEEN_BEFORE}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC) = 1
),
""" + CURRENT_LINES_SQL.lstrip() + """
SELECT f.order_line_id, f.product_id, fp.family AS family_first, sp.family AS family_second
FROM first_current f
LEFT JOIN first_products fp ON f.product_id = fp.product_id
LEFT JOIN current_lines s ON f.order_line_id = s.order_line_id
LEFT JOIN clean_products sp ON s.product_id = sp.product_id
"""

QUALITY_BY_DELIVERY_SQL = """
SELECT delivery, count(*) AS rows_landed, count(DISTINCT order_line_id) AS order_lines,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(*) FILTER (WHERE NOT coalesce(qty > 0, false)) AS failed_qty_positive,
       count(*) FILTER (WHERE NOT coalesce(net_price >= 0, false)) AS failed_net_price_nonnegative,
       count(*) FILTER (WHERE NOT coalesce(cogs >= 0, false)) AS failed_cogs_nonnegative,
       count(*) FILTER (WHERE NOT (coalesce(qty > 0, false) AND coalesce(net_price >= 0, false)
                                   AND coalesce(cogs >= 0, false))) AS failed_rows
FROM order_lines GROUP BY 1
"""

BUILD_CALENDAR_SQL = "SELECT * FROM calendar_days"
