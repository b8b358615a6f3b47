"""Type-1 merges of landed deliveries and the change feed between refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.operators.changes import BUCKET, apply_changes, change_feed_at, merge_into_table
from timberline.session import run_dir
from timberline.sources.folders import empty_dataset
from timberline.sources.landing import Landing


BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 16


def upsert_accounts(spark: SparkSession, root: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Merge every account delivery into a bucketed account table, in landing order.

    The history is loaded first, then the newest hundredth of the deliveries is
    merged into the stored table, which rewrites only the buckets it touches. A
    bucket holds about ``bucket_rows`` deliveries, fewer in small tables. The
    result is the table read back: per customer the values of its most recently
    landed row, stored exactly as delivered.
    """
    accounts = Landing(spark, root).accounts
    table = run_dir(spark, "accounts_upserted")
    rows, split = accounts.agg(F.count("*"), F.percentile_approx("landed_at", 0.99)).first()
    buckets = max(LEAST_BUCKETS, -(-rows // bucket_rows))
    rounds = [accounts.where(F.col("landed_at") <= split), accounts.where(F.col("landed_at") > split)]
    for i, changes in enumerate(rounds):
        merge_into_table(
            spark, table, changes, ["customer_id"], "landed_at", f"{table}_staging_{i}",
            buckets=buckets, exists=i > 0,
        )
        empty_dataset(spark, f"{table}_staging_{i}")
    return spark.read.parquet(table).drop(BUCKET).select(
        "customer_id", "customer_name", "segment", "landed_at"
    )


def apply_line_changes(spark: SparkSession, root: str) -> DataFrame:
    """All order-line deliveries applied as type-1 changes keyed by line, by landing time."""
    return apply_changes(None, Landing(spark, root).order_lines, ["order_line_id"], "landed_at")


# Time of the earlier refresh the change feed compares against.
PREVIOUS_REFRESH_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def change_feed(
    spark: SparkSession, root: str, previous_refresh_at: dt.datetime = PREVIOUS_REFRESH_AT
) -> DataFrame:
    """Order lines inserted, updated or deleted since the previous refresh."""
    lines = Landing(spark, root).order_lines
    feed = change_feed_at(lines, ["order_line_id"], "landed_at", previous_refresh_at)
    return feed.select(
        "order_line_id",
        "change_type",
        F.col("before.landed_at").alias("landed_at_before"),
        F.col("after.landed_at").alias("landed_at_after"),
        F.col("before.qty").alias("qty_before"),
        F.col("after.qty").alias("qty_after"),
        F.col("before.net_price").alias("net_price_before"),
        F.col("after.net_price").alias("net_price_after"),
    )


# --- DuckDB twins -----------------------------------------------------------

UPSERT_ACCOUNTS_SQL = """
SELECT customer_id, customer_name, segment, landed_at FROM accounts
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC) = 1
"""

APPLY_LINE_CHANGES_SQL = """
SELECT * FROM order_lines
QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY landed_at DESC) = 1
"""

CHANGE_FEED_SQL = """
WITH old AS (
    SELECT * FROM order_lines WHERE landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY landed_at DESC) = 1
),
new AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY landed_at DESC) = 1
),
j AS (
    SELECT coalesce(n.order_line_id, o.order_line_id) AS order_line_id,
           CASE WHEN o.order_line_id IS NULL THEN 'insert'
                WHEN n.order_line_id IS NULL THEN 'delete'
                WHEN (o.order_date_key IS NOT DISTINCT FROM n.order_date_key
                      AND o.ship_date_key IS NOT DISTINCT FROM n.ship_date_key
                      AND o.product_id IS NOT DISTINCT FROM n.product_id
                      AND o.region_id IS NOT DISTINCT FROM n.region_id
                      AND o.channel_id IS NOT DISTINCT FROM n.channel_id
                      AND o.mill_id IS NOT DISTINCT FROM n.mill_id
                      AND o.customer_id IS NOT DISTINCT FROM n.customer_id
                      AND o.qty IS NOT DISTINCT FROM n.qty
                      AND o.list_price IS NOT DISTINCT FROM n.list_price
                      AND o.discount_pct IS NOT DISTINCT FROM n.discount_pct
                      AND o.net_price IS NOT DISTINCT FROM n.net_price
                      AND o.cogs IS NOT DISTINCT FROM n.cogs
                      AND o.on_time_flag IS NOT DISTINCT FROM n.on_time_flag
                      AND o.delivery IS NOT DISTINCT FROM n.delivery
                      AND o.landed_at IS NOT DISTINCT FROM n.landed_at) THEN NULL
                ELSE 'update' END AS change_type,
           o.landed_at AS landed_at_before, n.landed_at AS landed_at_after,
           o.qty AS qty_before, n.qty AS qty_after,
           o.net_price AS net_price_before, n.net_price AS net_price_after
    FROM old o FULL OUTER JOIN new n ON o.order_line_id = n.order_line_id
)
SELECT * FROM j WHERE change_type IS NOT NULL
"""
