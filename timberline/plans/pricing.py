"""Price-list matching and realised-versus-list price comparison.

The price list is the ERP's table. In production it is read in place with
``price_list_from_erp`` and passed to the jobs as ``prices``; by default the
jobs take it from the landing root, where an extract of the same table lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.operators import pricing as ops
from timberline.plans.sales import CURRENT_LINES_SQL, SalesData
from timberline.sources.jdbc import CredentialSource, hash_predicates, read_jdbc


def price_list_from_erp(
    spark: SparkSession,
    url: str,
    credentials: CredentialSource,
    table: str = "price_list",
    parts: int = 8,
    driver: str | None = None,
) -> DataFrame:
    """The ERP price list read in place, in ``parts`` parallel hash ranges of the SKU.

    Credentials are fetched at run time from ``credentials`` (a secret
    store); only ``sku`` and ``list_price_usd`` are selected, and Spark pushes
    the column list and any later filters into the remote query. Every row
    arrives exactly once whatever ``parts`` is: the hash ranges partition the
    SKUs and NULL SKUs go to the first range. Pass the result as ``prices=``
    to the price jobs.
    """
    return read_jdbc(
        spark, url, table, credentials,
        predicates=hash_predicates("sku", parts), columns=["sku", "list_price_usd"], driver=driver,
    )


def price_key_match(spark: SparkSession, root: str, prices: DataFrame | None = None) -> DataFrame:
    """Each current sales line with its rebuilt SKU and matched list price."""
    data = SalesData(spark, root)
    prices = data.landing.price_list if prices is None else prices
    lines = data.star(order_date=False, product=("family",))
    return ops.match_price_list(lines, prices).select("order_line_id", "sku_key", "list_price_usd")


def realised_vs_list(spark: SparkSession, root: str, prices: DataFrame | None = None) -> DataFrame:
    """Revenue, mean list price and realised discount per region and family."""
    data = SalesData(spark, root)
    prices = data.landing.price_list if prices is None else prices
    totals = data.product_totals(
        {"region_name": F.col("region_name")}, ("family",), order_date=False, region=True
    )
    return ops.realised_vs_list(ops.match_price_list(totals, prices), ["region_name", "product_family"])


# --- DuckDB twins -----------------------------------------------------------

_MATCHED = "WITH" + CURRENT_LINES_SQL + """
, prices AS (SELECT sku, avg(list_price_usd) AS list_price_usd FROM price_list GROUP BY 1),
keyed AS (
    SELECT l.*, p.family AS product_family, r.region_name,
           p.family || '-' || CASE WHEN l.product_id IS NULL THEN NULL
                                   ELSE printf('%04d', l.product_id) END AS sku_key
    FROM current_lines l
    LEFT JOIN clean_products p ON l.product_id = p.product_id
    LEFT JOIN market_regions r ON l.region_id = r.region_id
),
matched AS (
    SELECT k.*, pr.list_price_usd FROM keyed k LEFT JOIN prices pr ON k.sku_key = pr.sku
)
"""

PRICE_KEY_MATCH_SQL = _MATCHED + "SELECT order_line_id, sku_key, list_price_usd FROM matched"

REALISED_VS_LIST_SQL = _MATCHED + """
, agg AS (
    SELECT region_name, product_family, sum(net_price * qty) AS realized_sales,
           CAST(sum(qty) AS BIGINT) AS units, avg(list_price_usd) AS avg_list_price
    FROM matched GROUP BY 1, 2
)
SELECT *, CASE WHEN units = 0 OR avg_list_price IS NULL THEN NULL
               WHEN avg_list_price = 0 THEN 0
               ELSE (avg_list_price - realized_sales / units) / avg_list_price END AS avg_discount_pct
FROM agg
"""
