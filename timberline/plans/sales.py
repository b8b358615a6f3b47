"""Shared building blocks of the jobs: the cleaned and curated sales data.

Every job takes a data ``root`` holding the landing sets and derives what it
needs lazily, so Catalyst sees one plan per job and prunes columns and
unused lookups. ``SalesData`` names the pieces once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.operators import star
from timberline.operators.dedupe import as_landed_before
from timberline.operators.metrics import SALES_METRICS
from timberline.sources.landing import Landing

# Reporting date of the landed history: orders run to 2025-06-30, so the
# default "today" for relative windows is the following day. Jobs take
# ``as_of`` explicitly; this is only the default.
REPORT_AS_OF = dt.date(2025, 7, 1)


class SalesData:
    """Lazy silver and gold views derived from one landing root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landed_before: dt.datetime | None = None,
        suffix: str = ".parquet",
    ):
        """``landed_before`` replays a refresh as it would have run at that
        time: only order lines and products landed strictly before it count.
        ``suffix`` selects landing folders (``.parquet``) or bronze tables ("")."""
        self.spark = spark
        self.root = root
        self.landing = Landing(spark, root, suffix)
        self.landed_before = landed_before

    def _seen(self, df: DataFrame) -> DataFrame:
        if self.landed_before is None:
            return df
        return as_landed_before(df, self.landed_before)

    @cached_property
    def current_lines(self) -> DataFrame:
        return star.current_order_lines(self._seen(self.landing.order_lines))

    @cached_property
    def products(self) -> DataFrame:
        return star.clean_products(self._seen(self.landing.products))

    def star(
        self,
        *,
        order_date: bool = True,
        region: bool = False,
        channel: bool = False,
        mill: bool = False,
        product: tuple[str, ...] = (),
        product_join: str = "left",
        lines: DataFrame | None = None,
    ) -> DataFrame:
        """Current lines with only the lookups a job needs, plus line economics."""
        df = self.current_lines if lines is None else lines
        if order_date:
            df = star.with_order_date(df, self.landing.calendar_days)
        df = star.with_names(
            df,
            market_regions=self.landing.market_regions if region else None,
            channels=self.landing.channels if channel else None,
            mills=self.landing.mills if mill else None,
        )
        if product:
            df = star.with_product(df, self.products, product, how=product_join)
        return star.with_line_economics(df)

    def product_totals(
        self,
        by: Mapping[str, Column],
        product: tuple[str, ...],
        *,
        where: Column | None = None,
        product_join: str = "left",
        **lookups: bool,
    ) -> DataFrame:
        """The metric view's sums per ``by`` and product, with attributes of the product.

        Lines are summed before they meet the product table, so a popular
        product reaches that join as a few rows. ``where`` filters the lines;
        ``lookups`` names the other dimensions ``by`` needs, as in ``star``.
        """
        lines = self.star(**lookups)
        lines = lines if where is None else lines.where(where)
        names = {c: "product_family" if c == "family" else c for c in product}
        carried = [name for name in names.values() if name in lines.columns]
        totals = lines.groupBy(
            *[column.alias(name) for name, column in by.items()], "product_id", *carried
        ).agg(*[total().alias(name) for name, total in SALES_METRICS.atomic.items()])
        missing = tuple(c for c, name in names.items() if name not in carried)
        if not missing and product_join == "left":
            return totals
        return star.with_product(totals, self.products, missing, how=product_join)

    @cached_property
    def gold_sales(self) -> DataFrame:
        land = self.landing
        return star.gold_sales(
            self.current_lines,
            self.products,
            land.market_regions,
            land.channels,
            land.mills,
            land.calendar_days,
        )


class GoldSalesData(SalesData):
    """The same views, read from an already refreshed sales star.

    Dashboards and analyses then scan the curated table (laid out by order
    date, so date windows skip files) instead of rebuilding the version pick
    and lookups from the landing sets on every query. Product attributes the
    star does not carry (standard cost) are looked up in the product dimension.
    """

    def __init__(self, spark: SparkSession, root: str, gold: DataFrame):
        super().__init__(spark, root)
        self.gold = gold

    def star(
        self,
        *,
        order_date: bool = True,
        region: bool = False,
        channel: bool = False,
        mill: bool = False,
        product: tuple[str, ...] = (),
        product_join: str = "left",
        lines: DataFrame | None = None,
    ) -> DataFrame:
        extra = tuple(c for c in product if c not in ("family", "grade"))
        if extra or product_join != "left":
            return star.with_product(self.gold, self.products, extra, how=product_join)
        return self.gold


def sales_data(spark: SparkSession, root: str, gold: DataFrame | None = None) -> SalesData:
    """Views over the landing sets, or over a refreshed sales star when given."""
    return SalesData(spark, root) if gold is None else GoldSalesData(spark, root, gold)


# DuckDB twin of the cleaned sales lines and the product dimension, used as
# the common prefix of the reference SQL of the jobs.
CURRENT_LINES_SQL = """
latest_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY landed_at DESC) = 1
),
current_lines AS (
    SELECT * EXCLUDE (delivery) FROM latest_lines
    WHERE coalesce(qty > 0, false) AND coalesce(net_price >= 0, false) AND coalesce(cogs >= 0, false)
),
clean_products AS (
    SELECT product_id, sku, family, grade, base_cost, landed_at FROM products
    WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC) = 1
)"""

# DuckDB twin of the curated sales star.
GOLD_SALES_SQL = (
    "WITH"
    + CURRENT_LINES_SQL
    + """,
gold_sales AS (
    SELECT l.order_line_id, c.date AS order_date, r.region_name, ch.channel_name, m.mill_name,
           p.family AS product_family, p.grade, l.qty,
           l.net_price * l.qty AS net_sales, l.cogs * l.qty AS cogs_total,
           CASE WHEN l.net_price * l.qty > 0
                THEN (l.net_price * l.qty - l.cogs * l.qty) / (l.net_price * l.qty) END AS gross_margin_pct,
           l.on_time_flag, l.product_id, l.customer_id, l.region_id, l.channel_id, l.mill_id
    FROM current_lines l
    LEFT JOIN calendar_days c ON l.order_date_key = c.date_key
    LEFT JOIN market_regions r ON l.region_id = r.region_id
    LEFT JOIN channels ch ON l.channel_id = ch.channel_id
    LEFT JOIN mills m ON l.mill_id = m.mill_id
    LEFT JOIN clean_products p ON l.product_id = p.product_id
)"""
)
