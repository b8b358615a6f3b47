"""Cleaned (silver) and curated (gold) tables of the sales star.

Silver keeps the current version of every entity and drops sales lines that
break the row-quality rule. Gold denormalises the sales lines with their
date, region, channel, mill and product attributes and adds line revenue,
cost and margin. All lookups are left joins, so a line whose dimension row
is missing (or lands late) stays, with NULL attributes, until a later
refresh fills it.

Join strategy: the calendar, regions, channels and mills are fixed-size
tables (one row per day of a 1,100-day calendar, five regions, three
channels, five mills), so they are broadcast. Products and accounts grow
with the data; their joins carry no hint and are left to the size-based
planner and adaptive execution, which broadcasts them while they are small
and otherwise uses a sort-merge join with skewed partitions split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.functions.ratios import null_unless_positive
from timberline.operators.dedupe import latest_per_key, latest_values
from timberline.operators.quality import SALES_RULES, all_rules_hold, expect_or_drop

ORDER_LINE_COLUMNS = [
    "order_line_id",
    "order_date_key",
    "ship_date_key",
    "product_id",
    "region_id",
    "channel_id",
    "mill_id",
    "customer_id",
    "qty",
    "list_price",
    "discount_pct",
    "net_price",
    "cogs",
    "on_time_flag",
    "landed_at",
]

GOLD_SALES_COLUMNS = [
    "order_line_id",
    "order_date",
    "region_name",
    "channel_name",
    "mill_name",
    "product_family",
    "grade",
    "qty",
    "net_sales",
    "cogs_total",
    "gross_margin_pct",
    "on_time_flag",
    "product_id",
    "customer_id",
    "region_id",
    "channel_id",
    "mill_id",
]


def fixed_lookup(dim: DataFrame) -> DataFrame:
    """Broadcast a dimension whose row count does not grow with the data."""
    return F.broadcast(dim)


# --- silver ---------------------------------------------------------------


def latest_order_lines(order_lines: DataFrame) -> DataFrame:
    """Per order line, its most recently landed version (before any rule)."""
    return latest_per_key(order_lines, ["order_line_id"], "landed_at")


def versions_at(
    order_lines: DataFrame, cutoff, columns: Sequence[str] | None = None
) -> DataFrame:
    """Per order line, its latest version landed before ``cutoff`` (``first``)
    and its latest version overall (``second``), as two structs of the
    order-line ``columns`` (all by default) plus ``valid`` (the version passes
    the quality rule); ``first`` is NULL for lines that landed later.

    One aggregation by line id gives both versions: ``max_by`` ordered by the
    landing time, and by the landing time of rows before the cutoff only.
    Name only the columns needed: fields of an aggregated struct are not pruned.
    """
    cols = list(columns) if columns is not None else [
        c for c in ORDER_LINE_COLUMNS if c != "order_line_id"
    ]
    flagged = order_lines.withColumn("valid", all_rules_hold(SALES_RULES))
    seen_at = F.when(F.col("landed_at") < F.lit(cutoff), F.col("landed_at"))
    picked = [*cols, "valid"]
    return flagged.groupBy("order_line_id").agg(
        F.when(
            F.max(seen_at).isNotNull(), F.struct(*latest_values(picked, seen_at))
        ).alias("first"),
        F.struct(*latest_values(picked, F.col("landed_at"))).alias("second"),
    )


def current_order_lines(order_lines: DataFrame) -> DataFrame:
    """Cleaned sales lines: latest version per line, kept if it passes the rule.

    A line whose latest version fails is dropped even if an older version
    passed, because the rule runs after the version pick. ``delivery`` (the
    landing folder) is not carried into silver.
    """
    cols = [c for c in ORDER_LINE_COLUMNS if c in order_lines.columns]
    return expect_or_drop(latest_order_lines(order_lines), SALES_RULES).select(*cols)


def clean_products(products: DataFrame) -> DataFrame:
    """Product dimension: rows with a SKU, then the latest delivery per product.

    Values are kept as stored: family and SKU keep case and blanks.
    """
    with_sku = products.where(F.col("sku").isNotNull())
    return latest_per_key(with_sku, ["product_id"], "landed_at").select(
        "product_id", "sku", "family", "grade", "base_cost", "landed_at"
    )


def current_accounts(accounts: DataFrame) -> DataFrame:
    """Account dimension: the most recently landed row per customer."""
    return latest_per_key(accounts, ["customer_id"], "landed_at").select(
        "customer_id", "customer_name", "segment", "landed_at"
    )


def conform_customers(accounts: DataFrame) -> DataFrame:
    """The three customer columns published downstream."""
    return current_accounts(accounts).select("customer_id", "customer_name", "segment")


# --- lookups --------------------------------------------------------------


def with_order_date(lines: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Add ``order_date``: the calendar date of ``order_date_key`` (NULL if absent)."""
    cal = fixed_lookup(
        calendar_days.select(
            F.col("date_key").alias("__order_key"), F.col("date").alias("order_date")
        )
    )
    return lines.join(cal, lines["order_date_key"] == cal["__order_key"], "left").drop("__order_key")


def with_names(
    lines: DataFrame,
    *,
    market_regions: DataFrame | None = None,
    channels: DataFrame | None = None,
    mills: DataFrame | None = None,
) -> DataFrame:
    """Add ``region_name`` / ``channel_name`` / ``mill_name`` by id (NULL if unmatched)."""
    out = lines
    for dim, key, name in (
        (market_regions, "region_id", "region_name"),
        (channels, "channel_id", "channel_name"),
        (mills, "mill_id", "mill_name"),
    ):
        if dim is None:
            continue
        look = fixed_lookup(dim.select(F.col(key).alias(f"__{key}"), F.col(name)))
        out = out.join(look, out[key] == look[f"__{key}"], "left").drop(f"__{key}")
    return out


def with_product(
    lines: DataFrame,
    products_clean: DataFrame,
    columns: Sequence[str] = ("family", "grade"),
    *,
    rename: dict[str, str] | None = None,
    how: str = "left",
) -> DataFrame:
    """Add product attributes from the cleaned product dimension.

    ``how="inner"`` keeps only lines whose product is known (used where an
    attribute such as base cost is required).
    """
    rename = {"family": "product_family", **(rename or {})}
    look = products_clean.select(
        F.col("product_id").alias("__product_id"),
        *[F.col(c).alias(rename.get(c, c)) for c in columns],
    )
    return lines.join(look, lines["product_id"] == look["__product_id"], how).drop("__product_id")


def with_line_economics(lines: DataFrame) -> DataFrame:
    """Line revenue, cost and margin (NULL unless revenue is positive)."""
    net = F.col("net_price") * F.col("qty")
    cogs = F.col("cogs") * F.col("qty")
    return (
        lines.withColumn("net_sales", net)
        .withColumn("cogs_total", cogs)
        .withColumn("gross_margin_pct", null_unless_positive(net - cogs, net))
    )


# --- gold -----------------------------------------------------------------


def dated_lines(lines: DataFrame, products_clean: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Sales lines with their order date and product attributes: the star before ``named_lines``."""
    return with_product(with_order_date(lines, calendar_days), products_clean, ("family", "grade"))


def named_lines(dated: DataFrame, market_regions: DataFrame, channels: DataFrame, mills: DataFrame) -> DataFrame:
    """The sales star from ``dated_lines``; looks up fixed-size tables only, so no row moves."""
    star = with_names(dated, market_regions=market_regions, channels=channels, mills=mills)
    return with_line_economics(star).select(*GOLD_SALES_COLUMNS)


def gold_sales(
    lines: DataFrame,
    products_clean: DataFrame,
    market_regions: DataFrame,
    channels: DataFrame,
    mills: DataFrame,
    calendar_days: DataFrame,
) -> DataFrame:
    """The denormalised sales star, one row per cleaned sales line."""
    return named_lines(dated_lines(lines, products_clean, calendar_days), market_regions, channels, mills)


def gold_plant_fact(fact: DataFrame, mills: DataFrame, keep: Sequence[str]) -> DataFrame:
    """A plant fact with ``mill_name`` in place of ``mill_id``; every row kept."""
    named = with_names(fact, mills=mills)
    return named.select("date_key", "mill_name", "product_id", *keep)


def gold_inventory(stock_levels: DataFrame, mills: DataFrame) -> DataFrame:
    return gold_plant_fact(stock_levels, mills, ["qty_on_hand"])


def gold_production(mill_output: DataFrame, mills: DataFrame) -> DataFrame:
    return gold_plant_fact(mill_output, mills, ["shift", "qty_produced"])


def gold_logistics(shipments: DataFrame, mills: DataFrame) -> DataFrame:
    return gold_plant_fact(shipments, mills, ["carrier", "lead_time_days", "ship_cost_usd"])
