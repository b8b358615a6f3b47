"""Dashboard datasets: headline numbers, trends, mixes, rankings and filters.

Tiles over the metric view apply its default two-year window; the mill and
customer rankings read the curated sales lines directly and use no window.
Each job has a DuckDB twin (``*_SQL``) that states the same result in SQL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.operators import dashboard as ops
from timberline.operators.metrics import (
    SALES_METRICS,
    SUMMARY_METRICS,
    daily_summary,
    metric_query,
)
from timberline.plans.sales import (
    CURRENT_LINES_SQL,
    GOLD_SALES_SQL,
    REPORT_AS_OF,
    SalesData,
    sales_data,
)

_NAMES = {"region": "region_name", "channel": "channel_name", "mill": "mill_name"}


def _over(summary: DataFrame | None, lines: DataFrame):
    """The metric view and source a tile reads: the daily summary when given
    (atomic measures re-add exactly at any coarser grain), else the lines."""
    if summary is None:
        return SALES_METRICS, lines
    return SUMMARY_METRICS, summary


def _view_totals(
    data: SalesData,
    summary: DataFrame | None,
    as_of: dt.date,
    by: Mapping[str, Column],
    product: tuple[str, ...],
    **lookups: bool,
) -> DataFrame:
    """Rows of the view's window for ``SUMMARY_METRICS``: the daily summary when
    given, else totals per ``by`` and product."""
    window = SALES_METRICS.view_filter(as_of)
    if summary is not None:
        return summary.where(window)
    return data.product_totals(by, product, where=window, **lookups)


def _period(unit: str) -> dict[str, Column]:
    return {"order_date": F.trunc("order_date", unit)}


def _columns(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def kpi_summary(
    spark: SparkSession,
    root: str,
    as_of: dt.date = REPORT_AS_OF,
    gold: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """The five headline numbers over the two-year window (one row)."""
    src = sales_data(spark, root, gold).star()
    view, src = _over(summary, src)
    return metric_query(
        view,
        src,
        [],
        [
            "total_net_sales",
            "units_sold",
            "average_selling_price",
            "gross_margin_percent",
            "on_time_delivery_percent",
        ],
        as_of=as_of,
    )


def sales_by_month(
    spark: SparkSession,
    root: str,
    as_of: dt.date = REPORT_AS_OF,
    gold: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Net sales per order month over the two-year window."""
    src = sales_data(spark, root, gold).star()
    view, src = _over(summary, src)
    return metric_query(
        view, src, ["order_month"], ["total_net_sales"], as_of=as_of,
        aliases={"order_month": "month"},
    )


def sales_by_family(
    spark: SparkSession,
    root: str,
    as_of: dt.date = REPORT_AS_OF,
    gold: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Product mix: net sales per product family over the two-year window."""
    rows = _view_totals(sales_data(spark, root, gold), summary, as_of, {}, ("family",))
    return metric_query(SUMMARY_METRICS, rows, ["product_family"], ["total_net_sales"])


def on_time_by_region(
    spark: SparkSession,
    root: str,
    as_of: dt.date = REPORT_AS_OF,
    gold: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Per-line on-time share per region over the two-year window."""
    src = sales_data(spark, root, gold).star(region=True)
    view, src = _over(summary, src)
    return metric_query(
        view, src, ["region"], ["on_time_delivery_percent"], as_of=as_of, aliases=_NAMES
    )


def metrics_by_quarter_region(
    spark: SparkSession,
    root: str,
    as_of: dt.date = REPORT_AS_OF,
    gold: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """All eight measures per order quarter and region."""
    src = sales_data(spark, root, gold).star(region=True)
    view, src = _over(summary, src)
    return metric_query(
        view, src, ["order_quarter", "region"], SALES_METRICS.measures, as_of=as_of,
        aliases={"order_quarter": "quarter", **_NAMES},
    )


def metrics_by_day(
    spark: SparkSession,
    root: str,
    as_of: dt.date = REPORT_AS_OF,
    gold: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Daily lines, units, net sales and margin."""
    src = sales_data(spark, root, gold).star()
    view, src = _over(summary, src)
    return metric_query(
        view, src, ["order_date"],
        ["order_lines", "units_sold", "total_net_sales", "gross_margin_percent"], as_of=as_of,
    )


def metrics_by_year_channel_grade(
    spark: SparkSession,
    root: str,
    as_of: dt.date = REPORT_AS_OF,
    gold: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Net sales, units, price and margin by order year, channel and grade."""
    by = _period("year") | _columns("channel_name")
    rows = _view_totals(sales_data(spark, root, gold), summary, as_of, by, ("grade",), channel=True)
    return metric_query(
        SUMMARY_METRICS, rows, ["order_year", "channel", "grade"],
        ["total_net_sales", "units_sold", "average_selling_price", "gross_margin_percent"],
        aliases={"order_year": "year", **_NAMES},
    )


def metrics_by_mill_family(
    spark: SparkSession,
    root: str,
    as_of: dt.date = REPORT_AS_OF,
    gold: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Net sales, cost, margin and on-time rate by mill and product family."""
    by = _columns("mill_name")
    rows = _view_totals(sales_data(spark, root, gold), summary, as_of, by, ("family",), mill=True)
    return metric_query(
        SUMMARY_METRICS, rows, ["mill", "product_family"],
        ["total_net_sales", "total_cogs", "gross_margin_percent", "on_time_delivery_percent"],
        aliases=_NAMES,
    )


def sliced_metrics(
    spark: SparkSession,
    root: str,
    month: dt.date = dt.date(2024, 3, 1),
    region_name: str = "Piedmont",
    product_family: str = "Panel",
    as_of: dt.date = REPORT_AS_OF,
    gold: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Measures by channel with month, region and family selections applied together."""
    by = _period("month") | _columns("region_name", "channel_name")
    rows = _view_totals(
        sales_data(spark, root, gold), summary, as_of, by, ("family",), region=True, channel=True
    )
    where = (
        (F.trunc("order_date", "month") == F.lit(month))
        & ops.selection_filter({"region_name": region_name, "product_family": product_family})
    )
    return metric_query(
        SUMMARY_METRICS, rows, ["channel"],
        ["total_net_sales", "units_sold", "gross_margin_percent"],
        where=where, aliases=_NAMES,
    )


def facet_counts(
    spark: SparkSession,
    root: str,
    product_family: str = "Lumber",
    month: dt.date = dt.date(2025, 6, 1),
    as_of: dt.date = REPORT_AS_OF,
    gold: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Region filter values with counts of lines matching the other selections."""
    by = _period("month") | _columns("region_name")
    rows = _view_totals(sales_data(spark, root, gold), summary, as_of, by, ("family",), region=True)
    return ops.facet_counts(
        rows.withColumn("order_month", F.trunc("order_date", "month")),
        "region_name",
        {"product_family": product_family, "order_month": month},
        weight="order_lines",
    )


def metric_query_any_grain(
    spark: SparkSession,
    root: str,
    as_of: dt.date = REPORT_AS_OF,
    gold: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Every measure by quarter and product family for the Direct channel, with
    the per-quarter subtotals and the grand total from the same pass."""
    by = _period("quarter") | _columns("channel_name")
    rows = _view_totals(sales_data(spark, root, gold), summary, as_of, by, ("family",), channel=True)
    return metric_query(
        SUMMARY_METRICS, rows, ["order_quarter", "product_family"], SALES_METRICS.measures,
        where=F.col("channel_name") == F.lit("Direct"),
        aliases={"order_quarter": "quarter"}, rollup=True,
    )


def sales_by_mill(spark: SparkSession, root: str, gold: DataFrame | None = None) -> DataFrame:
    """Net sales per mill over all curated lines (no date window)."""
    src = sales_data(spark, root, gold).star(order_date=False, mill=True)
    return src.groupBy("mill_name").agg(F.sum("net_sales").alias("net_sales"))


def top_mills(
    spark: SparkSession,
    root: str,
    k: int = 20,
    gold: DataFrame | None = None,
    order_by: str = "net_sales",
) -> DataFrame:
    """The ``k`` mills with the highest net sales, ranked.

    ``order_by="mill_name"`` ranks alphabetically instead, as the original
    tile's query did (with five mills its limit never showed the difference).
    """
    per_mill = sales_by_mill(spark, root, gold=gold)
    if order_by == "mill_name":
        order = [F.col("mill_name").asc_nulls_last()]
    else:
        order = [F.col("net_sales").desc_nulls_last(), F.col("mill_name").asc_nulls_last()]
    return ops.rank_top(per_mill, order, k)


def _sales_per_customer(spark: SparkSession, root: str, gold: DataFrame | None = None) -> DataFrame:
    src = sales_data(spark, root, gold).star(order_date=False)
    return src.groupBy("customer_id").agg(F.sum("net_sales").alias("net_sales"))


def top_customers(
    spark: SparkSession,
    root: str,
    k: int = 20,
    gold: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` customers with the highest net sales (NULL customer is one group)."""
    return ops.rank_top(
        _sales_per_customer(spark, root, gold=gold),
        [F.col("net_sales").desc_nulls_last(), F.col("customer_id").asc_nulls_last()],
        k,
    )


def bottom_customers(
    spark: SparkSession,
    root: str,
    k: int = 20,
    gold: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` customers with the lowest net sales among those with any line."""
    return ops.rank_top(
        _sales_per_customer(spark, root, gold=gold),
        [F.col("net_sales").asc_nulls_last(), F.col("customer_id").asc_nulls_last()],
        k,
    )


def lead_time_box(spark: SparkSession, root: str) -> DataFrame:
    """Exact lead-time box plot per carrier (carrier as stored)."""
    shipments = SalesData(spark, root).landing.shipments
    return ops.box_stats(shipments, "carrier", "lead_time_days", exact=True)


def lead_time_box_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Lead-time box plot per carrier from a bounded-size quantile sketch."""
    shipments = SalesData(spark, root).landing.shipments
    return ops.box_stats(shipments, "carrier", "lead_time_days", exact=False, accuracy=accuracy)


def recent_audit_events(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The newest audit events of the assistant and dashboard services."""
    log = SalesData(spark, root).landing.audit_log
    return ops.recent_events(log, ["assistant", "dashboards"], k)


def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Atomic sales measures per order date, region, channel, mill, family and grade.

    The compact table dashboards can aggregate further at any coarser grain.
    """
    data = SalesData(spark, root)
    return daily_summary(
        data.star(region=True, channel=True, mill=True, product=("family", "grade"))
    )


# Attributes questions may be answered over; customer names are not among them.
ALLOWED_ATTRIBUTES = ["region_name", "channel_name", "mill_name", "product_family", "grade"]


def dimension_values(
    spark: SparkSession,
    root: str,
    as_of: dt.date = REPORT_AS_OF,
    gold: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Distinct values and line counts of the allow-listed attributes."""
    rows = _view_totals(
        sales_data(spark, root, gold), summary, as_of,
        _columns("region_name", "channel_name", "mill_name"), ("family", "grade"),
        region=True, channel=True, mill=True,
    )
    return ops.dimension_values(rows, ALLOWED_ATTRIBUTES, weight="order_lines")


def assistant_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per week and user, the spaces, questions and ratings the assistant logged.

    Weeks start on Monday (UTC). Events without a user form one group. Repeated
    log rows count as events of their own, because the clock is coarse.
    """
    actions = {
        "createSpace": "spaces_created", "updateSpace": "spaces_updated",
        "askQuestion": "questions_asked", "rateAnswer": "answers_rated",
    }
    log = SalesData(spark, root).landing.audit_log
    events = log.where((F.col("service_name") == "assistant") & F.col("action_name").isin(list(actions)))
    return events.groupBy(
        F.date_trunc("week", "event_time").cast("date").alias("week"),
        F.col("user_identity.user_id").alias("user_id"),
        F.col("user_identity.email").alias("email"),
    ).agg(*[F.count_if(F.col("action_name") == action).alias(name) for action, name in actions.items()])


def sales_tiles(spark: SparkSession, root: str, gold: DataFrame, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Every sales tile from the refreshed star ``gold``, as ``tile``, ``label`` and ``value``.

    ``as_of`` is the star's refresh time. Headline numbers have no label.
    """
    numbers = kpi_summary(spark, root, as_of, gold=gold)
    pairs = ", ".join(f"'{name}', CAST({name} AS DOUBLE)" for name in numbers.columns)
    tiles = numbers.selectExpr(f"stack({len(numbers.columns)}, {pairs}) AS (tile, value)").select(
        "tile", F.lit(None).cast("string").alias("label"), "value"
    )
    labelled = {
        "net_sales_by_month": (sales_by_month(spark, root, as_of, gold=gold), F.date_format("month", "yyyy-MM")),
        "net_sales_by_mill": (sales_by_mill(spark, root, gold=gold), F.col("mill_name")),
        "net_sales_by_family": (sales_by_family(spark, root, as_of, gold=gold), F.col("product_family")),
        "on_time_by_region": (on_time_by_region(spark, root, as_of, gold=gold), F.col("region_name")),
    }
    for tile, (rows, label) in labelled.items():
        tiles = tiles.union(rows.select(F.lit(tile), label, F.col(rows.columns[-1])))
    return tiles


# --- DuckDB twins -----------------------------------------------------------

_VIEW = GOLD_SALES_SQL + ",\nv AS (SELECT * FROM gold_sales WHERE order_date >= DATE '2023-07-01')\n"

KPI_SUMMARY_SQL = _VIEW + """
SELECT sum(net_sales) AS total_net_sales,
       CAST(sum(qty) AS BIGINT) AS units_sold,
       CASE WHEN sum(qty) = 0 THEN 0 ELSE sum(net_sales) / sum(qty) END AS average_selling_price,
       CASE WHEN sum(net_sales) = 0 THEN 0
            ELSE (sum(net_sales) - sum(cogs_total)) / sum(net_sales) END AS gross_margin_percent,
       CASE WHEN count(*) = 0 THEN 0
            ELSE sum(CASE WHEN on_time_flag = 1 THEN 1 ELSE 0 END) / count(*) END AS on_time_delivery_percent
FROM v
"""

SALES_BY_MONTH_SQL = _VIEW + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net_sales) AS total_net_sales
FROM v GROUP BY 1
"""

SALES_BY_FAMILY_SQL = _VIEW + """
SELECT product_family, sum(net_sales) AS total_net_sales FROM v GROUP BY 1
"""

ON_TIME_BY_REGION_SQL = _VIEW + """
SELECT region_name,
       sum(CASE WHEN on_time_flag = 1 THEN 1 ELSE 0 END) / count(*) AS on_time_delivery_percent
FROM v GROUP BY 1
"""

METRICS_BY_QUARTER_REGION_SQL = _VIEW + """
SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS quarter, region_name,
       sum(net_sales) AS total_net_sales, CAST(sum(qty) AS BIGINT) AS units_sold,
       sum(cogs_total) AS total_cogs,
       CAST(sum(CASE WHEN on_time_flag = 1 THEN 1 ELSE 0 END) AS BIGINT) AS on_time_count,
       count(*) AS order_lines,
       CASE WHEN sum(qty) = 0 THEN 0 ELSE sum(net_sales) / sum(qty) END AS average_selling_price,
       CASE WHEN sum(net_sales) = 0 THEN 0
            ELSE (sum(net_sales) - sum(cogs_total)) / sum(net_sales) END AS gross_margin_percent,
       sum(CASE WHEN on_time_flag = 1 THEN 1 ELSE 0 END) / count(*) AS on_time_delivery_percent
FROM v GROUP BY 1, 2
"""

METRICS_BY_DAY_SQL = _VIEW + """
SELECT order_date, count(*) AS order_lines, CAST(sum(qty) AS BIGINT) AS units_sold,
       sum(net_sales) AS total_net_sales,
       CASE WHEN sum(net_sales) = 0 THEN 0
            ELSE (sum(net_sales) - sum(cogs_total)) / sum(net_sales) END AS gross_margin_percent
FROM v GROUP BY 1
"""

METRICS_BY_YEAR_CHANNEL_GRADE_SQL = _VIEW + """
SELECT CAST(date_trunc('year', order_date) AS DATE) AS year, channel_name, grade,
       sum(net_sales) AS total_net_sales, CAST(sum(qty) AS BIGINT) AS units_sold,
       CASE WHEN sum(qty) = 0 THEN 0 ELSE sum(net_sales) / sum(qty) END AS average_selling_price,
       CASE WHEN sum(net_sales) = 0 THEN 0
            ELSE (sum(net_sales) - sum(cogs_total)) / sum(net_sales) END AS gross_margin_percent
FROM v GROUP BY 1, 2, 3
"""

METRICS_BY_MILL_FAMILY_SQL = _VIEW + """
SELECT mill_name, product_family, sum(net_sales) AS total_net_sales, sum(cogs_total) AS total_cogs,
       CASE WHEN sum(net_sales) = 0 THEN 0
            ELSE (sum(net_sales) - sum(cogs_total)) / sum(net_sales) END AS gross_margin_percent,
       sum(CASE WHEN on_time_flag = 1 THEN 1 ELSE 0 END) / count(*) AS on_time_delivery_percent
FROM v GROUP BY 1, 2
"""

SLICED_METRICS_SQL = _VIEW + """
SELECT channel_name, sum(net_sales) AS total_net_sales, CAST(sum(qty) AS BIGINT) AS units_sold,
       CASE WHEN sum(net_sales) = 0 THEN 0
            ELSE (sum(net_sales) - sum(cogs_total)) / sum(net_sales) END AS gross_margin_percent
FROM v
WHERE date_trunc('month', order_date) = DATE '2024-03-01'
  AND region_name = 'Piedmont' AND product_family = 'Panel'
GROUP BY 1
"""

FACET_COUNTS_SQL = _VIEW + """
SELECT region_name,
       count(*) FILTER (WHERE product_family = 'Lumber'
                          AND date_trunc('month', order_date) = DATE '2025-06-01') AS matching_lines
FROM v GROUP BY 1
"""

SALES_BY_MILL_SQL = GOLD_SALES_SQL + """
SELECT mill_name, sum(net_sales) AS net_sales FROM gold_sales GROUP BY 1
"""

TOP_MILLS_SQL = GOLD_SALES_SQL + """
, per_mill AS (SELECT mill_name, sum(net_sales) AS net_sales FROM gold_sales GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC, mill_name ASC NULLS LAST) AS BIGINT) AS rank_no,
       mill_name, net_sales
FROM per_mill
QUALIFY rank_no <= 20
"""

TOP_CUSTOMERS_SQL = "WITH" + CURRENT_LINES_SQL + """
, per_customer AS (SELECT customer_id, sum(net_price * qty) AS net_sales FROM current_lines GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC, customer_id ASC NULLS LAST) AS BIGINT) AS rank_no,
       customer_id, net_sales
FROM per_customer
QUALIFY rank_no <= 20
"""

BOTTOM_CUSTOMERS_SQL = "WITH" + CURRENT_LINES_SQL + """
, per_customer AS (SELECT customer_id, sum(net_price * qty) AS net_sales FROM current_lines GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY net_sales ASC, customer_id ASC NULLS LAST) AS BIGINT) AS rank_no,
       customer_id, net_sales
FROM per_customer
QUALIFY rank_no <= 20
"""

LEAD_TIME_BOX_SQL = """
SELECT carrier, min(lead_time_days) AS min_lead,
       quantile_cont(lead_time_days, 0.25) AS q1,
       quantile_cont(lead_time_days, 0.5) AS median,
       quantile_cont(lead_time_days, 0.75) AS q3,
       max(lead_time_days) AS max_lead
FROM shipments GROUP BY 1
"""

DIMENSION_VALUES_SQL = _VIEW + """
SELECT column_name, attr_value, count(*) AS lines FROM (
    SELECT 'region_name' AS column_name, region_name AS attr_value FROM v
    UNION ALL SELECT 'channel_name', channel_name FROM v
    UNION ALL SELECT 'mill_name', mill_name FROM v
    UNION ALL SELECT 'product_family', product_family FROM v
    UNION ALL SELECT 'grade', grade FROM v
) GROUP BY 1, 2
"""

METRIC_QUERY_ANY_GRAIN_SQL = GOLD_SALES_SQL + """
, v AS (SELECT *, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter FROM gold_sales
        WHERE order_date >= DATE '2023-07-01' AND channel_name = 'Direct')
SELECT quarter, product_family,
       sum(net_sales) AS total_net_sales, CAST(sum(qty) AS BIGINT) AS units_sold,
       sum(cogs_total) AS total_cogs,
       CAST(sum(CASE WHEN on_time_flag = 1 THEN 1 ELSE 0 END) AS BIGINT) AS on_time_count,
       count(*) AS order_lines,
       CASE WHEN sum(qty) = 0 THEN 0 ELSE sum(net_sales) / sum(qty) END AS average_selling_price,
       CASE WHEN sum(net_sales) = 0 THEN 0
            ELSE (sum(net_sales) - sum(cogs_total)) / sum(net_sales) END AS gross_margin_percent,
       CASE WHEN count(*) = 0 THEN 0
            ELSE sum(CASE WHEN on_time_flag = 1 THEN 1 ELSE 0 END) / count(*) END AS on_time_delivery_percent,
       CAST(grouping(quarter, product_family) AS BIGINT) AS grouping_level
FROM v GROUP BY ROLLUP (quarter, product_family)
"""

DAILY_SALES_SUMMARY_SQL = GOLD_SALES_SQL + """
SELECT order_date, region_name, channel_name, mill_name, product_family, grade,
       sum(net_sales) AS total_net_sales, CAST(sum(qty) AS BIGINT) AS units_sold,
       sum(cogs_total) AS total_cogs,
       CAST(sum(CASE WHEN on_time_flag = 1 THEN 1 ELSE 0 END) AS BIGINT) AS on_time_count,
       count(*) AS order_lines
FROM gold_sales GROUP BY ALL
"""

ASSISTANT_USAGE_SQL = """
SELECT CAST(date_trunc('week', event_time) AS DATE) AS week, user_identity.user_id AS user_id,
       user_identity.email AS email,
       count(*) FILTER (action_name = 'createSpace') AS spaces_created,
       count(*) FILTER (action_name = 'updateSpace') AS spaces_updated,
       count(*) FILTER (action_name = 'askQuestion') AS questions_asked,
       count(*) FILTER (action_name = 'rateAnswer') AS answers_rated
FROM audit_log
WHERE service_name = 'assistant' AND action_name IN ('createSpace', 'updateSpace', 'askQuestion', 'rateAnswer')
GROUP BY 1, 2, 3
"""

SALES_TILES_SQL = _VIEW + f""", numbers AS ({KPI_SUMMARY_SQL[len(_VIEW):]})
SELECT 'total_net_sales' AS tile, NULL AS label, total_net_sales AS value FROM numbers
UNION ALL SELECT 'units_sold', NULL, units_sold FROM numbers
UNION ALL SELECT 'average_selling_price', NULL, average_selling_price FROM numbers
UNION ALL SELECT 'gross_margin_percent', NULL, gross_margin_percent FROM numbers
UNION ALL SELECT 'on_time_delivery_percent', NULL, on_time_delivery_percent FROM numbers
UNION ALL SELECT 'net_sales_by_month', strftime(order_date, '%Y-%m'), sum(net_sales) FROM v GROUP BY 2
UNION ALL SELECT 'net_sales_by_mill', mill_name, sum(net_sales) FROM gold_sales GROUP BY 2
UNION ALL SELECT 'net_sales_by_family', product_family, sum(net_sales) FROM v GROUP BY 2
UNION ALL SELECT 'on_time_by_region', region_name,
       sum(CASE WHEN on_time_flag = 1 THEN 1 ELSE 0 END) / count(*) FROM v GROUP BY 2
"""
