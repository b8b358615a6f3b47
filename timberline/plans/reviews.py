"""Reviews that look back: figures as they were known, forecast accuracy, margin changes.

Each job has a DuckDB twin (``*_SQL``) that states the same result plainly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timberline.functions.dates import lower_bound, month_start, trailing_window
from timberline.functions.ratios import ratio_or_null
from timberline.operators import forecast as fc
from timberline.operators.dedupe import latest_per_key
from timberline.operators.quality import SALES_RULES, all_rules_hold
from timberline.operators.star import with_order_date
from timberline.plans.forecast import stored_demand
from timberline.plans.sales import CURRENT_LINES_SQL, GOLD_SALES_SQL, REPORT_AS_OF, SalesData
from timberline.sources.landing import Landing


def sales_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Net sales of every order month as they stood at each month's close.

    Late lines and corrections keep restating a month after it ended. Each
    version of a line counts from the month it landed until the next version
    lands, so versions are summed once per such span; the closes are read off
    those sums, whose number depends on the months covered and not on the lines.
    """
    landing = Landing(spark, root)
    landed = landing.order_lines.withColumn("since", month_start("landed_at"))
    sales = F.when(all_rules_hold(SALES_RULES), F.col("net_price") * F.col("qty"))
    versions = latest_per_key(
        landed.select("order_line_id", "since", "landed_at", "order_date_key", sales.alias("sales")),
        ["order_line_id", "since"],
        "landed_at",
    )
    following = F.lead("since").over(Window.partitionBy("order_line_id").orderBy("since"))
    counted = versions.withColumn("until", following).where("sales is not null")
    order_month = month_start("order_date").alias("order_month")
    spans = (
        with_order_date(counted, landing.calendar_days)
        .groupBy(order_month, "since", "until")
        .agg(F.count("*").alias("span_lines"), F.sum("sales").alias("span_sales"))
    )

    per_month = with_order_date(landed, landing.calendar_days).groupBy(order_month).agg(
        F.min("since").alias("first"), F.max("since").alias("last")
    )
    last = F.max("last").over(Window.partitionBy())  # one row per order month
    closes = per_month.withColumn("last", last).where("order_month is not null").select(
        "order_month", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("close_month")
    )
    known = (F.col("since") <= F.col("close_month")) & (F.col("until").isNull() | (F.col("until") > F.col("close_month")))
    at_close = closes.join(spans.withColumnRenamed("order_month", "month"), (F.col("order_month") == F.col("month")) & known, "left")
    result = at_close.groupBy("order_month", "close_month").agg(
        F.coalesce(F.sum("span_lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("span_sales"), F.lit(0.0)).alias("net_sales"),
    )
    final = F.max_by("net_sales", "close_month").over(Window.partitionBy("order_month"))
    return result.withColumn("share_of_final", ratio_or_null(F.col("net_sales"), final))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Error of the demand forecast per month and region, had it been made just before each month."""
    scored = fc.backtest(stored_demand(spark, root))
    return scored.groupBy("ds", "region_id").agg(
        F.count("*").alias("series_count"),
        F.sum("y").alias("actual_units"),
        F.sum("yhat").alias("forecast_units"),
        F.sum(F.abs(F.col("y") - F.col("yhat"))).alias("abs_error"),
    ).withColumn("wape", ratio_or_null("abs_error", "actual_units"))


DRILLDOWN = ["region_name", "channel_name", "mill_name", "product_family", "grade"]


def margin_drilldown(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Margin of the last twelve months against the twelve before, at every mix of five attributes.

    ``grain`` names the attributes of a row; the others are NULL there. Lines
    are summed per product first, then per full combination, so subtotals are
    built from a table whose size the attribute values bound.
    """
    current = F.col("order_date") >= F.lit(lower_bound(as_of, years=1))
    window = trailing_window("order_date", as_of, years=2, until=as_of - dt.timedelta(days=1))
    totals = SalesData(spark, root).product_totals(
        {"current": current, **{name: F.col(name) for name in DRILLDOWN[:3]}},
        ("family", "grade"),
        where=window, region=True, channel=True, mill=True,
    )
    net, margin = F.col("total_net_sales"), F.col("total_net_sales") - F.col("total_cogs")
    measures = {
        "net_sales_prior": F.when(~F.col("current"), net),
        "net_sales_current": F.when(F.col("current"), net),
        "margin_prior": F.when(~F.col("current"), margin),
        "margin_current": F.when(F.col("current"), margin),
    }
    finest = totals.groupBy(*DRILLDOWN).agg(
        *[F.coalesce(F.sum(value), F.lit(0.0)).alias(name) for name, value in measures.items()]
    )
    grain = F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in DRILLDOWN])
    every = finest.cube(*DRILLDOWN).agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in measures])
    return every.select(
        "grain", *DRILLDOWN, *measures, (F.col("margin_current") - F.col("margin_prior")).alias("margin_change")
    )


# --- DuckDB twins -----------------------------------------------------------

SALES_AS_KNOWN_SQL = """
WITH landed AS (
    SELECT l.*, CAST(date_trunc('month', c.date) AS DATE) AS order_month,
           CAST(date_trunc('month', l.landed_at) AS DATE) AS landed_month
    FROM order_lines l LEFT JOIN calendar_days c ON l.order_date_key = c.date_key
),
closes AS (
    SELECT order_month, CAST(unnest(generate_series(min(landed_month),
           (SELECT max(landed_month) FROM landed), INTERVAL 1 MONTH)) AS DATE) AS close_month
    FROM landed WHERE order_month IS NOT NULL GROUP BY order_month
),
known AS (
    SELECT close_month, l.* FROM (SELECT DISTINCT close_month FROM closes) c JOIN landed l ON l.landed_month <= c.close_month
    QUALIFY row_number() OVER (PARTITION BY close_month, order_line_id ORDER BY landed_at DESC) = 1
),
sums AS (
    SELECT order_month, close_month, count(*) AS lines, sum(net_price * qty) AS net_sales FROM known
    WHERE qty > 0 AND net_price >= 0 AND cogs >= 0 GROUP BY ALL
),
filled AS (
    SELECT order_month, close_month, coalesce(lines, 0) AS lines, coalesce(net_sales, 0.0) AS net_sales
    FROM closes LEFT JOIN sums USING (order_month, close_month)
)
SELECT *, net_sales / nullif(last_value(net_sales) OVER (PARTITION BY order_month ORDER BY close_month
       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS share_of_final
FROM filled
"""

FORECAST_BACKTEST_SQL = "WITH" + CURRENT_LINES_SQL + """,
points AS (
    SELECT CAST(date_trunc('month', strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
           CAST(product_id AS INTEGER) AS product_id, CAST(region_id AS INTEGER) AS region_id, CAST(sum(qty) AS DOUBLE) AS y
    FROM current_lines WHERE product_id IS NOT NULL AND region_id IS NOT NULL GROUP BY ALL
),
months AS (SELECT DISTINCT month AS ds FROM points WHERE month > (SELECT min(month) FROM points)),
series AS (SELECT product_id, region_id, min(month) AS first FROM points GROUP BY ALL),
history AS (
    SELECT ds, p.*, row_number() OVER (PARTITION BY ds, product_id, region_id ORDER BY p.month DESC) AS age
    FROM months JOIN points p ON p.month < ds
),
by_month AS (SELECT ds, product_id, region_id, month(month) AS m, avg(y) AS mean_y FROM history GROUP BY ALL),
season AS (
    SELECT ds, product_id, region_id, max(mean_y) FILTER (m = month(ds)) / avg(mean_y) AS factor FROM by_month GROUP BY ALL
),
levels AS (
    SELECT ds, product_id, region_id, count(*) AS n, avg(y) AS mean_all, avg(y) FILTER (age <= 12) AS recent
    FROM history GROUP BY ALL
),
actual AS (
    SELECT ds, s.product_id, s.region_id, coalesce(p.y, 0.0) AS y FROM months JOIN series s ON s.first <= ds
    LEFT JOIN points p ON p.month = ds AND p.product_id = s.product_id AND p.region_id = s.region_id
),
scored AS (
    SELECT ds, region_id, y,
           CASE WHEN n IS NULL THEN 0.0 WHEN n < 18 THEN mean_all ELSE recent * coalesce(factor, 1.0) END AS yhat
    FROM actual LEFT JOIN levels USING (ds, product_id, region_id) LEFT JOIN season USING (ds, product_id, region_id)
)
SELECT ds, region_id, count(*) AS series_count, sum(y) AS actual_units, sum(yhat) AS forecast_units,
       sum(abs(y - yhat)) AS abs_error, sum(abs(y - yhat)) / nullif(sum(y), 0) AS wape
FROM scored GROUP BY ds, region_id
"""

MARGIN_DRILLDOWN_SQL = GOLD_SALES_SQL + """,
lines AS (
    SELECT *, order_date >= DATE '2024-07-01' AS current, net_sales - cogs_total AS margin FROM gold_sales
    WHERE order_date BETWEEN DATE '2023-07-01' AND DATE '2025-06-30'
)
SELECT concat_ws(',', CASE WHEN grouping(region_name) = 0 THEN 'region_name' END,
           CASE WHEN grouping(channel_name) = 0 THEN 'channel_name' END, CASE WHEN grouping(mill_name) = 0 THEN 'mill_name' END,
           CASE WHEN grouping(product_family) = 0 THEN 'product_family' END, CASE WHEN grouping(grade) = 0 THEN 'grade' END) AS grain,
       region_name, channel_name, mill_name, product_family, grade,
       coalesce(sum(net_sales) FILTER (NOT current), 0.0) AS net_sales_prior,
       coalesce(sum(net_sales) FILTER (current), 0.0) AS net_sales_current,
       coalesce(sum(margin) FILTER (NOT current), 0.0) AS margin_prior,
       coalesce(sum(margin) FILTER (current), 0.0) AS margin_current,
       coalesce(sum(margin) FILTER (current), 0.0) - coalesce(sum(margin) FILTER (NOT current), 0.0) AS margin_change
FROM lines GROUP BY CUBE (region_name, channel_name, mill_name, product_family, grade)
"""
