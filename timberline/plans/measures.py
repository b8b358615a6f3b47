"""The sales measures as a SQL table function, for users who do not write Python.

``SELECT mill_name, gross_margin_percent FROM sales_measures(array('mill_name'))``
answers at any mix of the attributes below. The ratios and their zero rule live
in the function, so no query has to repeat them, and its text stays valid after
every refresh because it reads a published name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.functions.dates import lower_bound
from timberline.plans.pipeline import Refresh, run_refresh
from timberline.plans.sales import GOLD_SALES_SQL, REPORT_AS_OF

# Attribute: (SQL type, its value in the daily summary).
ATTRIBUTES = {
    "order_date": ("date", "order_date"),
    "order_month": ("date", "trunc(order_date, 'month')"),
    "order_quarter": ("date", "trunc(order_date, 'quarter')"),
    "order_year": ("date", "trunc(order_date, 'year')"),
    "region_name": ("string", "region_name"),
    "channel_name": ("string", "channel_name"),
    "mill_name": ("string", "mill_name"),
    "product_family": ("string", "product_family"),
    "grade": ("string", "grade"),
}
MEASURES = {
    "total_net_sales": "double",
    "units_sold": "bigint",
    "total_cogs": "double",
    "on_time_count": "bigint",
    "order_lines": "bigint",
    "average_selling_price": "double",
    "gross_margin_percent": "double",
    "on_time_delivery_percent": "double",
}
# The row without lines keeps a grand total in place when nothing was sold.
BODY = """
SELECT {names}, total_net_sales, units_sold, total_cogs, on_time_count, order_lines,
       CASE WHEN units_sold = 0 THEN 0 ELSE total_net_sales / units_sold END,
       CASE WHEN total_net_sales = 0 THEN 0 ELSE (total_net_sales - total_cogs) / total_net_sales END,
       CASE WHEN order_lines = 0 THEN 0 ELSE on_time_count / order_lines END
FROM (
    SELECT {names}, sum(total_net_sales) AS total_net_sales, sum(units_sold) AS units_sold, sum(total_cogs) AS total_cogs,
           sum(on_time_count) AS on_time_count, sum(order_lines) AS order_lines
    FROM (
        SELECT {chosen}, total_net_sales, units_sold, total_cogs, on_time_count, order_lines
        FROM {summary} WHERE order_date >= {function}.since
        UNION ALL
        SELECT {nulls}, NULL, NULL, NULL, NULL, 0 WHERE size({function}.grain) = 0
    )
    GROUP BY {names}
)
"""


def publish_measures(spark: SparkSession, summary: str, since: dt.date, function: str = "sales_measures") -> str:
    """Create or replace the table function over the published daily summary; returns its name.

    It belongs to the current database. ``grain`` lists the attributes to group
    by (none: the grand total); the others are NULL. ``since`` is the first order
    date that counts.
    """
    chosen = ", ".join(
        f"CASE WHEN array_contains({function}.grain, '{name}') THEN {value} END AS {name}"
        for name, (_, value) in ATTRIBUTES.items()
    )
    body = BODY.format(
        names=", ".join(ATTRIBUTES), chosen=chosen, nulls=", ".join(["NULL"] * len(ATTRIBUTES)),
        summary=summary, function=function,
    )
    columns = [f"{name} {kind}" for name, (kind, _) in ATTRIBUTES.items()] + [f"{n} {kind}" for n, kind in MEASURES.items()]
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {function}("
        f"grain ARRAY<STRING> COMMENT 'Attributes to group by: {', '.join(ATTRIBUTES)}', "
        f"since DATE DEFAULT DATE'{since}' COMMENT 'First order date that counts') "
        f"RETURNS TABLE ({', '.join(columns)}) "
        "COMMENT 'Sales measures at any grain; ratios are of sums, and 0 where the divisor is 0' "
        f"RETURN {body}"
    )
    return function


GRAINS = {"total": [], "month": ["order_month"], "mill": ["mill_name"], "month_mill": ["order_month", "mill_name"]}


def published_measures(
    spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF, refresh: Refresh | None = None
) -> DataFrame:
    """Publish the measures and ask them in SQL: in total, by month, by mill, and by both.

    Refreshes the layers first unless a finished ``refresh`` is given.
    """
    refresh = refresh or run_refresh(spark, root)
    summary = next(name for name in refresh.views if name.endswith(".sales_daily"))
    function = publish_measures(spark, summary, lower_bound(as_of, years=2))
    answers = [
        spark.sql(f"SELECT * FROM {function}(CAST(array({', '.join(map(repr, names))}) AS ARRAY<STRING>))").select(
            F.lit(grain).alias("grain"), "order_month", "mill_name", *MEASURES
        )
        for grain, names in GRAINS.items()
    ]
    first, *others = answers
    for answer in others:
        first = first.union(answer)
    return first


PUBLISHED_MEASURES_SQL = GOLD_SALES_SQL + """,
lines AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM gold_sales WHERE order_date >= DATE '2023-07-01'),
sums AS (
    SELECT CASE grouping(month, mill_name) WHEN 3 THEN 'total' WHEN 1 THEN 'month' WHEN 2 THEN 'mill' ELSE 'month_mill' END AS grain,
           month AS order_month, mill_name, sum(net_sales) AS total_net_sales, CAST(sum(qty) AS BIGINT) AS units_sold,
           sum(cogs_total) AS total_cogs, count(*) FILTER (on_time_flag = 1) AS on_time_count, count(*) AS order_lines
    FROM lines GROUP BY CUBE (month, mill_name)
)
SELECT *, CASE WHEN units_sold = 0 THEN 0 ELSE total_net_sales / units_sold END AS average_selling_price,
       CASE WHEN total_net_sales = 0 THEN 0 ELSE (total_net_sales - total_cogs) / total_net_sales END AS gross_margin_percent,
       CASE WHEN order_lines = 0 THEN 0 ELSE on_time_count / order_lines END AS on_time_delivery_percent
FROM sums
"""
