"""Business analyses: scorecards, margins, yield, service, bridge and stock turns.

Where a question names a relative period, it is anchored on ``as_of`` (by
default the day after the last order) and every period is a literal date
range on the order date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.functions.dates import add_months, date_from_key, key_from_date, month_start, trailing_window
from timberline.functions.ratios import ratio_or_null, ratio_or_zero
from timberline.operators import analyses as ops
from timberline.operators.dashboard import rank_all
from timberline.operators.metrics import SUMMARY_METRICS, metric_query
from timberline.operators.star import current_accounts
from timberline.operators.stock import average_stock_value, latest_stock
from timberline.plans.sales import (
    CURRENT_LINES_SQL,
    GOLD_SALES_SQL,
    REPORT_AS_OF,
    SalesData,
    sales_data,
)

_DAY = dt.timedelta(days=1)


def _quarter_start(day: dt.date) -> dt.date:
    return dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)


def family_scorecard(
    spark: SparkSession,
    root: str,
    as_of: dt.date = REPORT_AS_OF,
    days: int = 90,
    gold: DataFrame | None = None,
) -> DataFrame:
    """Sales, units, price and margin by product family over the last ``days`` days."""
    rows = sales_data(spark, root, gold).product_totals(
        {}, ("family",), where=trailing_window("order_date", as_of, days=days)
    )
    per_family = metric_query(
        SUMMARY_METRICS, rows, ["product_family"],
        ["total_net_sales", "units_sold", "average_selling_price", "gross_margin_percent"],
    )
    return rank_all(
        per_family,
        [F.col("total_net_sales").desc_nulls_last(), F.col("product_family").asc_nulls_last()],
    )


def mix_adjusted_margin(
    spark: SparkSession,
    root: str,
    families: tuple[str, str] = ("Panel", "Veneer"),
    as_of: dt.date = REPORT_AS_OF,
    gold: DataFrame | None = None,
) -> DataFrame:
    """Two families' margin by region with the channel mix held at common shares."""
    rows = sales_data(spark, root, gold).product_totals(
        {"region_name": F.col("region_name"), "channel_name": F.col("channel_name")}, ("family",),
        where=trailing_window("order_date", as_of, years=2), region=True, channel=True,
    ).where(F.col("product_family").isin(list(families)))
    return ops.mix_adjusted_margin(
        rows, ["region_name", "product_family"], "channel_name", "total_net_sales", "total_cogs"
    )


def mill_yield(
    spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF, gold: DataFrame | None = None
) -> DataFrame:
    """Yield proxy per mill: standard cost of units sold over their actual cost."""
    rows = sales_data(spark, root, gold).product_totals(
        {"mill_name": F.col("mill_name")}, ("base_cost",),
        where=trailing_window("order_date", as_of, years=2), product_join="inner", mill=True,
    )
    per_mill = rows.groupBy("mill_name").agg(
        F.sum(F.col("base_cost") * F.col("units_sold")).alias("standard_cost"),
        F.sum("total_cogs").alias("cogs_total"),
    )
    return per_mill.withColumn("yield_proxy", ratio_or_null("standard_cost", "cogs_total"))


def mill_yield_change(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Quarter-on-quarter change of each mill's yield proxy, with the latest
    quarter's output and margin."""
    data = SalesData(spark, root)
    current = add_months(_quarter_start(as_of), -3)
    prior = add_months(current, -3)
    end = add_months(current, 3) - _DAY
    is_cur = F.col("current")
    rows = data.product_totals(
        {"mill_id": F.col("mill_id"), "current": F.col("order_date") >= F.lit(current)}, ("base_cost",),
        where=F.col("order_date").between(F.lit(prior), F.lit(end)), product_join="inner",
    )
    std = F.col("base_cost") * F.col("units_sold")
    per_mill = rows.groupBy("mill_id").agg(
        F.sum(F.when(~is_cur, std)).alias("__s0"),
        F.sum(F.when(~is_cur, F.col("total_cogs"))).alias("__c0"),
        F.sum(F.when(is_cur, std)).alias("__s1"),
        F.sum(F.when(is_cur, F.col("total_cogs"))).alias("__c1"),
        F.sum(F.when(is_cur, F.col("total_net_sales"))).alias("__n1"),
        F.sum(F.when(is_cur, F.col("order_lines"))).alias("__lines1"),
    )
    output = data.landing.mill_output.where(
        F.col("date_key").between(key_from_date(current), key_from_date(end))
        & date_from_key("date_key").isNotNull()
    ).groupBy("mill_id").agg(F.sum("qty_produced").alias("units_produced"))
    mills = data.landing.mills.select("mill_id", "mill_name")
    out = mills.join(per_mill, "mill_id", "left").join(output, "mill_id", "left")
    y0 = ratio_or_null("__s0", "__c0")
    y1 = ratio_or_null("__s1", "__c1")
    return out.select(
        "mill_id",
        "mill_name",
        y0.alias("yield_prior"),
        y1.alias("yield_current"),
        (y1 - y0).alias("yield_change"),
        F.col("units_produced").cast("long"),
        F.when(
            F.col("__lines1") > 0, ratio_or_zero(F.col("__n1") - F.col("__c1"), F.col("__n1"))
        ).alias("gross_margin_percent"),
    )


def _month_pair(
    spark: SparkSession, root: str, as_of: dt.date, gold: DataFrame | None = None
) -> DataFrame:
    """Lines of the last complete month before ``as_of`` (period 1) and the month before (0)."""
    last = add_months(dt.date(as_of.year, as_of.month, 1), -1)
    prev = add_months(last, -1)
    end = add_months(last, 1) - _DAY
    src = sales_data(spark, root, gold).star(region=True, mill=True)
    return src.where(F.col("order_date").between(F.lit(prev), F.lit(end))).withColumn(
        "period", F.when(F.col("order_date") >= F.lit(last), 1).otherwise(0)
    )


_CELL = ["region_name", "mill_name"]


def on_time_slippage_cells(
    spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF, gold: DataFrame | None = None
) -> DataFrame:
    """Region x mill cells whose on-time rate fell last month."""
    return ops.rate_change_cells(_month_pair(spark, root, as_of, gold), _CELL, "period")


def slipped_customers(
    spark: SparkSession,
    root: str,
    as_of: dt.date = REPORT_AS_OF,
    k: int = 5,
    gold: DataFrame | None = None,
) -> DataFrame:
    """In cells whose on-time rate fell, the ``k`` customers with most late net sales."""
    lines = _month_pair(spark, root, as_of, gold)
    per_customer = ops.fallen_cell_customers(lines, _CELL, "period")
    top = ops.top_per_group(
        per_customer,
        _CELL,
        [F.col("late_net_sales").desc_nulls_last(), F.col("customer_id").asc_nulls_last()],
        k,
    )
    return top.select(*_CELL, "rank_no", "customer_id", "late_net_sales", "late_lines")


def margin_bridge(
    spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF, gold: DataFrame | None = None
) -> DataFrame:
    """Year-on-year change of margin dollars split into volume, mix, price, cost
    and yield effects by product family."""
    current = add_months(as_of, -12)
    prior = add_months(as_of, -24)
    rows = sales_data(spark, root, gold).product_totals(
        {"period": F.when(F.col("order_date") >= F.lit(current), 1).otherwise(0)},
        ("family", "base_cost"),
        where=F.col("order_date").between(F.lit(prior), F.lit(as_of - _DAY)),
        product_join="inner",
    ).withColumn("standard_cost", F.col("base_cost") * F.col("units_sold"))
    return ops.margin_bridge(
        rows, "product_family", "period", qty="units_sold", revenue="total_net_sales", cost="total_cogs"
    )


def inventory_turns(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Cost of goods sold over average stock value per mill, last twelve months."""
    data = SalesData(spark, root)
    start, end = add_months(as_of, -12), as_of - _DAY
    pairs = average_stock_value(data.landing.stock_levels, data.products, start, end)
    sold = (
        data.star()
        .where(F.col("order_date").between(F.lit(start), F.lit(end)))
        .groupBy("mill_id", "product_id")
        .agg(F.sum("cogs_total").alias("__cogs"))
    )
    joined = pairs.join(sold, ["mill_id", "product_id"], "left")
    per_mill = joined.groupBy("mill_id").agg(
        F.coalesce(F.sum("__cogs"), F.lit(0.0)).alias("cogs"),
        F.sum("stock_value").alias("avg_stock_value"),
    )
    mills = data.landing.mills.select("mill_id", "mill_name")
    return per_mill.join(F.broadcast(mills), "mill_id", "left").select(
        "mill_id",
        "mill_name",
        "cogs",
        "avg_stock_value",
        F.when(F.col("avg_stock_value") > 0, F.col("cogs") / F.col("avg_stock_value")).alias("turns"),
    )


def fill_rate(
    spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF, gold: DataFrame | None = None
) -> DataFrame:
    """Share of demanded units delivered on time per region (weighted by units)."""
    src = sales_data(spark, root, gold).star(region=True)
    rows = src.where(trailing_window("order_date", as_of, years=2))
    per_region = rows.groupBy("region_name").agg(
        F.sum("qty").alias("units"),
        F.sum(F.when(F.col("on_time_flag") == 1, F.col("qty")).otherwise(0)).cast("long").alias(
            "on_time_units"
        ),
    )
    return per_region.withColumn("fill_rate", ratio_or_zero("on_time_units", "units"))


def stock_on_hand_as_of(
    spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF - _DAY
) -> DataFrame:
    """Latest known stock per mill and product on or before ``as_of``."""
    return latest_stock(SalesData(spark, root).landing.stock_levels, as_of)


def customer_segment_mix(
    spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF, gold: DataFrame | None = None
) -> DataFrame:
    """Net sales, units, margin and on-time rate per customer segment, two-year window.

    Segment comes from each customer's latest account delivery, as stored;
    lines of unknown customers form the NULL segment. Lines are reduced to
    one row per customer first (map-side partial aggregation collapses a
    customer holding a large share of lines), so only per-customer totals
    meet the account table.
    """
    data = sales_data(spark, root, gold)
    rows = data.star().where(trailing_window("order_date", as_of, years=2))
    per_customer = rows.groupBy("customer_id").agg(
        F.sum("net_sales").alias("net"), F.sum("cogs_total").alias("cogs"),
        F.sum("qty").alias("units"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(F.col("on_time_flag") == 1, F.lit(False))).alias("on_time"),
    )
    segments = current_accounts(data.landing.accounts).select("customer_id", "segment")
    joined = per_customer.join(segments, "customer_id", "left")
    per_segment = joined.groupBy("segment").agg(
        F.sum("net").alias("total_net_sales"), F.sum("units").alias("units_sold"),
        F.sum("cogs").alias("__cogs"), F.sum("lines").alias("order_lines"),
        F.sum("on_time").alias("__on_time"), F.count(F.col("customer_id")).alias("customers"),
    )
    return per_segment.select(
        "segment", "customers", "order_lines", "units_sold", "total_net_sales",
        ratio_or_zero(F.col("total_net_sales") - F.col("__cogs"), F.col("total_net_sales")).alias(
            "gross_margin_percent"
        ),
        ratio_or_zero("__on_time", "order_lines").alias("on_time_delivery_percent"),
    )


def production_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units produced against units sold per mill and month.

    Production is every mill_output row (repeats count, NULL quantities
    ignored) by the month its date key spells; sales are current lines by
    order month. Both sides are aggregated to (mill, month) before a full
    outer join, so a month with only one of the two still appears.
    """
    data = SalesData(spark, root)
    made = data.landing.mill_output.groupBy(
        "mill_id", month_start(date_from_key("date_key")).alias("month")
    ).agg(F.sum("qty_produced").alias("units_produced"))
    sold = data.current_lines.groupBy(
        "mill_id", month_start(date_from_key("order_date_key")).alias("month")
    ).agg(F.sum("qty").alias("units_sold"))
    both = made.join(sold, ["mill_id", "month"], "full_outer")
    mills = F.broadcast(data.landing.mills.select("mill_id", "mill_name"))
    return both.join(mills, "mill_id", "left").select(
        "mill_id", "mill_name", "month", F.col("units_produced").cast("long"),
        F.col("units_sold").cast("long"),
        ratio_or_null("units_sold", "units_produced").alias("sold_per_produced"),
    )


def carrier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier (as stored) and mill: shipments, lead-time mean and spread, cost.

    Every shipments row counts, repeats included, as in the lead-time box
    plot; NULL lead times and costs are left out of their own statistics.
    One aggregation pass; the mill name comes from the fixed mill table.
    """
    data = SalesData(spark, root)
    per = data.landing.shipments.groupBy("carrier", "mill_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("lead_time_days").alias("mean_lead_days"),
        F.stddev_samp("lead_time_days").alias("stddev_lead_days"),
        F.avg("ship_cost_usd").alias("mean_cost_usd"),
        F.sum("ship_cost_usd").alias("total_cost_usd"),
    )
    mills = F.broadcast(data.landing.mills.select("mill_id", "mill_name"))
    return per.join(mills, "mill_id", "left").select(
        "carrier", "mill_id", "mill_name", "shipments", "mean_lead_days", "stddev_lead_days",
        "mean_cost_usd", "total_cost_usd",
    )


def stock_cover(
    spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF - _DAY, days: int = 90
) -> DataFrame:
    """Days of stock cover per product: company-wide stock on hand over the
    average daily units sold in the last ``days`` days up to ``as_of``.

    Stock is each (mill, product)'s latest known quantity on or before
    ``as_of`` (a missing snapshot is not zero), summed over mills. Products
    without sales in the window have NULL cover.
    """
    data = SalesData(spark, root)
    stock = latest_stock(data.landing.stock_levels, as_of).groupBy("product_id").agg(
        F.sum("qty_on_hand").alias("stock_on_hand")
    )
    start = as_of - dt.timedelta(days=days - 1)
    sold = (
        data.star()
        .where(F.col("order_date").between(F.lit(start), F.lit(as_of)))
        .groupBy("product_id")
        .agg(F.sum("qty").alias("units_sold"))
    )
    both = stock.join(sold, "product_id", "full_outer")
    daily = F.col("units_sold") / F.lit(float(days))
    return both.select(
        "product_id",
        F.col("stock_on_hand").cast("long"),
        F.coalesce(F.col("units_sold"), F.lit(0)).cast("long").alias("units_sold"),
        ratio_or_null(F.col("stock_on_hand"), daily).alias("days_of_cover"),
    )


# --- DuckDB twins -----------------------------------------------------------

_LINES = GOLD_SALES_SQL + """,
pl AS (
    SELECT g.*, p.base_cost FROM gold_sales g JOIN clean_products p ON g.product_id = p.product_id
)
"""

FAMILY_SCORECARD_SQL = GOLD_SALES_SQL + """
, fam AS (
    SELECT product_family, sum(net_sales) AS total_net_sales, CAST(sum(qty) AS BIGINT) AS units_sold,
           CASE WHEN sum(qty) = 0 THEN 0 ELSE sum(net_sales) / sum(qty) END AS average_selling_price,
           CASE WHEN sum(net_sales) = 0 THEN 0
                ELSE (sum(net_sales) - sum(cogs_total)) / sum(net_sales) END AS gross_margin_percent
    FROM gold_sales WHERE order_date >= DATE '2025-04-02' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_net_sales DESC, product_family ASC NULLS LAST) AS BIGINT) AS rank_no,
       * FROM fam
"""

MIX_ADJUSTED_MARGIN_SQL = GOLD_SALES_SQL + """
, rows AS (
    SELECT * FROM gold_sales
    WHERE order_date >= DATE '2023-07-01' AND product_family IN ('Panel', 'Veneer')
),
w AS (
    SELECT channel_name, sum(net_sales) / (SELECT sum(net_sales) FROM rows) AS w FROM rows GROUP BY 1
),
cc AS (
    SELECT region_name, product_family, channel_name, sum(net_sales) AS net, sum(cogs_total) AS cogs
    FROM rows GROUP BY 1, 2, 3
)
SELECT region_name, product_family,
       CASE WHEN sum(net) = 0 THEN 0 ELSE (sum(net) - sum(cogs)) / sum(net) END AS gross_margin_percent,
       sum(w.w * CASE WHEN net = 0 THEN 0 ELSE (net - cogs) / net END) / sum(w.w) AS mix_adjusted_margin
FROM cc LEFT JOIN w ON cc.channel_name IS NOT DISTINCT FROM w.channel_name
GROUP BY 1, 2
"""

MILL_YIELD_SQL = _LINES + """
SELECT mill_name, sum(base_cost * qty) AS standard_cost, sum(cogs_total) AS cogs_total,
       CASE WHEN sum(cogs_total) = 0 THEN NULL ELSE sum(base_cost * qty) / sum(cogs_total) END AS yield_proxy
FROM pl WHERE order_date >= DATE '2023-07-01' GROUP BY 1
"""

MILL_YIELD_CHANGE_SQL = _LINES + """
, q AS (
    SELECT mill_id,
           sum(base_cost * qty) FILTER (WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31') AS s0,
           sum(cogs_total) FILTER (WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31') AS c0,
           sum(base_cost * qty) FILTER (WHERE order_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30') AS s1,
           sum(cogs_total) FILTER (WHERE order_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30') AS c1,
           sum(net_sales) FILTER (WHERE order_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30') AS n1,
           count(*) FILTER (WHERE order_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30') AS l1
    FROM pl GROUP BY 1
),
o AS (
    SELECT mill_id, CAST(sum(qty_produced) AS BIGINT) AS units_produced FROM mill_output
    WHERE date_key BETWEEN 20250401 AND 20250630 GROUP BY 1
)
SELECT m.mill_id, m.mill_name,
       CASE WHEN c0 = 0 THEN NULL ELSE s0 / c0 END AS yield_prior,
       CASE WHEN c1 = 0 THEN NULL ELSE s1 / c1 END AS yield_current,
       (CASE WHEN c1 = 0 THEN NULL ELSE s1 / c1 END) - (CASE WHEN c0 = 0 THEN NULL ELSE s0 / c0 END) AS yield_change,
       o.units_produced,
       CASE WHEN l1 > 0 THEN CASE WHEN n1 = 0 THEN 0 ELSE (n1 - c1) / n1 END END AS gross_margin_percent
FROM mills m LEFT JOIN q ON m.mill_id = q.mill_id LEFT JOIN o ON m.mill_id = o.mill_id
"""

_MONTHS = GOLD_SALES_SQL + """
, mm AS (
    SELECT *, CASE WHEN order_date >= DATE '2025-06-01' THEN 1 ELSE 0 END AS period FROM gold_sales
    WHERE order_date BETWEEN DATE '2025-05-01' AND DATE '2025-06-30'
),
cells AS (
    SELECT region_name, mill_name,
           count(*) FILTER (WHERE period = 0 AND on_time_flag = 1) / count(*) FILTER (WHERE period = 0) AS rate_prev,
           count(*) FILTER (WHERE period = 1 AND on_time_flag = 1) / count(*) FILTER (WHERE period = 1) AS rate_last,
           count(*) FILTER (WHERE period = 1 AND coalesce(on_time_flag = 1, false) = false) AS late_lines_last
    FROM mm GROUP BY 1, 2
    HAVING count(*) FILTER (WHERE period = 0) > 0 AND count(*) FILTER (WHERE period = 1) > 0
)
"""

ON_TIME_SLIPPAGE_CELLS_SQL = _MONTHS + """
SELECT region_name, mill_name, rate_prev, rate_last, rate_last - rate_prev AS rate_change, late_lines_last
FROM cells WHERE rate_last < rate_prev
"""

SLIPPED_CUSTOMERS_SQL = _MONTHS + """
, per AS (
    SELECT m.region_name, m.mill_name, m.customer_id, sum(m.net_sales) AS late_net_sales,
           count(*) AS late_lines
    FROM mm m JOIN (SELECT * FROM cells WHERE rate_last < rate_prev) c
      ON m.region_name IS NOT DISTINCT FROM c.region_name AND m.mill_name IS NOT DISTINCT FROM c.mill_name
    WHERE m.period = 1 AND (m.on_time_flag IS NULL OR m.on_time_flag = 0)
    GROUP BY 1, 2, 3
)
SELECT region_name, mill_name,
       CAST(row_number() OVER (PARTITION BY region_name, mill_name
                               ORDER BY late_net_sales DESC, customer_id ASC NULLS LAST) AS BIGINT) AS rank_no,
       customer_id, late_net_sales, late_lines
FROM per QUALIFY rank_no <= 5
"""

MARGIN_BRIDGE_SQL = _LINES + """
, rows AS (
    SELECT product_family AS seg, CASE WHEN order_date >= DATE '2024-07-01' THEN 1 ELSE 0 END AS t,
           qty, net_sales, base_cost * qty AS sc, cogs_total
    FROM pl WHERE order_date BETWEEN DATE '2023-07-01' AND DATE '2025-06-30'
),
s AS (
    SELECT seg,
           sum(qty) FILTER (WHERE t = 0) AS q0, sum(net_sales) FILTER (WHERE t = 0) AS r0,
           sum(sc) FILTER (WHERE t = 0) AS s0, sum(cogs_total) FILTER (WHERE t = 0) AS c0,
           sum(qty) FILTER (WHERE t = 1) AS q1, sum(net_sales) FILTER (WHERE t = 1) AS r1,
           sum(sc) FILTER (WHERE t = 1) AS s1, sum(cogs_total) FILTER (WHERE t = 1) AS c1
    FROM rows GROUP BY 1
),
u AS (
    SELECT seg, q0, q1, r0 / q0 AS p0, s0 / q0 AS b0, (c0 / q0) / (s0 / q0) AS k0,
           r1 / q1 AS p1, s1 / q1 AS b1, (c1 / q1) / (s1 / q1) AS k1 FROM s
),
v AS (
    SELECT seg, coalesce(q0, 0) AS q0, coalesce(q1, 0) AS q1,
           coalesce(p0, p1) AS p0, coalesce(b0, b1) AS b0, coalesce(k0, k1) AS k0,
           coalesce(p1, p0) AS p1, coalesce(b1, b0) AS b1, coalesce(k1, k0) AS k1 FROM u
),
x AS (
    SELECT *, p0 - b0 * k0 AS m0, p1 - b1 * k1 AS m1,
           sum(q0) OVER () AS n0, sum(q1) OVER () AS n1 FROM v
)
SELECT sum(q0 * m0) AS margin_prior, sum(q1 * m1) AS margin_current,
       (any_value(n1) - any_value(n0)) * sum(q0 / n0 * m0) AS volume,
       any_value(n1) * sum((q1 / n1 - q0 / n0) * m0) AS mix,
       sum(q1 * (p1 - p0)) AS price,
       -sum(q1 * (b1 - b0) * k0) AS cost,
       -sum(q1 * b1 * (k1 - k0)) AS yield_effect
FROM x
"""

INVENTORY_TURNS_SQL = "WITH" + CURRENT_LINES_SQL + """
, st AS (
    SELECT mill_id, product_id, avg(qty_on_hand) AS avg_qty FROM stock_levels
    WHERE qty_on_hand IS NOT NULL AND date_key BETWEEN 20240701 AND 20250630 GROUP BY 1, 2
),
pairs AS (
    SELECT st.mill_id, st.product_id, avg_qty * p.base_cost AS value
    FROM st JOIN clean_products p ON st.product_id = p.product_id
),
sold AS (
    SELECT l.mill_id, l.product_id, sum(l.cogs * l.qty) AS cogs
    FROM current_lines l JOIN calendar_days c ON l.order_date_key = c.date_key
    WHERE c.date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30' GROUP BY 1, 2
),
per AS (
    SELECT pairs.mill_id, coalesce(sum(sold.cogs), 0) AS cogs, sum(value) AS avg_stock_value
    FROM pairs LEFT JOIN sold ON pairs.mill_id = sold.mill_id AND pairs.product_id = sold.product_id
    GROUP BY 1
)
SELECT per.mill_id, m.mill_name, cogs, avg_stock_value,
       CASE WHEN avg_stock_value > 0 THEN cogs / avg_stock_value END AS turns
FROM per LEFT JOIN mills m ON per.mill_id = m.mill_id
"""

FILL_RATE_SQL = GOLD_SALES_SQL + """
SELECT region_name, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(CASE WHEN on_time_flag = 1 THEN qty ELSE 0 END) AS BIGINT) AS on_time_units,
       CASE WHEN sum(qty) = 0 THEN 0
            ELSE sum(CASE WHEN on_time_flag = 1 THEN qty ELSE 0 END) / sum(qty) END AS fill_rate
FROM gold_sales WHERE order_date >= DATE '2023-07-01' GROUP BY 1
"""

STOCK_ON_HAND_AS_OF_SQL = """
SELECT mill_id, product_id, d AS snapshot_date, qty_on_hand
FROM (SELECT *, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM stock_levels
      WHERE qty_on_hand IS NOT NULL)
WHERE d <= DATE '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY mill_id, product_id ORDER BY d DESC, qty_on_hand DESC) = 1
"""

CUSTOMER_SEGMENT_MIX_SQL = GOLD_SALES_SQL + """
, acc AS (
    SELECT customer_id, segment FROM accounts
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC) = 1
),
per AS (
    SELECT customer_id, sum(net_sales) AS net, sum(cogs_total) AS cogs, sum(qty) AS units,
           count(*) AS lines, count(*) FILTER (WHERE on_time_flag = 1) AS on_time
    FROM gold_sales WHERE order_date >= DATE '2023-07-01' GROUP BY 1
)
SELECT a.segment, count(p.customer_id) AS customers, CAST(sum(lines) AS BIGINT) AS order_lines,
       CAST(sum(units) AS BIGINT) AS units_sold, sum(net) AS total_net_sales,
       CASE WHEN sum(net) = 0 THEN 0 ELSE (sum(net) - sum(cogs)) / sum(net) END AS gross_margin_percent,
       CASE WHEN sum(lines) = 0 THEN 0 ELSE sum(on_time) / sum(lines) END AS on_time_delivery_percent
FROM per p LEFT JOIN acc a ON p.customer_id = a.customer_id
GROUP BY 1
"""

PRODUCTION_VS_SALES_SQL = "WITH" + CURRENT_LINES_SQL + """
, made AS (
    SELECT mill_id, CAST(date_trunc('month', CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE) AS month,
           sum(qty_produced) AS units_produced
    FROM mill_output GROUP BY 1, 2
),
sold AS (
    SELECT mill_id, CAST(date_trunc('month', CAST(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE) AS month,
           sum(qty) AS units_sold
    FROM current_lines GROUP BY 1, 2
),
both_sides AS (
    SELECT coalesce(made.mill_id, sold.mill_id) AS mill_id, coalesce(made.month, sold.month) AS month,
           units_produced, units_sold
    FROM made FULL OUTER JOIN sold ON made.mill_id = sold.mill_id AND made.month = sold.month
)
SELECT b.mill_id, m.mill_name, b.month, CAST(units_produced AS BIGINT) AS units_produced,
       CAST(units_sold AS BIGINT) AS units_sold,
       CASE WHEN units_produced = 0 THEN NULL ELSE units_sold / units_produced END AS sold_per_produced
FROM both_sides b LEFT JOIN mills m ON b.mill_id = m.mill_id
"""

CARRIER_SCORECARD_SQL = """
SELECT s.carrier, s.mill_id, m.mill_name, count(*) AS shipments, avg(lead_time_days) AS mean_lead_days,
       stddev_samp(lead_time_days) AS stddev_lead_days, avg(ship_cost_usd) AS mean_cost_usd,
       sum(ship_cost_usd) AS total_cost_usd
FROM shipments s LEFT JOIN mills m ON s.mill_id = m.mill_id
GROUP BY s.carrier, s.mill_id, m.mill_name
"""

STOCK_COVER_SQL = "WITH" + CURRENT_LINES_SQL + """
, latest AS (
    SELECT mill_id, product_id, qty_on_hand FROM (
        SELECT *, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM stock_levels
        WHERE qty_on_hand IS NOT NULL)
    WHERE d <= DATE '2025-06-30'
    QUALIFY row_number() OVER (PARTITION BY mill_id, product_id ORDER BY d DESC, qty_on_hand DESC) = 1
),
stock AS (SELECT product_id, sum(qty_on_hand) AS stock_on_hand FROM latest GROUP BY 1),
sold AS (
    SELECT l.product_id, sum(l.qty) AS units_sold
    FROM current_lines l JOIN calendar_days c ON l.order_date_key = c.date_key
    WHERE c.date BETWEEN DATE '2025-04-02' AND DATE '2025-06-30' GROUP BY 1
)
SELECT coalesce(stock.product_id, sold.product_id) AS product_id,
       CAST(stock_on_hand AS BIGINT) AS stock_on_hand,
       CAST(coalesce(units_sold, 0) AS BIGINT) AS units_sold,
       CASE WHEN units_sold IS NULL OR units_sold = 0 THEN NULL
            ELSE stock_on_hand / (units_sold / 90.0) END AS days_of_cover
FROM stock FULL OUTER JOIN sold ON stock.product_id = sold.product_id
"""
