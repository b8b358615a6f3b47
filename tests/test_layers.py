"""Cleaned and curated tables, quality counts, integrity checks and merges."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from timberline.operators.integrity import KeyCheck, orphan_keys
from timberline.plans import changes as c
from timberline.plans import layers as l

CASES = [
    (l.silver_order_lines, l.SILVER_ORDER_LINES_SQL),
    (l.clean_products, l.CLEAN_PRODUCTS_SQL),
    (l.gold_sales, l.GOLD_SALES_TABLE_SQL),
    (l.gold_inventory, l.GOLD_INVENTORY_SQL),
    (l.gold_production, l.GOLD_PRODUCTION_SQL),
    (l.gold_logistics, l.GOLD_LOGISTICS_SQL),
    (l.sales_expectation_report, l.SALES_EXPECTATION_REPORT_SQL),
    (l.orphan_keys, l.ORPHAN_KEYS_SQL),
    (l.late_dimension_refresh, l.LATE_DIMENSION_REFRESH_SQL),
    (l.quality_by_delivery, l.QUALITY_BY_DELIVERY_SQL),
    (l.build_calendar, l.BUILD_CALENDAR_SQL),
    (c.upsert_accounts, c.UPSERT_ACCOUNTS_SQL),
    (c.apply_line_changes, c.APPLY_LINE_CHANGES_SQL),
    (c.change_feed, c.CHANGE_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), sql, root)


def test_measures_add_up_across_grains(spark, sf001):
    from pyspark.sql import functions as F

    from timberline.plans import dashboard as d

    kpi = d.kpi_summary(spark, sf001).first()
    by_qr = d.metrics_by_quarter_region(spark, sf001).agg(
        F.sum("units_sold").alias("u"), F.sum("total_net_sales").alias("n")
    ).first()
    by_month = d.sales_by_month(spark, sf001).agg(F.sum("total_net_sales")).first()[0]
    assert by_qr.u == kpi.units_sold
    assert abs(by_qr.n - kpi.total_net_sales) < 1e-6 * kpi.total_net_sales
    assert abs(by_month - kpi.total_net_sales) < 1e-6 * kpi.total_net_sales
    lines = d.metrics_by_day(spark, sf001).agg(F.sum("order_lines")).first()[0]
    per_column = d.dimension_values(spark, sf001).groupBy("column_name").agg(F.sum("lines").alias("n"))
    assert {r.n for r in per_column.collect()} == {lines}


def test_refresh_counts_agree(spark, sf001):
    from timberline.plans import pipeline

    counts = {r.table_name: r.row_count for r in pipeline.refresh_layers(spark, sf001).collect()}
    assert counts["gold_sales"] == counts["silver_order_lines"]
    report = {r[0]: r[1] for r in l.sales_expectation_report(spark, sf001).collect()}
    assert report["valid_values"] == counts["silver_order_lines"]


def test_calendar_reaches_the_last_order(spark, tmp_path, sf0001):
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet").limit(2)
    late = lines.withColumn("order_date_key", F.when(F.col("order_line_id") == lines.first().order_line_id, 20200115).otherwise(20290301).cast("long"))
    late.write.parquet(str(tmp_path / "order_lines.parquet"))
    keys = l.build_calendar(spark, str(tmp_path)).agg(F.min("date_key"), F.max("date_key"), F.count("*")).first()
    assert tuple(keys) == (20200101, 20290301, 3348)


def test_orphan_report_has_every_dimension_without_lines(spark):
    dim = spark.range(3)
    checks = [KeyCheck("mill", "id", dim, "id"), KeyCheck("region", "id", dim, "id")]
    assert sorted(map(tuple, orphan_keys(spark.range(0), checks).collect())) == [("mill", 0, 0, 0), ("region", 0, 0, 0)]
