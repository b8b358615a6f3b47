"""Physical plans: broadcasts, pushed filters, pruned columns, no Python evaluation."""

from timberline.plans import analyses, dashboard, layers, pricing
from timberline.plans.sales import SalesData
from timberline.session import SCAN_SPLIT, configure


def plan_of(df) -> str:
    """The physical plan as planned before adaptive re-planning."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_broadcasts_fixed_dimensions(spark, sf001):
    plan = plan_of(SalesData(spark, sf001).gold_sales)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_date_window_reaches_the_calendar_scan(spark, sf001):
    plan = plan_of(dashboard.kpi_summary(spark, sf001))
    assert "GreaterThanOrEqual(date,2023-07-01)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(dashboard.sales_by_mill(spark, sf001))
    scan = [line for line in plan.splitlines() if "order_lines.parquet" in line][0]
    for unused in ("list_price", "discount_pct", "delivery", "ship_date_key", "customer_id"):
        assert unused not in scan


def test_version_pick_is_one_hash_aggregation(spark, sf001):
    plan = plan_of(layers.silver_order_lines(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan and "HashAggregate" in plan
    assert "Sort " not in plan and "Window" not in plan


def test_top_k_per_cell_limits_before_shuffle(spark, sf001):
    plan = plan_of(analyses.slipped_customers(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_aggregations_are_partial_then_final(spark, sf001):
    plan = plan_of(dashboard.top_customers(spark, sf001))
    assert "partial_sum" in plan
    assert "TakeOrderedAndProject" in plan


PRODUCT_REPORTS = [
    analyses.family_scorecard,
    analyses.mix_adjusted_margin,
    analyses.mill_yield,
    analyses.margin_bridge,
    dashboard.sales_by_family,
    dashboard.metrics_by_year_channel_grade,
    dashboard.metrics_by_mill_family,
    dashboard.sliced_metrics,
    dashboard.facet_counts,
    dashboard.metric_query_any_grain,
    dashboard.dimension_values,
    pricing.realised_vs_list,
]


def test_lines_are_summed_before_they_meet_products(spark, sf001):
    """Without broadcasts, the product join is a merge join; sums lie below it."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in PRODUCT_REPORTS:
            plan = plan_of(job(spark, sf001))
            below = plan[plan.rindex("SortMergeJoin") :]
            assert "partial_sum" in below or "partial_count" in below, job.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_date_bounds_reach_the_plant_scans(spark, sf001):
    for job, bound in (
        (analyses.inventory_turns, "GreaterThanOrEqual(date_key,20240701)"),
        (analyses.mill_yield_change, "GreaterThanOrEqual(date_key,20250401)"),
        (analyses.stock_on_hand_as_of, "LessThanOrEqual(date_key,20250630)"),
    ):
        assert bound in plan_of(job(spark, sf001)), job.__name__


def test_scan_splits_are_lowered_but_never_raised(spark):
    """A scan task holds every order line of its split in memory to merge their versions."""
    usual = spark.conf.get(SCAN_SPLIT)
    try:
        for given, used in (("134217728b", "32m"), ("128MB", "32m"), ("1g", "32m"), ("33554432", "33554432"), ("16m", "16m")):
            spark.conf.set(SCAN_SPLIT, given)
            assert configure(spark).conf.get(SCAN_SPLIT) == used
    finally:
        spark.conf.set(SCAN_SPLIT, usual)
