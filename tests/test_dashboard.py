"""Dashboard datasets against their SQL statements, at two scales and on odd data."""

import pytest

from tests.conftest import assert_matches_sql
from timberline.operators.metrics import SALES_METRICS, metric_query
from timberline.plans import dashboard as d

CASES = [
    (d.kpi_summary, d.KPI_SUMMARY_SQL),
    (d.sales_by_month, d.SALES_BY_MONTH_SQL),
    (d.sales_by_family, d.SALES_BY_FAMILY_SQL),
    (d.on_time_by_region, d.ON_TIME_BY_REGION_SQL),
    (d.metrics_by_quarter_region, d.METRICS_BY_QUARTER_REGION_SQL),
    (d.metrics_by_day, d.METRICS_BY_DAY_SQL),
    (d.metrics_by_year_channel_grade, d.METRICS_BY_YEAR_CHANNEL_GRADE_SQL),
    (d.metrics_by_mill_family, d.METRICS_BY_MILL_FAMILY_SQL),
    (d.sliced_metrics, d.SLICED_METRICS_SQL),
    (d.facet_counts, d.FACET_COUNTS_SQL),
    (d.sales_by_mill, d.SALES_BY_MILL_SQL),
    (d.top_mills, d.TOP_MILLS_SQL),
    (d.top_customers, d.TOP_CUSTOMERS_SQL),
    (d.bottom_customers, d.BOTTOM_CUSTOMERS_SQL),
    (d.lead_time_box, d.LEAD_TIME_BOX_SQL),
    (d.dimension_values, d.DIMENSION_VALUES_SQL),
    (d.daily_sales_summary, d.DAILY_SALES_SUMMARY_SQL),
    (d.assistant_usage, d.ASSISTANT_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), sql, root)


GRAINS = [
    [],
    ["order_month"],
    ["order_quarter", "region"],
    ["order_year", "channel", "grade"],
    ["mill", "product_family"],
    ["order_date"],
]


@pytest.mark.parametrize("dims", GRAINS, ids=lambda g: "+".join(g) or "total")
def test_summary_answers_every_grain(spark, sf001, dims):
    from tests.conftest import assert_rows_equal, rows_of
    from timberline.operators.metrics import SUMMARY_METRICS
    from timberline.plans.sales import SalesData

    star = SalesData(spark, sf001).star(region=True, channel=True, mill=True, product=("family", "grade"))
    summary = d.daily_sales_summary(spark, sf001)
    for as_of in (d.REPORT_AS_OF, None):
        lines = metric_query(SALES_METRICS, star, dims, as_of=as_of)
        folded = metric_query(SUMMARY_METRICS, summary, dims, as_of=as_of)
        assert folded.columns == lines.columns
        assert_rows_equal(rows_of(folded), rows_of(lines), rel=1e-9)


def test_summary_of_nothing_keeps_zero_counts(spark, sf001):
    from timberline.operators.metrics import SUMMARY_METRICS

    empty = d.daily_sales_summary(spark, sf001).where("false")
    r = metric_query(SUMMARY_METRICS, empty, [], SALES_METRICS.measures).first()
    assert r.order_lines == 0 and r.on_time_delivery_percent == 0.0 and r.total_net_sales is None


SUMMARY_TILES = [
    d.kpi_summary, d.sales_by_month, d.sales_by_family, d.on_time_by_region,
    d.metrics_by_quarter_region, d.metrics_by_day, d.metrics_by_year_channel_grade,
    d.metrics_by_mill_family, d.sliced_metrics, d.metric_query_any_grain,
    d.facet_counts, d.dimension_values,
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_tiles_from_the_daily_summary_match(spark, request, scale):
    from tests.conftest import assert_rows_equal, rows_of

    root = request.getfixturevalue(scale)
    summary = d.daily_sales_summary(spark, root)
    for tile in SUMMARY_TILES:
        from_lines = tile(spark, root)
        from_summary = tile(spark, root, summary=summary)
        assert from_summary.columns == from_lines.columns, tile.__name__
        assert_rows_equal(rows_of(from_summary), rows_of(from_lines), rel=1e-9)
