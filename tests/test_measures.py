"""The SQL table function of the sales measures."""

import datetime as dt

import pytest

from tests.conftest import assert_matches_sql
from timberline.plans.measures import PUBLISHED_MEASURES_SQL, publish_measures, published_measures

SUMMARY = (
    "order_date date, region_name string, channel_name string, mill_name string, product_family string, grade string, "
    "total_net_sales double, units_sold bigint, total_cogs double, on_time_count bigint, order_lines bigint"
)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_matches_sql(published_measures(spark, root), PUBLISHED_MEASURES_SQL, root, rel=1e-7)


@pytest.fixture
def ask(spark, tmp_path):
    """Publish measures over a few summary rows and run a query on them."""

    def run(rows, query):
        spark.createDataFrame(rows, SUMMARY).write.parquet(str(tmp_path / "summary"))
        publish_measures(spark, f"parquet.`{tmp_path}/summary`", dt.date(2024, 1, 1), "few_measures")
        return [tuple(row) for row in spark.sql(query).collect()]

    return run


def test_ratios_are_of_sums(ask):
    rows = [
        (dt.date(2024, 1, 5), "North", "Web", "A", "Panel", "A", 100.0, 10, 50.0, 1, 1),
        (dt.date(2024, 2, 5), "North", "Web", "A", "Panel", "A", 300.0, 10, 250.0, 0, 3),
        (dt.date(2024, 2, 5), "North", "Web", "B", "Panel", "A", 0.0, 5, 5.0, 1, 1),
        (dt.date(2023, 2, 5), "North", "Web", "B", "Panel", "A", 9.0, 5, 5.0, 1, 1),
    ]
    query = (
        "SELECT mill_name, average_selling_price, gross_margin_percent, on_time_delivery_percent "
        "FROM few_measures(array('order_year', 'mill_name')) WHERE order_year = DATE'2024-01-01' ORDER BY mill_name"
    )
    assert ask(rows, query) == [("A", 20.0, 0.25, 0.25), ("B", 0.0, 0.0, 1.0)]


def test_total_without_lines(ask):
    query = "SELECT total_net_sales, units_sold, on_time_count, order_lines, average_selling_price, on_time_delivery_percent FROM few_measures(CAST(array() AS ARRAY<STRING>))"
    assert ask([], query) == [(None, None, None, 0, None, 0.0)]
