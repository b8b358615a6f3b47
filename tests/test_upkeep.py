"""Tables that are checked before publication or cleared of customers."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_equal, rows_of
from timberline.operators.releases import CheckedStar
from timberline.operators.star import dated_lines, named_lines
from timberline.plans.sales import SalesData
from timberline.plans.upkeep import customer_tables
from timberline.session import run_dir
from timberline.sources.folders import TableFolders


def test_failed_star_is_never_read(spark, sf0001):
    data = SalesData(spark, sf0001)
    table = CheckedStar(spark, run_dir(spark, "checked"))
    star, lines = data.gold_sales, data.current_lines
    assert not table.refresh(star.where("order_line_id % 2 = 0"), lines)
    with pytest.raises(KeyError):
        table.read()
    assert table.refresh(star, lines)
    good = rows_of(table.read())
    assert_rows_equal(good, rows_of(star))
    assert not table.refresh(star.union(star.limit(3)), lines)
    assert_rows_equal(rows_of(table.read()), good)
    results = {(r.refresh_no, r.check_name): r for r in table.results().collect()}
    assert len(results) == 21
    assert results[3, "repeated_lines"].found == 3 and not results[3, "repeated_lines"].passed
    assert results[1, "missing_lines"].found == lines.where("order_line_id % 2 = 1").count()
    assert {n for (n, _), r in results.items() if r.published} == {2}


def test_star_gets_its_names_after_rows_moved(spark, sf0001):
    data, moved = SalesData(spark, sf0001), []
    land = data.landing

    def finish(dealt):
        moved.extend(dealt.columns)
        return named_lines(dealt, land.market_regions, land.channels, land.mills)

    table = CheckedStar(spark, run_dir(spark, "checked"), finish)
    assert table.refresh(dated_lines(data.current_lines, data.products, land.calendar_days), data.current_lines)
    assert "order_date" in moved and not {"region_name", "channel_name", "mill_name", "net_sales"} & set(moved)
    assert_rows_equal(rows_of(table.read()), rows_of(data.gold_sales))
    files = table.read().groupBy(F.input_file_name()).agg(F.min("order_date").alias("a"), F.max("order_date").alias("b"))
    ranges = sorted((r.a, r.b) for r in files.where("a IS NOT NULL").collect())
    assert all(first[1] <= second[0] for first, second in zip(ranges, ranges[1:]))


def test_forgotten_customers_stay_forgotten(spark, odd):
    tables = customer_tables(spark, odd, run_dir(spark, "customers"))
    old = tables.tables.paths()
    landed = SalesData(spark, odd).landing
    requests = landed.accounts.where("customer_id % 10 = 3").select("customer_id")
    sales = lambda: spark.read.parquet(tables.tables.paths()["gold_sales"]).selectExpr("sum(qty)", "sum(net_sales)", "count(*)")
    before = rows_of(sales())
    report = {r.table_name: r for r in tables.forget(requests).collect()}
    assert len(report) == 5 and all(r.rows_left == 0 for r in report.values())
    assert report["bronze_accounts"].rows_removed == requests.count() > 0
    assert report["bronze_order_lines"].rows_blanked > 0 and report["gold_sales"].rows_removed == 0
    assert_rows_equal(rows_of(sales()), before)
    assert all(spark.read.parquet(path).count() == 0 for path in old.values())
    paths = tables.tables.paths()
    again = tables.forget(requests).collect()
    assert all(r.rows_removed == r.rows_blanked == r.rows_left == 0 for r in again) and tables.tables.paths() == paths
    tables.store({"bronze_accounts": landed.accounts})
    assert tables.tables.read("bronze_accounts").where("customer_id % 10 = 3").count() == 0


def test_folders_of_earlier_runs_are_left_alone(spark):
    folder = run_dir(spark, "folders")
    first = TableFolders(spark, folder)
    path = first.new_path("numbers")
    spark.range(5).write.parquet(path)
    first.publish({"numbers": path})
    later = TableFolders(spark, folder)
    assert later.empty_replaced([path]) == [path] and later.read("numbers").count() == 5
