"""Refreshes, yields, late arrivals and sessions against their SQL statements, and cases worked out by hand."""

import datetime as dt
import random

import pytest

from tests.conftest import assert_rows_equal, rows_of
from timberline.operators.sessions import user_sessions
from timberline.operators.versions import Dimensions, VersionedStar
from timberline.plans.sales import SalesData
from timberline.session import run_dir
from timberline.sources.landing import Landing


def test_refreshed_star_equals_a_rebuild_and_a_replay_changes_nothing(spark, sf0001, monkeypatch):
    land = Landing(spark, sf0001)
    dims = Dimensions(land.market_regions, land.channels, land.mills, land.calendar_days)
    table = VersionedStar(spark, run_dir(spark, "star"))
    early = "landed_at < '2025-06-01'"
    first = land.order_lines.where(early), land.products.where("landed_at < '2023-06-01'")
    second = land.order_lines, land.products  # rows seen before come again
    table.refresh("one", *first, dims)
    with monkeypatch.context() as broken:
        broken.setattr(table, "_publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.refresh("two", *second, dims)
    before = table.parts()
    assert before == table.parts("one")
    table.refresh("two", *second, dims)
    after = table.parts()
    table.refresh("two", *second, dims)
    assert table.parts() == after
    assert_rows_equal(rows_of(table.read()), rows_of(SalesData(spark, sf0001).gold_sales))
    table.refresh("three", land.order_lines.limit(0), land.products.limit(0), dims)
    months = {p: path for p, path in after.items() if p != "products"}
    assert {p: path for p, path in table.parts().items() if p != "products"} == months
    assert table.restated_dates("two", "three").count() == 0


def test_only_touched_months_are_written(spark, sf0001):
    land = Landing(spark, sf0001)
    dims = Dimensions(land.market_regions, land.channels, land.mills, land.calendar_days)
    table = VersionedStar(spark, run_dir(spark, "star"))
    late = "order_date_key >= 20250601"
    table.refresh("one", land.order_lines.where(f"NOT {late}"), land.products, dims)
    table.refresh("two", land.order_lines.where(late), land.products, dims)
    one, two = table.parts("one"), table.parts("two")
    again = land.order_lines.where(late).select("order_line_id")
    reached = land.order_lines.where(f"NOT {late}").join(again, "order_line_id").selectExpr("order_date_key div 100 AS month")
    allowed = {f"{str(r.month)[:4]}-{str(r.month)[4:]}" for r in reached.distinct().collect()}
    written = {p for p in two if one.get(p) != two[p]}
    assert "2025-06" in written and written <= {"2025-06", "products"} | allowed


def test_refreshes_are_compared_by_the_lines_they_touched(spark, sf0001):
    """Corrected, added, moved and invalid lines, and a product whose family changed, over several refreshes."""
    land = Landing(spark, sf0001)
    dims = Dimensions(land.market_regions, land.channels, land.mills, land.calendar_days)
    table = VersionedStar(spark, run_dir(spark, "star"))
    day = lambda d: dt.datetime(2024, 3, d, 12)

    def line(number, date, landed, qty=1, product=1):
        return (number, date, date, product, 1, 1, 1, 1, qty, 9.0, 0.0, 8.0, 5.0, 1, "made up", day(landed))

    deliveries = {
        "none": ([], [(1, "a", "Beam", "A", 5.0, day(1))]),
        "one": ([line(n, 20240105, 1) for n in range(4)] + [line(4, 20240210, 1, product=2), line(5, 20240311, 1)], []),
        "two": ([line(0, 20240105, 2, qty=3), line(1, 20240106, 2), line(2, 20240105, 2, qty=-1), line(6, 20240105, 2)], [(2, "b", "Post", "B", 5.0, day(2))]),
        "three": ([line(0, 20240105, 3), line(1, 20240105, 3, qty=2), line(7, 20240210, 3)], [(2, "b", "Sill", "B", 5.0, day(3))]),
    }
    for name, (lines, products) in deliveries.items():
        table.refresh(name, spark.createDataFrame(lines, land.order_lines.schema), spark.createDataFrame(products, land.products.schema), dims)

    def expected(first, second):
        old, new = ({r.order_line_id: r for r in table.read(x).collect()} if x != "none" else {} for x in (first, second))
        found = {}
        for date in {r.order_date for r in [*old.values(), *new.values()]}:
            x, y = ({n: r for n, r in side.items() if r.order_date == date} for side in (old, new))
            counts = len(y.keys() - x.keys()), len(x.keys() - y.keys()), sum(x[n] != y[n] for n in x.keys() & y.keys())
            if any(counts):
                found[date] = (*counts, sum(r.net_sales for r in x.values()), sum(r.net_sales for r in y.values()))
        return found

    for pair in (("none", "two"), ("one", "two"), ("two", "three"), ("one", "three"), ("three", "one")):
        restated = table.restated_dates(*pair)
        assert {r[0]: tuple(r)[1:] for r in restated.collect()} == expected(*pair), pair
        assert "FullOuter" not in restated._jdf.queryExecution().toString()  # unchanged lines are only added up


def test_sessions_by_hand(spark):
    """A made-up log: a break of exactly eight hours continues a session, a longer one ends it."""
    at = lambda hour, second=0: dt.datetime(2024, 5, 1) + dt.timedelta(hours=hour, seconds=second)
    log = [
        (at(20), "dashboards", "view", 1), (at(20), "assistant", "askQuestion", 1), (at(28), "assistant", "rate", 1),
        (at(36, 5), "assistant", "askQuestion", 1), (at(37), "dashboards", "view", 1), (at(1), "jobs", "run", 1),
        (at(1), "dashboards", "view", None), (at(2), "dashboards", "view", 2), (at(2), "dashboards", "view", 2),
    ]
    rows = [(t, s, a, (u,)) for t, s, a, u in log]
    table = spark.createDataFrame(rows, "event_time timestamp, service_name string, action_name string, user_identity struct<user_id:long>")
    assert sorted(map(tuple, user_sessions(table).collect())) == [
        (1, at(20), at(28), 3, 1, 1, True),
        (1, at(36, 5), at(37), 2, 1, 1, False),
        (2, at(2), at(2), 2, 2, 0, False),
    ]
