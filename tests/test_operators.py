"""Operators on small hand-built tables, including NULLs, zeros and ties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from timberline.functions.dates import date_from_key, lower_bound, trailing_window
from timberline.functions.keys import sku_key
from timberline.operators import dashboard as ops
from timberline.operators import star
from timberline.operators.changes import apply_changes, change_feed
from timberline.operators.dedupe import latest_per_key
from timberline.operators.metrics import SALES_METRICS, metric_query
from timberline.operators.quality import SALES_RULES, expect_or_drop, expectation_report
from timberline.plans import dashboard


def test_rule_drops_failures_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, 0.0, 0.0), (0, 5.0, 1.0), (2, -1.0, 1.0), (None, 5.0, 1.0)],
        "qty bigint, net_price double, cogs double",
    )
    assert rows_of(expect_or_drop(df, SALES_RULES)) == [(1, 0.0, 0.0)]
    report = {r[0]: (r[1], r[2]) for r in rows_of(expectation_report(df, SALES_RULES))}
    assert report["valid_values"] == (1, 3)
    assert report["qty_positive"] == (2, 2)
    assert all(p + f == 4 for p, f in report.values())


def _lines(spark, rows):
    df = spark.createDataFrame(rows, "qty bigint, net_price double, cogs double, on_time_flag bigint")
    return star.with_line_economics(df).withColumn("order_date", F.lit(dt.date(2025, 1, 1)))


def test_line_margin_null_but_measure_zero(spark):
    src = _lines(spark, [(1, 0.0, 2.0, 1)])
    assert src.first().gross_margin_pct is None
    total = metric_query(SALES_METRICS, src, [], ["gross_margin_percent"]).first()
    assert total.gross_margin_percent == 0.0


def test_ratios_are_of_sums(spark):
    src = _lines(spark, [(1, 10.0, 5.0, 1), (9, 20.0, 18.0, 0)])
    r = metric_query(SALES_METRICS, src, [], ["average_selling_price", "gross_margin_percent"]).first()
    assert r.average_selling_price == pytest.approx(19.0)
    assert r.gross_margin_percent == pytest.approx(23 / 190)


def test_empty_grand_total(spark):
    src = _lines(spark, [(1, 10.0, 5.0, 1)]).where("false")
    r = metric_query(SALES_METRICS, src, [], SALES_METRICS.measures).first().asDict()
    assert r["order_lines"] == 0 and r["on_time_delivery_percent"] == 0.0
    for m in ("total_net_sales", "units_sold", "total_cogs", "average_selling_price", "gross_margin_percent"):
        assert r[m] is None


def test_rollup_levels_add_up(spark):
    src = _lines(spark, [(1, 10.0, 5.0, 1), (2, 20.0, 18.0, None), (3, 5.0, 1.0, 0)]).withColumn(
        "product_family", F.when(F.col("qty") == 1, "Panel").otherwise(F.lit(None))
    )
    out = metric_query(SALES_METRICS, src, ["product_family"], ["units_sold", "order_lines"], rollup=True)
    rows = {(r.product_family, r.grouping_level): r for r in out.collect()}
    assert rows[(None, 1)].units_sold == 6
    assert rows[("Panel", 0)].units_sold + rows[(None, 0)].units_sold == 6


def test_box_plot_interpolates(spark):
    df = spark.createDataFrame([("x", v) for v in (1.0, 2.0, 4.0, 10.0, None)] + [("y", None)],
                               "carrier string, lead_time_days double")
    out = {r[0]: r[1:] for r in rows_of(ops.box_stats(df, "carrier", "lead_time_days"))}
    assert out["x"] == (1.0, 1.75, 3.0, 5.5, 10.0)
    assert out["y"] == (None,) * 5


def test_approximate_box_ranks(spark, sf001):
    approx = dashboard.lead_time_box_approx(spark, sf001)
    ship = spark.read.parquet(f"{sf001}/shipments.parquet").where("lead_time_days IS NOT NULL")
    values: dict = {}
    for r in ship.select("carrier", "lead_time_days").collect():
        values.setdefault(r.carrier, []).append(r.lead_time_days)
    for r in approx.collect():
        xs = sorted(values.get(r.carrier, []))
        if not xs:
            assert r.q1 is None
            continue
        n = len(xs)
        assert r.min_lead == xs[0] and r.max_lead == xs[-1]
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            target = -(-p * n // 1)
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_recent_events_keep_the_newest(spark, sf001):
    out = dashboard.recent_audit_events(spark, sf001)
    log = spark.read.parquet(f"{sf001}/audit_log.parquet").where(
        F.col("service_name").isin("assistant", "dashboards")
    )
    kept = sorted((r.event_time for r in out.collect()), reverse=True)
    every = sorted((r.event_time for r in log.collect()), reverse=True)
    assert kept == every[: len(kept)] and len(kept) == min(100, len(every))
    assert set(r.service_name for r in out.collect()) <= {"assistant", "dashboards"}


def test_facets_keep_zero_counts(spark):
    df = spark.createDataFrame([("A", "Panel"), ("B", "Lumber"), (None, "Panel")], "region string, family string")
    out = dict(rows_of(ops.facet_counts(df, "region", {"family": "Panel", "region": "B"})))
    assert out == {"A": 1, "B": 0, None: 1}


def test_rank_top_breaks_ties(spark):
    df = spark.createDataFrame([(3, 5.0), (1, 5.0), (None, 7.0), (2, 1.0)], "customer_id bigint, net_sales double")
    out = rows_of(ops.rank_top(df, [F.desc_nulls_last("net_sales"), F.asc_nulls_last("customer_id")], 3))
    assert out == [(1, None, 7.0), (2, 1, 5.0), (3, 3, 5.0)]


def test_dimension_values_only_allowed_columns(spark):
    df = spark.createDataFrame([("x", "secret", "a"), ("x", "other", None)], "region_name string, customer_name string, grade string")
    out = rows_of(ops.dimension_values(df, ["region_name", "grade"]))
    assert sorted(out, key=str) == sorted([("region_name", "x", 2), ("grade", "a", 1), ("grade", None, 1)], key=str)


def test_sku_key_pads_without_cutting(spark):
    df = spark.createDataFrame([("Panel", 42), ("Panel", 9900123), (None, 1), ("Joist ", None)], "f string, id bigint")
    assert [r[0] for r in df.select(sku_key("f", "id")).collect()] == ["Panel-0042", "Panel-9900123", None, None]


def test_date_helpers(spark):
    df = spark.createDataFrame([(20240229,), (20241399,), (None,)], "k bigint")
    assert [r[0] for r in df.select(date_from_key("k")).collect()] == [dt.date(2024, 2, 29), None, None]
    assert lower_bound(dt.date(2025, 7, 1), years=2) == dt.date(2023, 7, 1)
    assert lower_bound(dt.date(2025, 7, 1), days=90) == dt.date(2025, 4, 2)
    assert lower_bound(dt.date(2024, 3, 31), months=1) == dt.date(2024, 2, 29)
    days = spark.createDataFrame([(dt.date(2023, 6, 30),), (dt.date(2023, 7, 1),)], "d date")
    assert days.where(trailing_window("d", dt.date(2025, 7, 1), years=2)).count() == 1


def test_late_changes_never_overwrite_newer(spark):
    schema = "id bigint, v string, seq bigint"
    target = spark.createDataFrame([(1, "new", 2)], schema)
    late = spark.createDataFrame([(1, "old", 1), (2, "x", 1), (2, "x", 1)], schema)
    assert sorted(rows_of(apply_changes(target, late, ["id"], "seq"))) == [(1, "new", 2), (2, "x", 1)]
    both = late.unionByName(target)
    assert sorted(rows_of(latest_per_key(both, ["id"], "seq"))) == [(1, "new", 2), (2, "x", 1)]
    tie = spark.createDataFrame([(1, "change", 2)], schema)
    assert rows_of(apply_changes(target, tie, ["id"], "seq")) == [(1, "change", 2)]


def test_change_feed_round_trip(spark):
    schema = "id bigint, v string"
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], schema)
    new = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], schema)
    feed = change_feed(old, new, ["id"]).collect()
    kinds = {r.id: r.change_type for r in feed}
    assert kinds == {2: "update", 3: "delete", 4: "insert"}
    rebuilt = {r.id: r.v for r in old.collect()}
    for r in feed:
        if r.change_type == "delete":
            rebuilt.pop(r.id)
        else:
            rebuilt[r.id] = r.after.v
    assert rebuilt == {r.id: r.v for r in new.collect()}


def test_late_product_fills_on_refresh(spark):
    lines = spark.createDataFrame([(1, 7)], "order_line_id bigint, product_id bigint")
    before = spark.createDataFrame([], "product_id bigint, family string, grade string")
    after = spark.createDataFrame([(7, "Panel", "A")], "product_id bigint, family string, grade string")
    assert star.with_product(lines, before).first().product_family is None
    assert star.with_product(lines, after).first().product_family == "Panel"


def test_order_result_null_placement(spark):
    df = spark.createDataFrame([(None, 1.0), ("a", 3.0), ("b", None)], "k string, v double")
    assert [r.k for r in ops.order_result(df, ["k"]).collect()] == [None, "a", "b"]
    assert [r.k for r in ops.order_result(df, ["v"], [True]).collect()] == ["a", None, "b"]


def test_top_mills_by_name(spark, sf001):
    names = [r.mill_name for r in dashboard.top_mills(spark, sf001, order_by="mill_name").collect()]
    assert names == sorted(n for n in names if n is not None) + [None] * names.count(None)


def test_null_sequence_never_wins(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, 2, "y"), (2, None, "z")], "k bigint, seq bigint, v string")
    out = sorted(rows_of(latest_per_key(df, ["k"], "seq")), key=str)
    assert out == [(1, 2, "y"), (2, None, None)]


def test_command_line_rejects_unknown_jobs(capsys):
    from timberline.__main__ import main

    with pytest.raises(SystemExit) as stop:
        main(["no_such_job", "/nowhere"])
    assert stop.value.code == 2
    assert "unknown job" in capsys.readouterr().err
