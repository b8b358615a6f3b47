"""Forecast choice, production plan and freight against plain versions and cases worked out by hand."""

import datetime as dt

import pytest

from tests.conftest import assert_rows_equal, rows_of
from timberline.operators.freight import margin_after_freight, shipped_sums
MONTHS = [dt.date(2025, m, 1) for m in range(4, 10)]


def mean(values):
    return sum(values) / len(values)


def both_forecasts(points, months):
    """Forecasts of the seasonal and the trend model from ``{first of month: units}``."""
    if not points:
        return {month: (0.0, 0.0) for month in months}
    days, factors = sorted(points), dict.fromkeys(range(1, 13), 1.0)
    level = mean([points[d] for d in days][-12:] if len(days) >= 18 else points.values())
    if len(days) >= 18:
        means = {m: mean([points[d] for d in days if d.month == m]) for m in {d.month for d in days}}
        factors |= {m: value / mean(means.values()) for m, value in means.items()}
    newest, slope = points[days[0]] / factors[days[0].month], 0.0
    for day in days[1:]:
        before = newest
        newest = 0.3 * points[day] / factors[day.month] + 0.7 * (newest + slope)
        slope = 0.1 * (newest - before) + 0.9 * slope
    ahead = lambda month: (month.year - days[-1].year) * 12 + month.month - days[-1].month
    return {m: (level * factors[m.month], max((newest + ahead(m) * slope) * factors[m.month], 0.0)) for m in months}


def test_freight_by_hand(spark):
    lines = [
        (20240105, 1, 7, 10, 3, 5.0, 4.0), (20240120, 1, 7, 11, 1, 5.0, 4.0), (20240120, 1, 7, None, 4, 5.0, 4.0),
        (20240220, 1, 7, 10, 1, 5.0, 4.0), (20240120, 1, None, 12, 1, 5.0, 4.0), (None, 1, 7, 13, 1, 5.0, 4.0),
    ]
    sold = spark.createDataFrame(lines, "ship_date_key long, mill_id long, product_id long, customer_id long, qty long, net_price double, cogs double")
    costs = [(20240131, 1, 7, 6.0), (20240131, 1, 7, 2.0), (20240101, 1, 7, None), (20240101, 2, 7, 1.5), (20240301, 1, 7, None)]
    shipments = spark.createDataFrame(costs, "date_key long, mill_id long, product_id long, ship_cost_usd double")
    expected = [
        ("customer", 10, 20.0, 4.0, 3.0, 1.0), ("customer", 11, 5.0, 1.0, 1.0, 0.0), ("customer", None, 20.0, 4.0, 4.0, 0.0),
        ("customer", 12, 5.0, 1.0, 0.0, 1.0), ("unassigned", None, None, None, 1.5, None),
    ]
    assert_rows_equal(rows_of(margin_after_freight(shipped_sums(sold), shipments)), expected)
    nothing = margin_after_freight(shipped_sums(sold.limit(0)), shipments.limit(0))
    assert rows_of(nothing) == [("unassigned", None, None, None, 0.0, None)]
