"""Business analyses against their SQL statements, plus the bridge identity."""

import datetime as dt
import math

import pytest

from tests.conftest import assert_matches_sql
from timberline.plans import analyses as a
from timberline.schemas import LANDING_SCHEMAS
from timberline.session import run_dir
from timberline.sources.landing import landing_path

CASES = [
    (a.family_scorecard, a.FAMILY_SCORECARD_SQL),
    (a.mix_adjusted_margin, a.MIX_ADJUSTED_MARGIN_SQL),
    (a.mill_yield, a.MILL_YIELD_SQL),
    (a.mill_yield_change, a.MILL_YIELD_CHANGE_SQL),
    (a.on_time_slippage_cells, a.ON_TIME_SLIPPAGE_CELLS_SQL),
    (a.slipped_customers, a.SLIPPED_CUSTOMERS_SQL),
    (a.margin_bridge, a.MARGIN_BRIDGE_SQL),
    (a.inventory_turns, a.INVENTORY_TURNS_SQL),
    (a.fill_rate, a.FILL_RATE_SQL),
    (a.stock_on_hand_as_of, a.STOCK_ON_HAND_AS_OF_SQL),
    (a.customer_segment_mix, a.CUSTOMER_SEGMENT_MIX_SQL),
    (a.production_vs_sales, a.PRODUCTION_VS_SALES_SQL),
    (a.carrier_scorecard, a.CARRIER_SCORECARD_SQL),
    (a.stock_cover, a.STOCK_COVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), sql, root, rel=1e-7)


def test_bridge_effects_add_up(spark, sf001):
    r = a.margin_bridge(spark, sf001).first()
    total = r.volume + r.mix + r.price + r.cost + r.yield_effect
    assert math.isclose(total, r.margin_current - r.margin_prior, rel_tol=1e-9, abs_tol=1e-6)


@pytest.fixture(scope="module")
def tiny(spark):
    """Made-up landing sets of two mills and two products, small enough to work out by hand."""
    landed = dt.datetime(2025, 6, 30, 12, tzinfo=dt.timezone.utc)
    line = lambda id, day, product, region, mill, qty, price, cogs, on_time, at=landed: (
        id, day, None, product, region, 1, mill, 1, qty, price, 0.0, price, cogs, on_time, "batch_t", at
    )
    days = [dt.date(2025, 2, 10), dt.date(2025, 5, 10)]
    sets = {
        "mills": [(1, "North", "OR", 0.9), (2, "South", "WA", 0.9)],
        "market_regions": [(1, "West", 1.0), (2, "East", 1.0)],
        "channels": [(1, "Direct")],
        "calendar_days": [(int(f"{d:%Y%m%d}"), d, d.year, (d.month + 2) // 3, d.month, d.day, False) for d in days],
        "products": [(1, "P1", "Panel", "A", 4.0, landed), (2, "B2", "Beam", "B", 10.0, landed), (2, None, "Beam", "B", 99.0, landed)],
        "order_lines": [
            line(1, 20250510, 1, 1, 1, 99, 8.0, 5.0, 0, landed - dt.timedelta(days=1)),  # corrected by the next
            line(1, 20250510, 1, 1, 1, 10, 8.0, 5.0, 1),
            line(2, 20250510, 2, 2, 1, 2, 20.0, 10.0, 0),
            line(3, 20250210, 1, 1, 1, 5, 8.0, 4.0, 1),
            line(4, 20250510, 1, 1, 2, 10, 8.0, 8.0, 0),
        ],
        "stock_levels": [(20250101, 1, 1, 10), (20250601, 1, 1, 20), (20250602, 1, 1, None)],
        "mill_output": [(20250501, 1, 1, "day", 30), (20250601, 1, 2, "day", None), (20250301, 1, 1, "day", 7)],
    }
    root = run_dir(spark, "tiny_landing")
    for name, rows in sets.items():
        spark.createDataFrame(rows, LANDING_SCHEMAS[name]).write.parquet(landing_path(root, name))
    return root


def by(df, key, *columns):
    return {row[key]: tuple(row[c] for c in columns) for row in df.collect()}


def test_yields_by_hand(spark, tiny):
    """Standard cost of North: 10 x 4 + 2 x 10 + 5 x 4, of which the last is from the quarter before."""
    assert by(a.mill_yield(spark, tiny), "mill_name", "standard_cost", "cogs_total", "yield_proxy") == {
        "North": (80.0, 90.0, 80 / 90), "South": (40.0, 80.0, 0.5)
    }
    change = by(a.mill_yield_change(spark, tiny), "mill_name", "yield_prior", "yield_current", "yield_change")
    assert change == {"North": (1.0, 60 / 70, 60 / 70 - 1.0), "South": (None, 0.5, None)}
    assert by(a.mill_yield_change(spark, tiny), "mill_name", "units_produced")["North"] == (30,)


def test_stock_and_service_by_hand(spark, tiny):
    """Stock without sales and sales without stock both stay out of the other's figure."""
    assert by(a.inventory_turns(spark, tiny), "mill_name", "cogs", "avg_stock_value", "turns") == {"North": (70.0, 60.0, 70 / 60)}
    assert by(a.fill_rate(spark, tiny), "region_name", "units", "on_time_units", "fill_rate") == {
        "West": (25, 15, 0.6), "East": (2, 0, 0.0)
    }
    assert by(a.stock_on_hand_as_of(spark, tiny), "mill_id", "product_id", "qty_on_hand") == {1: (1, 20)}
