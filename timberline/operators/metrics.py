"""The metric layer: named dimensions and measures over the sales star.

A ``MetricView`` declares dimension expressions, atomic measures (true
aggregates) and derived measures (ratios of atomic measures). ``metric_query``
evaluates any measures at any grain the caller picks:

    source -> view filter -> caller's filter -> group by the chosen dimensions
           -> atomic aggregates -> derived measures

A derived measure is a ratio of sums at the requested grain, never an
average of line ratios, so it is correct at every grain including the grand
total. Each atomic aggregate is computed once, however many derived measures
use it, and the whole query is one partial+final hash aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timberline.functions.dates import trailing_window
from timberline.functions.ratios import ratio_or_zero


@dataclass(frozen=True)
class Derived:
    """A measure computed from other measures after aggregation."""

    inputs: tuple[str, ...]
    compute: Callable[..., Column]


@dataclass(frozen=True)
class MetricView:
    dimensions: Mapping[str, Callable[[], Column]]
    atomic: Mapping[str, Callable[[], Column]]
    derived: Mapping[str, Derived] = field(default_factory=dict)
    # Builds the view's own filter from the reporting date; None means no filter.
    view_filter: Callable[[dt.date], Column] | None = None

    @property
    def measures(self) -> list[str]:
        return list(self.atomic) + list(self.derived)

    def atomic_inputs(self, measures: Sequence[str]) -> list[str]:
        needed: list[str] = []
        for m in measures:
            parts = (m,) if m in self.atomic else self.derived[m].inputs
            for p in parts:
                if p not in needed:
                    needed.append(p)
        return needed


def _sales_window(as_of: dt.date) -> Column:
    # Default dashboard window: the last two years, open-ended above.
    return trailing_window("order_date", as_of, years=2)


SALES_METRICS = MetricView(
    dimensions={
        "order_date": lambda: F.col("order_date"),
        "order_month": lambda: F.trunc("order_date", "month"),
        "order_quarter": lambda: F.trunc("order_date", "quarter"),
        "order_year": lambda: F.trunc("order_date", "year"),
        "region": lambda: F.col("region_name"),
        "channel": lambda: F.col("channel_name"),
        "mill": lambda: F.col("mill_name"),
        "product_family": lambda: F.col("product_family"),
        "grade": lambda: F.col("grade"),
    },
    atomic={
        "total_net_sales": lambda: F.sum("net_sales"),
        "units_sold": lambda: F.sum("qty"),
        "total_cogs": lambda: F.sum("cogs_total"),
        "on_time_count": lambda: F.sum(F.when(F.col("on_time_flag") == 1, 1).otherwise(0)).cast("long"),
        "order_lines": lambda: F.count(F.lit(1)),
    },
    derived={
        "average_selling_price": Derived(("total_net_sales", "units_sold"), ratio_or_zero),
        "gross_margin_percent": Derived(
            ("total_net_sales", "total_cogs"), lambda net, cogs: ratio_or_zero(net - cogs, net)
        ),
        "on_time_delivery_percent": Derived(("on_time_count", "order_lines"), ratio_or_zero),
    },
    view_filter=_sales_window,
)


def metric_query(
    view: MetricView,
    source: DataFrame,
    dimensions: Sequence[str] = (),
    measures: Sequence[str] | None = None,
    where: Column | None = None,
    as_of: dt.date | None = None,
    *,
    aliases: Mapping[str, str] | None = None,
    rollup: bool = False,
) -> DataFrame:
    """Evaluate ``measures`` grouped by ``dimensions`` (none = grand total).

    ``as_of`` anchors the view filter; pass ``None`` to skip it. ``where`` is
    applied before aggregating. ``aliases`` renames output columns. With
    ``rollup=True`` every prefix of ``dimensions`` down to the grand total is
    returned in the same pass, with a ``grouping_level`` column (0 = finest).
    """
    measures = list(measures) if measures is not None else view.measures
    aliases = dict(aliases or {})
    df = source
    if as_of is not None and view.view_filter is not None:
        df = df.where(view.view_filter(as_of))
    if where is not None:
        df = df.where(where)
    dim_cols = [view.dimensions[d]().alias(aliases.get(d, d)) for d in dimensions]
    atomic = view.atomic_inputs(measures)
    aggs = [view.atomic[a]().alias(a) for a in atomic]
    if rollup and dimensions:
        aggs.append(F.grouping_id().alias("grouping_level"))
        grouped = df.rollup(*dim_cols).agg(*aggs)
    else:
        grouped = df.groupBy(*dim_cols).agg(*aggs)
    out = [F.col(aliases.get(d, d)) for d in dimensions]
    for m in measures:
        if m in view.atomic:
            expr = F.col(m)
        else:
            spec = view.derived[m]
            expr = spec.compute(*[F.col(i) for i in spec.inputs])
        out.append(expr.alias(aliases.get(m, m)))
    if rollup and dimensions:
        out.append(F.col("grouping_level"))
    return grouped.select(*out)


# Grain of the daily summary: every dimension of the sales view.
SUMMARY_GRAIN = ["order_date", "region_name", "channel_name", "mill_name", "product_family", "grade"]


def daily_summary(sales: DataFrame, view: MetricView = SALES_METRICS) -> DataFrame:
    """The view's atomic measures per day and attribute combination.

    Atomic measures are sums and counts, so any coarser grain of the metric
    layer (month, region, family, ..., the grand total) is exactly the sum of
    these rows, and derived measures computed from those sums are the same
    as from the lines. The row count is bounded by days times attribute
    values, not by the number of lines.
    """
    return sales.groupBy(*SUMMARY_GRAIN).agg(*[fn().alias(name) for name, fn in view.atomic.items()])


def _summed(name: str, counted: bool):
    if counted:
        return lambda: F.coalesce(F.sum(name), F.lit(0)).cast("long")
    return lambda: F.sum(name)


# The sales metric view over the daily summary: atomic measures re-add.
SUMMARY_METRICS = MetricView(
    dimensions=SALES_METRICS.dimensions,
    atomic={
        name: _summed(name, counted=name == "order_lines") for name in SALES_METRICS.atomic
    },
    derived=SALES_METRICS.derived,
    view_filter=SALES_METRICS.view_filter,
)
