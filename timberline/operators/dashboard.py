"""Operators behind the dashboard tiles that the metric layer does not cover."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def selection_filter(selections: Mapping[str, object]) -> Column:
    """AND of single-value selections ``column = value`` (exact, case-sensitive)."""
    cond = F.lit(True)
    for column, value in selections.items():
        cond = cond & (F.col(column) == F.lit(value))
    return cond


def facet_counts(
    df: DataFrame,
    facet: str,
    selections: Mapping[str, object],
    *,
    count_name: str = "matching_lines",
    weight: str | None = None,
) -> DataFrame:
    """Every value of ``facet`` with the number of rows matching the *other* selections.

    Values with no matching row stay with a count of 0, so a filter list never
    loses options. One aggregation pass with a conditional count; with
    ``weight`` each row counts as that many (a pre-aggregated count column).
    """
    others = {k: v for k, v in selections.items() if k != facet}
    match = selection_filter(others)
    if weight is None:
        counted = F.count_if(match)
    else:
        counted = F.coalesce(F.sum(F.when(match, F.col(weight))), F.lit(0)).cast("long")
    return df.groupBy(facet).agg(counted.alias(count_name))


def order_result(df: DataFrame, keys: Sequence[str | Column], descending: Sequence[bool] = ()) -> DataFrame:
    """Order a (small) result by several keys or measures.

    Ascending keys put NULLs first and descending keys put them last, the
    SQL default, so reports sort the same way in Spark and in SQL.
    """
    cols = []
    for i, k in enumerate(keys):
        c = F.col(k) if isinstance(k, str) else k
        desc = descending[i] if i < len(descending) else False
        cols.append(c.desc_nulls_last() if desc else c.asc_nulls_first())
    return df.orderBy(*cols)


def rank_top(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    *,
    rank_name: str = "rank_no",
) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank_no`` (no gaps).

    ``orderBy().limit()`` plans as a per-partition top-k merged once
    (``TakeOrderedAndProject``); only those ``k`` rows are then numbered, so no
    step ever gathers all groups in one task.
    """
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.select(rank_name, *[c for c in df.columns])


def rank_all(df: DataFrame, order: Sequence[Column], *, rank_name: str = "rank_no") -> DataFrame:
    """Number every row of a small aggregated result (e.g. a handful of families)."""
    numbered = df.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.select(rank_name, *df.columns)


def box_stats(
    df: DataFrame,
    group: str,
    value: str,
    *,
    exact: bool = True,
    accuracy: int = 10000,
    names: Sequence[str] = ("min_lead", "q1", "median", "q3", "max_lead"),
) -> DataFrame:
    """Box-plot numbers per group: min, quartiles, median, max; NULL values ignored.

    Exact quartiles interpolate linearly at ``p * (n - 1)``. The exact
    aggregate keeps one counter per distinct value of each group (merged
    map-side), so its memory follows the number of distinct values, not rows.
    ``exact=False`` uses a fixed-size quantile sketch instead (rank error at
    most ``n / accuracy``) for unbounded value domains.
    """
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    if exact:
        q = F.percentile(F.col(value), probs)
    else:
        q = F.percentile_approx(F.col(value), probs, accuracy)
    stats = df.groupBy(group).agg(
        F.min(value).alias(names[0]), q.alias("__q"), F.max(value).alias(names[4])
    )
    return stats.select(
        group,
        F.col(names[0]).cast("double").alias(names[0]),
        F.element_at("__q", 1).cast("double").alias(names[1]),
        F.element_at("__q", 2).cast("double").alias(names[2]),
        F.element_at("__q", 3).cast("double").alias(names[3]),
        F.col(names[4]).cast("double").alias(names[4]),
    )


def recent_events(log: DataFrame, services: Sequence[str], k: int = 100) -> DataFrame:
    """The ``k`` newest events of the given services, newest first."""
    return log.where(F.col("service_name").isin(list(services))).orderBy(
        F.col("event_time").desc()
    ).limit(k)


def dimension_values(
    df: DataFrame, columns: Sequence[str], *, count_name: str = "lines", weight: str | None = None
) -> DataFrame:
    """Distinct values and row counts of allow-listed columns only.

    The columns are unpivoted into ``(column_name, attr_value)`` pairs and
    counted in one aggregation, so the source is scanned once whatever the
    number of columns. Nothing outside ``columns`` can appear. With
    ``weight`` each row counts as that many (a pre-aggregated count column).
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    exprs = [f"stack({len(columns)}, {pairs}) AS (column_name, attr_value)"]
    if weight:
        exprs.append(f"`{weight}` AS __weight")
    stacked = df.selectExpr(*exprs)
    counted = F.count(F.lit(1)) if weight is None else F.sum("__weight").cast("long")
    return stacked.groupBy("column_name", "attr_value").agg(counted.alias(count_name))
