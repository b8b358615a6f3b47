"""Named row-quality rules: drop failing rows and report pass/fail counts.

A rule is a SQL boolean expression. A NULL operand makes the expression
NULL, which counts as a violation: ``coalesce(rule, false)``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The row-quality rule of sales lines, part by part.
SALES_RULES: dict[str, str] = {
    "qty_positive": "qty > 0",
    "net_price_nonnegative": "net_price >= 0",
    "cogs_nonnegative": "cogs >= 0",
}
# Name under which the conjunction of all parts is reported.
SALES_RULE_NAME = "valid_values"


def rule_holds(expr: str) -> Column:
    """TRUE only where the rule is TRUE; NULL counts as a failure."""
    return F.coalesce(F.expr(expr), F.lit(False))


def all_rules_hold(rules: Mapping[str, str]) -> Column:
    cond = F.lit(True)
    for expr in rules.values():
        cond = cond & rule_holds(expr)
    return cond


def expect_or_drop(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Keep only rows that satisfy every rule."""
    return df.where(all_rules_hold(rules))


def expectation_counts(rules: Mapping[str, str], combined: str | None = None) -> list[Column]:
    """Aggregate columns ``{rule}__passed`` / ``{rule}__failed`` for ``df.agg`` or ``observe``."""
    named = dict(rules)
    cols: list[Column] = []
    for name, expr in named.items():
        ok = rule_holds(expr)
        cols.append(F.count_if(ok).alias(f"{name}__passed"))
        cols.append(F.count_if(~ok).alias(f"{name}__failed"))
    if combined:
        ok = all_rules_hold(named)
        cols.append(F.count_if(ok).alias(f"{combined}__passed"))
        cols.append(F.count_if(~ok).alias(f"{combined}__failed"))
    return cols


def expectation_report(
    df: DataFrame, rules: Mapping[str, str], combined: str | None = SALES_RULE_NAME
) -> DataFrame:
    """One row per rule: ``rule, passed, failed``, from a single aggregation pass."""
    names = list(rules) + ([combined] if combined else [])
    totals = df.agg(*expectation_counts(rules, combined))
    stacked = ", ".join(f"'{n}', `{n}__passed`, `{n}__failed`" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stacked}) as (rule, passed, failed)")


def report_from_observation(metrics: Mapping[str, int], names: list[str]) -> list[tuple[str, int, int]]:
    """Rows ``(rule, passed, failed)`` from metrics observed while writing."""
    return [(n, int(metrics[f"{n}__passed"]), int(metrics[f"{n}__failed"])) for n in names]
