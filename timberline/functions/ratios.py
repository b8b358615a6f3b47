"""Guarded divisions.

Three different zero rules exist and must not be merged:

* measure ratios of the metric layer are 0 when the denominator is 0;
* the line margin is NULL unless line revenue is positive;
* general ratios (yield, turns, ...) are NULL when the denominator is 0.

NULL operands always give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """``num / den``, 0 when ``den`` is 0 (the metric-layer rule)."""
    num, den = _col(num), _col(den)
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def ratio_or_null(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL when ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def null_unless_positive(num: Column | str, den: Column | str) -> Column:
    """``num / den`` only where ``den > 0``; otherwise NULL (the line-margin rule)."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, num.cast("double") / den.cast("double"))
