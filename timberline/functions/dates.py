"""Date keys and relative date windows.

Facts carry dates as ``yyyyMMdd`` BIGINT keys. Relative windows are always
computed from an explicit ``as_of`` date so that a report over historical
data does not silently depend on the day it runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_key(key: Column | str) -> Column:
    """The DATE a ``yyyyMMdd`` key spells; NULL for NULL or malformed keys."""
    key = F.col(key) if isinstance(key, str) else key
    return F.try_to_date(key.cast("string"), "yyyyMMdd")


def key_from_date(day: dt.date) -> int:
    """The ``yyyyMMdd`` key of a Python date."""
    return day.year * 10000 + day.month * 100 + day.day


def month_start(day: Column | str) -> Column:
    """First day of the month, as a DATE (``date_trunc`` would give a TIMESTAMP)."""
    day = F.col(day) if isinstance(day, str) else day
    return F.trunc(day, "month")


def trailing_window(
    day: Column | str,
    as_of: dt.date,
    *,
    years: int = 0,
    months: int = 0,
    days: int = 0,
    until: dt.date | None = None,
) -> Column:
    """``day >= as_of - period``; open-ended unless ``until`` (inclusive) is given.

    The lower bound is a literal, so the comparison folds to a constant and is
    pushed to the scan when ``day`` is a stored column.
    """
    day = F.col(day) if isinstance(day, str) else day
    start = lower_bound(as_of, years=years, months=months, days=days)
    cond = day >= F.lit(start)
    if until is not None:
        cond = cond & (day <= F.lit(until))
    return cond


def lower_bound(as_of: dt.date, *, years: int = 0, months: int = 0, days: int = 0) -> dt.date:
    """``as_of`` less a calendar period; a month end clamps like ``add_months``."""
    total = as_of.year * 12 + (as_of.month - 1) - (years * 12 + months)
    year, month = divmod(total, 12)
    month += 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(as_of.day, last)) - dt.timedelta(days=days)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic on Python dates (month ends clamp)."""
    return lower_bound(day, months=-months)
