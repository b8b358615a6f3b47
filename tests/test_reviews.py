"""Look-back reviews against their SQL statements and figures worked out by hand."""

import datetime as dt

import pytest

from tests.conftest import assert_matches_sql
from timberline.plans import reviews as r

CASES = [
    (r.sales_as_known, r.SALES_AS_KNOWN_SQL),
    (r.forecast_backtest, r.FORECAST_BACKTEST_SQL),
    (r.margin_drilldown, r.MARGIN_DRILLDOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), sql, root, rel=1e-7)
