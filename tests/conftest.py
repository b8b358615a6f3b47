"""Shared fixtures: one local Spark session, DuckDB over the same tables, and
a result comparison that tolerates the last digits of floating-point sums."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from timberline.schemas import LANDING_SCHEMAS
from timberline.session import create_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        master="local[*]",
        shuffle_partitions=8,
        app_name="timberline-tests",
        extra_conf={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")},
    )
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in LANDING_SCHEMAS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


_DUCKS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    if root not in _DUCKS:
        _DUCKS[root] = duck_for(root)
    return _DUCKS[root]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_rows_equal(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for x, y in zip(a, e):
        assert _close(x, y, rel), f"{x} != {y}"


def assert_matches_sql(df, sql: str, root: str, rel: float = 1e-9):
    """The Spark result equals the DuckDB result of ``sql`` over ``root``, as a multiset."""
    rel_ = duck(root).sql(sql)
    assert list(df.columns) == list(rel_.columns), f"{df.columns} != {rel_.columns}"
    expected = [tuple(_norm(v) for v in r) for r in rel_.fetchall()]
    assert_rows_equal(rows_of(df), expected, rel)
