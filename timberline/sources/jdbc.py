"""Reading an external relational table in place, in parallel ranges.

Credentials never appear in code or job parameters: a ``CredentialSource``
fetches them at run time (from environment variables a secret manager
injects, or from a mounted secret file). Spark's JDBC source pushes column
pruning and simple filters into the remote query, and splits the read into
``num_partitions`` ranges of a numeric column (or explicit predicates for
tables without one), one connection per task.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CredentialSource = Callable[[], tuple[str, str]]


def credentials_from_env(user_var: str, password_var: str) -> CredentialSource:
    """Read user and password from environment variables at call time."""

    def fetch() -> tuple[str, str]:
        try:
            return os.environ[user_var], os.environ[password_var]
        except KeyError as missing:
            raise RuntimeError(f"secret {missing} is not available to this job") from None

    return fetch


def credentials_from_file(path: str) -> CredentialSource:
    """Read ``user`` and ``password`` lines from a mounted secret file."""

    def fetch() -> tuple[str, str]:
        with open(path, encoding="utf-8") as fh:
            user, password = fh.read().splitlines()[:2]
        return user, password

    return fetch


@dataclass(frozen=True)
class RangeSplit:
    """Split a read into ``num_partitions`` stripes of ``column`` between the bounds.

    The bounds only size the stripes; rows outside them are still read (by
    the first and last stripe), so the result never depends on the split.
    """

    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int


def jdbc_options(
    url: str,
    table: str,
    credentials: CredentialSource,
    *,
    split: RangeSplit | None = None,
    fetch_size: int = 10_000,
    driver: str | None = None,
) -> dict[str, str]:
    """Reader options for one remote table (credentials resolved at call time)."""
    user, password = credentials()
    opts = {
        "url": url,
        "dbtable": table,
        "user": user,
        "password": password,
        "fetchsize": str(fetch_size),
        "pushDownPredicate": "true",
    }
    if driver:
        opts["driver"] = driver
    if split is not None:
        opts.update(
            partitionColumn=split.column,
            lowerBound=str(split.lower_bound),
            upperBound=str(split.upper_bound),
            numPartitions=str(split.num_partitions),
        )
    return opts


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    credentials: CredentialSource,
    *,
    split: RangeSplit | None = None,
    predicates: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
    driver: str | None = None,
) -> DataFrame:
    """The remote table as a DataFrame, read in parallel.

    ``predicates`` (one SQL condition per partition, together covering every
    row exactly once) serve tables keyed by text, such as a price list keyed
    by SKU; otherwise ``split`` stripes a numeric column.
    """
    opts = jdbc_options(url, table, credentials, split=split, driver=driver)
    if predicates:
        props = {k: v for k, v in opts.items() if k not in ("url", "dbtable")}
        df = spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    else:
        df = spark.read.format("jdbc").options(**opts).load()
    return df.select(*columns) if columns else df


def hash_predicates(column: str, parts: int, hash_sql: str = "HASHTEXT({column})") -> list[str]:
    """Partition predicates over a text key by a remote hash expression.

    ``hash_sql`` is the remote database's whole-number hash of ``{column}``;
    the default is PostgreSQL's. Its remainder is moved out of the negative, so
    no hash value is out of range. NULL keys go to the first partition.
    """
    value = hash_sql.format(column=column)
    preds = [f"MOD(MOD({value}, {parts}) + {parts}, {parts}) = {i}" for i in range(parts)]
    preds[0] = f"({preds[0]}) OR {column} IS NULL"
    return preds
