"""Latest version per key: the type-1 rule used for every landed entity.

Landing sets only append, so an entity can arrive several times: exact
re-deliveries and corrections with a later landing time. The current version
of a key is its row with the greatest sequence value. Rows tied on the key
and sequence must be identical (the landed data promises this), because each
column is taken from a row with the greatest sequence.

The pick is an aggregation, not a window: ``max_by(column, sequence)`` per
column, grouped by the key. Map-side partial aggregation collapses all rows
of a key inside each task before the shuffle, so a key (or a group of exact
copies) holding a large share of all rows never lands in one task; and with
fixed-width columns the whole pick runs as a hash aggregation without a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ordering(sequence_by: str, tie_breakers: Sequence[str]) -> Column:
    if not tie_breakers:
        return F.col(sequence_by)
    return F.struct(F.col(sequence_by), *[F.col(c) for c in tie_breakers])


def latest_values(
    columns: Sequence[str], ordering: Column, *, prefix: str = ""
) -> list[Column]:
    """Aggregates giving each column's value on the row with the greatest ``ordering``.

    Rows whose ordering is NULL are ignored, so ``F.when(cond, seq)`` as the
    ordering picks the latest row among those meeting ``cond``.
    """
    return [F.max_by(F.col(c), ordering).alias(prefix + c) for c in columns]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the row with the greatest ``sequence_by`` (then ``tie_breakers``).

    Rows with a NULL sequence never win; a key whose rows all lack one keeps
    its key with NULL values.
    """
    ordering = _ordering(sequence_by, tie_breakers)
    others = [c for c in df.columns if c not in keys and c != sequence_by]
    picked = df.groupBy(*keys).agg(
        *latest_values(others, ordering), F.max(F.col(sequence_by)).alias(sequence_by)
    )
    return picked.select(*df.columns)


def as_landed_before(df: DataFrame, cutoff, landed_col: str = "landed_at") -> DataFrame:
    """The deliveries visible at ``cutoff``: rows landed strictly before it."""
    return df.where(F.col(landed_col) < F.lit(cutoff))
