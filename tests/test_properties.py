"""Version pick and merges against a brute-force reference on random small tables."""

import datetime as dt
import random

import pytest

from tests.conftest import rows_of
from timberline.operators.changes import apply_changes, merge_into_table
from timberline.operators.dedupe import latest_per_key

SCHEMA = "k bigint, seq bigint, a bigint, b double, s string"


def _random_rows(rng: random.Random, n: int) -> list[tuple]:
    rows = []
    for _ in range(n):
        k = rng.choice([1, 2, 3, 4, None])
        seq = rng.randint(0, 6)
        # Rows tied on (k, seq) are copies, as landed data promises.
        a = None if (k or 0) * 7 + seq == 9 else (k or 0) * 100 + seq
        b = None if seq == 3 else float(seq) / 4
        s = None if seq == 5 else f"v{k}-{seq}"
        rows.append((k, seq, a, b, s))
    return rows


def _brute_latest(rows: list[tuple]) -> list[tuple]:
    best: dict = {}
    for r in rows:
        if r[0] not in best or r[1] > best[r[0]][1]:
            best[r[0]] = r
    return sorted(best.values(), key=str)


@pytest.mark.parametrize("seed", range(6))
def test_latest_per_key_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = _random_rows(rng, rng.randint(1, 40))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(rng.randint(1, 5))
    assert sorted(rows_of(latest_per_key(df, ["k"], "seq")), key=str) == _brute_latest(rows)


@pytest.mark.parametrize("seed", range(4))
def test_merge_is_order_free_and_idempotent(spark, tmp_path, seed):
    rng = random.Random(100 + seed)
    rows = [r for r in _random_rows(rng, 40) if r[0] is not None]
    expected = _brute_latest(rows)
    cut = rng.randint(0, len(rows))
    batches = [rows[:cut], rows[cut:], rows[: cut // 2]]  # the last batch replays older rows
    table = str(tmp_path / "t")
    for i, batch in enumerate(batches):
        if not batch:
            continue
        changes = spark.createDataFrame(batch, SCHEMA)
        exists = (tmp_path / "t").exists()
        merge_into_table(spark, table, changes, ["k"], "seq", str(tmp_path / f"stage{i}"),
                         buckets=3, exists=exists)
    merged = spark.read.parquet(table).drop("bucket").select("k", "seq", "a", "b", "s")
    assert sorted(rows_of(merged), key=str) == expected
    once = apply_changes(None, spark.createDataFrame(rows, SCHEMA), ["k"], "seq")
    assert sorted(rows_of(once), key=str) == expected


def test_merge_rewrites_only_touched_partitions(spark, tmp_path):
    import os

    from pyspark.sql import functions as F

    schema = "k bigint, month bigint, seq bigint, v string"
    first = spark.createDataFrame([(1, 202401, 1, "a"), (2, 202402, 1, "b"), (3, 202403, 1, "c")], schema)
    table = str(tmp_path / "t")
    month = F.col("month")
    merge_into_table(spark, table, first, ["k"], "seq", str(tmp_path / "s0"), exists=False, partition_value=month)
    untouched = sorted(os.listdir(f"{table}/bucket=202401"))
    change = spark.createDataFrame([(2, 202402, 2, "b2")], schema)
    merge_into_table(spark, table, change, ["k"], "seq", str(tmp_path / "s1"), partition_value=month)
    assert sorted(os.listdir(f"{table}/bucket=202401")) == untouched
    out = sorted(rows_of(spark.read.parquet(table).select("k", "v")))
    assert out == [(1, "a"), (2, "b2"), (3, "c")]

