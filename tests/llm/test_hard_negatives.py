"""Mined negatives against a plain search over all rows."""

import numpy as np
import pytest

from timberline.llm import hard_negatives as mining
from timberline.llm.hard_negatives import hard_negatives

SCHEMA = "id long, label int, vector array<double>, v string"


def brute(rows, every, positives=5, negatives=3, low=50, high=95):
    found = []
    for i, label, v in rows:
        if i % every:
            continue
        scored = sorted((-int(np.dot(v, w)), j, other) for j, other, w in rows if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:negatives]
            found += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(fits, 1)]
    return sorted(found)


def vectors(n, seed=4):
    """Clusters of unequal lengths, with repeated, zero and opposite vectors."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    values = np.floor(20 * (centres[rng.integers(0, 6, n)] + 0.4 * rng.normal(size=(n, 8))) * rng.lognormal(size=(n, 1)))
    values[::9] = values[3]
    values[5], values[6] = 0, -values[3]
    return [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(values)]


@pytest.mark.parametrize("small", [True, False])
def test_negatives_match_a_search_over_all_rows(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(mining, "BLOCK_BYTES", 8 * 24 * 60)
        monkeypatch.setattr(mining, "RUN_VECTORS", 7)
        monkeypatch.setattr(mining, "ANCHORS", 5)
    rows = vectors(300)
    odd = [(900, None, [1.0]), (910, 1, None), (920, 1, [1.0, None]), (930, 1, [float("nan")]), (None, 1, [1.0]), (940, 2, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    found = hard_negatives(table, 10, scale=1)
    assert sorted(map(tuple, found.collect())) == brute([*rows, (940, 2, [0.0] * 8)], 10)


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, 1, [1.0], ""), (1, 1, [1.0], ""), (2, 2, [0.75], "")], SCHEMA)
    assert [tuple(r) for r in hard_negatives(table, 10).collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert hard_negatives(table.limit(0), 10).count() == 0


def test_large_components_stay_exact():
    a, b = np.array([[2.0**40, 1]]), np.array([[2.0**20, 1]])
    assert mining.products(a, b, 2.0**60)[0, 0] == 2**60 + 1
