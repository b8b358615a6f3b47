import numpy as np
import pytest

from timberline.llm import top_products as module
from timberline.llm.top_products import search, top_products, usable


def brute(queries, vectors, k):
    best = set()
    for q, x in queries.items():
        scores = sorted((-int(np.dot(x, y)), i) for i, y in vectors.items() if i != q)[:k]
        best |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return best


def test_ties_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-3, 4, 6).tolist() for i in range(90)} | {90 + i: [1, 1, 0, 0, 2, 2] for i in range(30)}
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")]), (503, [float("inf")]), (None, [1.0])]
    table = usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    found = top_products(table.where("id % 7 = 0"), table, 5).collect()
    assert {(r.query_id, r.rank, r.id, int(r.score)) for r in found} == brute({i: v for i, v in vectors.items() if i % 7 == 0}, vectors, 5)
    assert top_products(table.limit(0), table, 5).count() == 0
    assert top_products(table.where("id = 1"), table.where("id < 3"), 5).count() == 2


def test_pruning_loses_nothing():
    rng = np.random.default_rng(5)
    centre = rng.normal(size=8)
    vectors = np.floor(20 * (centre + 0.3 * rng.normal(size=(5000, 8))) * rng.lognormal(size=(5000, 1)))
    ids = np.arange(5000)
    rows, found, products = search(ids[:40], vectors[:40], np.full(40, -np.inf), ids, vectors, 5)
    for q in range(40):
        scores = np.delete(vectors @ vectors[q], q)
        assert sorted(products[rows == q]) == sorted(scores)[-5:]
    assert all(vectors[i] @ vectors[q] == p for q, i, p in zip(rows, found, products))


@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_blocks_by_length_lose_nothing(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "BLOCK_VALUES", 500)
    monkeypatch.setattr(module, "QUERY_VALUES", 100)
    rng = np.random.default_rng(6)
    sizes = rng.lognormal(sigma=spread, size=(600, 1)) if spread else 1
    vectors = dict(enumerate(np.floor(9 * rng.normal(size=(600, 6)) * sizes).tolist()))
    vectors[14] = [0.0] * 6  # every product of this query is a tie
    table = spark.createDataFrame([(i, v) for i, v in vectors.items()], "id long, v array<double>")
    found = top_products(table.where("id % 7 = 0"), table, 5).collect()
    assert {(r.query_id, r.rank, r.id, int(r.score)) for r in found} == brute({i: v for i, v in vectors.items() if i % 7 == 0}, vectors, 5)


def test_short_vectors_are_not_sent(spark):
    length, floor = module.F.lit(2.0), module.F.lit(9.0)
    need = module.needed_blocks({0: 8.0, 1: 5.0, 2: 4.0, 3: 1.0}, length, floor)
    assert spark.range(1).select(need).first()[0] == 2


def test_repeated_blocks_are_not_broadcast(spark):
    """Their files look small, but each block is sent once for every block it meets."""
    queries = spark.createDataFrame([], "block int, rows array<long>, most int")
    candidates = spark.createDataFrame([], "block int, rows array<long>")
    pairs = module.block_pairs(queries, {0: 2}, candidates, [0, 1])
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
