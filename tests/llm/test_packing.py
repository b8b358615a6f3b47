"""Packed sequences: nothing lost, full windows, and neighbours as a plain BM25 ranks them."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from timberline.llm import packing
from timberline.llm.bpe import tokenizer_file
from timberline.llm.packing import LENGTH_WEIGHT, SATURATION, Index, pack, pack_texts


@pytest.fixture(scope="module")
def byte_file():
    return tokenizer_file("byte_bpe_50k.json")


def bm25(texts, query):
    mean = sum(map(len, texts)) / len(texts)
    within = Counter(t for text in texts for t in set(text))
    scores = []
    for text in texts:
        score = 0
        for t in set(query):
            rarity = max(math.log((len(texts) - within[t] + 0.5) / (within[t] + 0.5)), 0)
            damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * len(text) / mean)
            score += rarity * text.count(t) * (SATURATION + 1) / (text.count(t) + damping)
        scores.append(score)
    return scores


def test_scores_are_those_of_bm25():
    rng = np.random.default_rng(2)
    texts = [rng.zipf(1.5, n).clip(0, 60).tolist() for n in rng.integers(1, 40, 50)]
    index = Index(np.concatenate(texts), np.concatenate([[0], np.cumsum(list(map(len, texts)))]))
    for query in texts[:10]:
        assert np.allclose(index.scores(np.array(query)), bm25(texts, query))


def test_unused_neighbours_follow_the_seed():
    topics = [[1, 1, 9], [2, 2, 9], [3, 3, 9], [2, 4, 9], [1, 5, 9], [3, 6, 9], [7, 7, 9], [8, 8, 9]]
    rows = pack(np.concatenate(topics), np.arange(9) * 3, 6)
    windows = defaultdict(list)
    for text, _, _, sequence, _ in rows.tolist():
        windows[sequence].append(text)
    assert list(windows.values()) == [[0, 4], [1, 3], [2, 5], [6, 7]]


@pytest.mark.parametrize("shard", [3, 2048])
def test_every_id_is_packed_once(spark, docs, byte_file, monkeypatch, shard):
    monkeypatch.setattr(packing, "SHARD_TEXTS", shard)
    texts = [None, "", "same text here", "same text here", "x<|endoftext|>y", "word " * 900, "日本語", *("a b c " * n for n in range(60))]
    table = docs(texts, extra="kept").withColumnRenamed("extra", "offset")
    rows = pack_texts(table.union(table), byte_file, 0, length=64).orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_str(byte_file)
    whole, at, used = defaultdict(Counter), defaultdict(int), Counter()
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert r.offset == at[r.sequence_id] and len(ids)
        at[r.sequence_id] += len(ids)
        whole[r.doc_id].update((r.start + i, int(x)) for i, x in enumerate(ids))
        used[r.doc_id] += len(ids)
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert whole[i] == Counter({(n, x): 2 for n, x in enumerate(expected)})
        assert {r.doc_tokens for r in rows if r.doc_id == i} == {len(expected)}
    assert max(at.values()) == 64
    if shard > len(texts):
        assert sum(n < 64 for n in at.values()) <= table.union(table).rdd.getNumPartitions()


def test_no_texts_give_no_sequences(docs, byte_file):
    assert pack_texts(docs([]), byte_file, 0).count() == 0
