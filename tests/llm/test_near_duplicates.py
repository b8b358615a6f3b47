import random
from itertools import combinations

import numpy as np

from pyspark.sql import functions as F

from timberline.llm.near_duplicates import duplicate_classes, few_differences, sketch, sketches


def test_sketches_estimate_weighted_similarity():
    keys = np.random.default_rng(1).integers(1, 1 << 63, 300).astype(np.uint64)
    held = np.random.default_rng(2).integers(0, 6, (2, 300)).astype(float)
    held[:, :60] *= 10
    text, place = np.nonzero(held)
    both = sketch(text, keys[place], held[text, place], 2, 4000)
    x, y = held
    shared = np.flatnonzero((x > 0) & (y > 0))
    # Probability Jaccard: the chance that the element to arrive first is the same in both texts.
    expected = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in shared)
    assert abs((both[0] == both[1]).mean() - expected) < 0.04
    assert abs(expected - len(shared) / np.count_nonzero(x + y)) > 0.1


def test_classes_match_all_pairs(docs):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "!!!", "one two", "One, two!", "one two three"]
    for _ in range(12):
        base = rng.choices(words, k=120)
        for edits in range(6):
            copy = base.copy()
            for place in rng.sample(range(120), edits):
                copy[place] = "new"
            texts.append(" ".join(copy))
    sets = [s.replace(",", "").replace("!", "").lower().split() if s else [] for s in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in sets]
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    assert dict(map(tuple, duplicate_classes(docs(texts, extra="x")).collect())) == dict(enumerate(label))


def test_a_repeated_passage_does_not_hide_a_link(docs):
    texts = []
    for pair in range(12):
        base = " ".join(f"w{pair}x{i}" for i in range(200))
        passage = " ".join(f"p{pair}x{i}" for i in range(39))
        texts += [base, f"{base} {' '.join([passage] * 30)}"]
    assert dict(map(tuple, duplicate_classes(docs(texts)).collect())) == {i: i - i % 2 for i in range(24)}


def test_parity_bits_keep_every_link(docs):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(1500)]
    texts, sets = [], []
    for edits in range(0, 60, 2):
        words = base.copy()
        for place in rng.sample(range(1500), edits):
            words[place] = f"new{rng.random()}".replace(".", "")
        texts.append(" ".join(words))
        sets.append({tuple(words[i : i + 5]) for i in range(1496)})
    table = sketches(docs(texts).withColumn("text_id", F.col("doc_id")))
    pairs = table.alias("a").join(table.alias("b"), F.col("a.doc_id") < F.col("b.doc_id")).where(few_differences(0.8))
    kept = set(map(tuple, pairs.select("a.doc_id", "b.doc_id").collect()))
    links = {(a, b) for a, b in combinations(range(30), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert links and links <= kept and len(kept) < 30 * 29 // 2


def test_no_texts(docs):
    assert duplicate_classes(docs([])).count() == 0
