import math
import re
from collections import Counter

from pyspark.sql import functions as F

from timberline.llm import language_model
from timberline.llm.language_model import score_texts

TEXTS = ["the cat sat on the mat", "the cat sat on the hat", "The\tCAT ran", None, "", "é É the", "the cat sat on a log", "xyz"] * 3


def test_baseline_is_exact_and_the_model_learns_pairs(docs):
    held = {6, 7, 12}
    rows = {r.doc_id: r for r in score_texts(docs(TEXTS), F.col("doc_id").isin(held)).collect()}
    lower = str.maketrans({chr(b): chr(b + 32) for b in range(65, 91)})
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for t in TEXTS]
    counts = Counter(w for i, words in enumerate(tokens) if i not in held for w in words)
    total, scale = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, words in enumerate(tokens):
        row = rows[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i in held, len(words), total)
        assert row.n_known == sum(counts[w] > 0 for w in words)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.1) / scale) for w in words), rel_tol=1e-9)
    assert rows[6].score > rows[6].base_score


def test_rare_words_and_pairs_count_in_a_large_corpus(docs, monkeypatch):
    texts = ["a b"] * 40 + ["x y a", "y x y z", "x y", "z a unseen x"]
    monkeypatch.setattr(language_model, "CAPACITY", 10)  # only what is seen 13 times is frequent
    rows = {r.doc_id: r.score for r in score_texts(docs(texts), F.col("doc_id") >= 42).collect()}
    tokens = [[None, *t.split(), None] for t in texts]
    words = Counter(w for text in tokens[:42] for w in text[1:])
    pairs = Counter(p for text in tokens[:42] for p in zip(text, text[1:]))
    scale = sum(words.values()) + 0.1 * (len(words) + 1)
    for i in range(40, 44):
        steps = zip(tokens[i], tokens[i][1:])
        exact = sum(math.log10((pairs[a, b] + 50 * (words[b] + 0.1) / scale) / (words[a] + 50)) for a, b in steps)
        assert math.isclose(rows[i], exact, rel_tol=1e-9)


def test_frequent_pairs_are_scored_from_rounded_counts(docs):
    texts = ["a b"] * 100 + ["a c"] * 100 + ["held q"] * 30
    rows = {r.doc_id: r for r in score_texts(docs(texts), F.col("doc_id") >= 200).collect()}
    exact = math.log10((200 + 50 * 200.1 / 600.4) / 250) + math.log10((100 + 50 * 100.1 / 600.4) / 250)
    exact += math.log10((100 + 50 * 200.1 / 600.4) / 150)
    assert abs(rows[0].score - exact) < 3 * math.log10(2)
    assert {(r.n_known, r.n_tokens) for i, r in rows.items() if i >= 200} == {(1, 3)}


def test_no_texts(docs):
    assert score_texts(docs([]), F.lit(False)).count() == 0


def test_rare_counts_come_back_once_a_token_in_any_number_of_buckets(docs, monkeypatch):
    texts = docs([f"a w{i} b w{i + 1} c w{i + 2}" for i in range(60)]).coalesce(1)
    count, counted, scores = language_model.count_in_buckets, [], []
    monkeypatch.setattr(language_model, "count_in_buckets", lambda sent: counted.append(count(sent)) or counted[-1])
    for size in (1000, 20):
        monkeypatch.setattr(language_model, "BUCKET_TOKENS", size)
        scores.append({r.doc_id: r.score for r in score_texts(texts, F.col("doc_id") >= 50).collect()})
    totals = F.count("*"), F.sum(F.size("steps"))
    few, many = (rows.where("row IS NULL").agg(*totals).first() for rows in counted)
    assert few[0] == 1 and 1 < many[0] <= 22
    assert few[1] == many[1]
    assert all(math.isclose(scores[0][i], scores[1][i], rel_tol=1e-9) for i in range(60))
