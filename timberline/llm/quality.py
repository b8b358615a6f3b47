"""Text quality without hand labels: heuristic votes, a label model, a linear scorer.

Each heuristic measures one thing about a text and votes good, bad or nothing.
Expectation-maximisation over the counts of vote patterns of all texts
estimates how reliable each heuristic is, and from that the probability that a
text is good. These probabilities are the training labels of a logistic scorer
over hashed features, which also judges texts on which the heuristics are
silent or split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.texts import WHITE_SPACE, mix, text_slices, word_hashes

# measure: (good up to, bad from); a vote needs LEAST_WORDS words.
HEURISTICS = {
    "symbols": (0.01, 0.04),  # share of characters that are no letter, digit, space or common punctuation
    "capitals": (0.15, 0.5),  # share of ASCII letters in upper case
    "repeated_words": (0.02, 0.1),  # share of words equal to the word before
    "repeated_phrases": (0.2, 0.5),  # share of word pairs seen earlier in the text
    "bare_symbols": (0.01, 0.1),  # share of words without letter or digit
    "marked_words": (0.01, 0.1),  # share of words that end in a symbol or a double mark
}
LEAST_WORDS = 5
HASHED = 2048
STEPS = 10
SAMPLE_TEXTS = 4_000
LEAST_SCORE = 0.3  # in doubt, a text stays

_CODES = np.arange(256)
_ALNUM = np.array([chr(b).isalnum() if b < 128 else True for b in _CODES])
_SYMBOL = ~_ALNUM & ~np.isin(_CODES, [*b" \t\n\r\x0b\x0c.,;:'\"()?-"])
_UPPER, _LOWER = (_CODES >= 65) & (_CODES <= 90), (_CODES >= 97) & (_CODES <= 122)
# Letters and digits count by kind, so features carry over between languages.
_SHAPE = np.where(_UPPER, 65, np.where(_LOWER | (_CODES > 127), 97, np.where(_ALNUM, 48, _CODES))).astype(np.uint64)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def measures(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row per text with the value of each heuristic, and the texts' word counts."""
    words, at = word_hashes(data, bounds, WHITE_SPACE)
    n_words, text = np.diff(at), np.repeat(np.arange(len(bounds) - 1), np.diff(at))
    inside = np.zeros(len(words), bool)
    inside[1:] = text[1:] == text[:-1]
    before = np.concatenate([words[:1], words[:-1]])
    pair = mix(before * np.uint64(3) + words) ^ mix(text.astype(np.uint64))
    order = np.argsort(pair, kind="stable")
    seen = np.zeros(len(words), bool)
    seen[order[1:]] = pair[order[1:]] == pair[order[:-1]]

    gap = WHITE_SPACE[data]
    ends = ~gap & np.concatenate([gap[1:], [True]]) if len(data) else np.zeros(0, bool)
    symbol = _SYMBOL[data]
    alone = symbol & ends & np.concatenate([[True], gap[:-1]]) if len(data) else ends
    letters = np.maximum(sums((_UPPER | _LOWER)[data], bounds), 1)
    per_word = np.maximum(n_words, 1)
    values = [
        sums(symbol, bounds) / np.maximum(np.diff(bounds), 1),
        sums(_UPPER[data], bounds) / letters,
        sums(inside & (words == before), at) / per_word,
        sums(inside & seen, at) / per_word,
        sums(alone, bounds) / per_word,
        sums(symbol & ends & ~alone, bounds) / per_word,
    ]
    return np.stack(values, axis=1), n_words


def votes(values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """1 good, 0 bad, -1 no vote, for each text and heuristic."""
    good, bad = np.array(list(HEURISTICS.values())).T
    cast = np.where(values <= good, 1, np.where(values >= bad, 0, -1))
    return np.where(n_words[:, None] >= LEAST_WORDS, cast, -1)


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of being good for each vote pattern, by expectation-maximisation.

    Heuristics are taken as independent given the true label. Starts from the
    majority; a pattern without votes gets the share of good texts.
    """
    cast = patterns >= 0
    good = np.where(cast.any(axis=1), (patterns == 1).sum(axis=1) / np.maximum(cast.sum(axis=1), 1), 0.5)
    good = np.clip(np.where(good >= 0.75, 0.95, np.where(good <= 0.5, 0.05, 0.5)), 0.05, 0.95)
    for _ in range(rounds):
        prior = ((good * counts).sum() + 1) / (counts.sum() + 2)
        odds = np.full(len(patterns), np.log(prior / (1 - prior)))
        yes, no = good * counts, (1 - good) * counts
        for i in range(patterns.shape[1]):
            up, down = patterns[:, i] == 1, patterns[:, i] == 0
            if_good = (yes[up].sum() + 1) / (yes[up | down].sum() + 2)
            if_bad = (no[up].sum() + 1) / (no[up | down].sum() + 2)
            odds += np.where(up, np.log(if_good / if_bad), 0) + np.where(down, np.log((1 - if_good) / (1 - if_bad)), 0)
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


def hashed(data: np.ndarray) -> np.ndarray:
    """Feature number of the character shapes around each byte."""
    shape = np.concatenate([_SHAPE[data], np.zeros(2, np.uint64)])
    return (mix(shape[:-2] | shape[1:-1] << np.uint64(8) | shape[2:] << np.uint64(16)) % np.uint64(HASHED)).astype(np.int64)


def steps(values: np.ndarray) -> np.ndarray:
    """Feature numbers of each text's measures, rounded down to one of ``STEPS`` steps."""
    step = np.minimum(np.sqrt(values) * STEPS, STEPS - 1).astype(np.int64)
    return HASHED + np.arange(values.shape[1]) * STEPS + step


@dataclass
class Scorer:
    weights: np.ndarray
    bias: float

    def __call__(self, data: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        shapes = sums(self.weights[hashed(data)], bounds) / np.maximum(np.diff(bounds), 1)
        return 1 / (1 + np.exp(-(self.bias + shapes + self.weights[steps(values)].sum(axis=1))))


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 400, decay: float = 1e-4) -> Scorer:
    """Logistic regression on label probabilities, both classes weighing the same (Adam steps)."""
    weights, bias = np.zeros(features.shape[1]), 0.0
    share = np.clip(labels.mean(), 0.01, 0.99)
    importance = labels * 0.5 / share + (1 - labels) * 0.5 / (1 - share)
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, rounds + 1):
        error = (1 / (1 + np.exp(-(features @ weights + bias))) - labels) * importance / len(labels)
        slope = np.append(error @ features + decay * weights, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Scorer(weights, float(bias))


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Scorer:
    """Label all texts by their votes, and fit the scorer on about ``sample_texts`` of them.

    The sample is chosen by a hash of the text. Copies share a hash, so each
    text is taken once; otherwise one group of copies could fill the driver.
    Without any text, every text scores 0.5.
    """

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in text_slices(batches):
            found, counts = np.unique(votes(*measures(data, bounds)), axis=0, return_counts=True)
            rows = [bytes((row + 1).astype(np.uint8)) for row in found]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(counts)], ["votes", "n"])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in text_slices(batches):
            values, n_words = measures(data, bounds)
            places, at = hashed(data), bounds.tolist()
            shapes = [np.bincount(places[a:b], minlength=HASHED) / max(b - a, 1) for a, b in zip(at, at[1:])]
            rows = [bytes((row + 1).astype(np.uint8)) for row in votes(values, n_words)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows, pa.binary()),
                    pa.array([row.astype(np.float32).tobytes() for row in shapes], pa.binary()),
                    pa.array(steps(values).tolist(), pa.list_(pa.int32())),
                ],
                ["votes", "shapes", "steps"],
            )

    counted = docs.select("text").mapInArrow(cast, "votes binary, n long").groupBy("votes").agg(F.sum("n").alias("n"))
    patterns = counted.collect()
    if not patterns:
        return Scorer(np.zeros(HASHED + len(HEURISTICS) * STEPS), 0.0)
    keys = [bytes(row.votes) for row in patterns]
    cast_votes = np.array([list(key) for key in keys]) - 1
    good = dict(zip(keys, label_model(cast_votes, np.array([row.n for row in patterns], float))))

    step = max(1, sum(row.n for row in patterns) // sample_texts)
    chosen = docs.select("text").where(F.xxhash64("text") % step == 0).distinct()
    rows = chosen.mapInArrow(sample, "votes binary, shapes binary, steps array<int>").collect()
    features = np.zeros((len(rows), HASHED + len(HEURISTICS) * STEPS), np.float32)
    for i, row in enumerate(rows):
        features[i, :HASHED] = np.frombuffer(row.shapes, np.float32)
        features[i, row.steps] = 1
    return fit(features, np.array([good[bytes(row.votes)] for row in rows]))


def score_quality(docs: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Add ``quality``, the probability that the text is good; ``scorer`` is trained on ``docs`` if not given.

    A null text is empty. Nothing speaks against texts without a word, so they
    get 1. A column already named ``quality`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer or train(docs))
    kept = [c for c in docs.columns if c != "quality"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_slices(batches):
            values, n_words = measures(data, bounds)
            scores = np.where(n_words > 0, shared.value(data, bounds, values), 1.0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, "quality"])

    return docs.select(kept).mapInArrow(run, docs.select(kept).schema.add("quality", "double"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return score_quality(docs).select("doc_id", "quality", (F.col("quality") >= LEAST_SCORE).alias("keep"))
