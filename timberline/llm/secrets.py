"""Secrets in texts: fixed patterns, and random-looking strings by their character pairs.

Patterns find assignments (``password=...``), access keys and long hex strings.
The strings they catch are labelled samples of secrets; words of ordinary texts
are samples of identifiers. One character Markov model is trained on either
set, and any other long string whose log-likelihood ratio favours the model of
random strings is reported too.

Everything runs as column expressions: no text leaves the JVM or its row.
"""

from __future__ import annotations

import math
import string
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# kind: (pattern, group that holds the secret, its least length), in output order.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
# Texts without a match of these cheaper patterns hold no secret of the kind.
HINTS = {"assign": r"(?i)(?:passw|secret|token|api_?key)", "access": "AKIA", "hex": "[0-9a-f]{24}"}
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,19}(?![A-Za-z0-9+/_=-])"  # too short to be a candidate
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
SAMPLE_TEXTS = 2_000
RUN_MATCHES = 64
LEAST_RATIO = 0.5  # mean log-likelihood ratio of a character pair, in nats
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def matches(text: Column, kind: str, pattern: str, hint: str, group: int, least: int, rank: int) -> Column:
    """Leftmost matches of ``pattern`` as spans in code points; short secrets are dropped afterwards.

    The lengths of what lies between the matches give their positions. They are
    added up in runs, so that no array grows with the number of matches in a text.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.slice(F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), secret.alias("secret")), 1, F.size(whole))
    none = F.array().cast(f"array<{SPAN}>")

    def add(done: Column, part: Column) -> Column:
        start = done["end"] + part["gap"]
        end = start + F.length(part["whole"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["secret"].alias("value")
        )
        kept = F.when(F.length(part["secret"]) >= least, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("end"), kept.alias("spans"))

    def run_of(all_parts: Column, first: Column) -> Column:
        before = F.slice(all_parts, 1, first)
        at = F.aggregate(before, F.lit(0), lambda sum_, part: sum_ + part["gap"] + F.length(part["whole"]))
        held = F.slice(all_parts, first + 1, RUN_MATCHES)
        return F.aggregate(held, F.struct(at.alias("end"), none.alias("spans")), add, lambda done: done["spans"])

    def spans(all_parts: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.size(all_parts), F.lit(RUN_MATCHES))
        return F.flatten(F.transform(firsts, lambda first: run_of(all_parts, first)))

    # As the member of an array, the list of parts is computed once for all runs.
    found = F.transform(F.array(parts), spans)[0]
    return F.when(text.rlike(hint), found).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """Spans of all fixed patterns, by start and kind."""
    found = [
        matches(text, kind, pattern, HINTS[kind], group, least, rank)
        for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
    ]
    return F.array_sort(F.concat(*found))


def pair_counts(strings: DataFrame) -> Counter[str]:
    """How often each pair of neighbouring characters occurs in column ``value``."""
    place = F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("place")
    pairs = strings.where(F.length("value") > 1).select("value", place)
    counted = pairs.groupBy(F.expr("substring(value, place, 2)").alias("pair")).count()
    letters = f"^[{ALPHABET[:-1]}-]{{2}}$"
    return Counter({row.pair: row["count"] for row in counted.where(F.col("pair").rlike(letters)).collect()})


def log_ratios(secrets: Counter[str], ordinary: Counter[str]) -> list[float]:
    """log P(next | character) in secrets less the same in identifiers, for all pairs of the alphabet."""

    def model(pairs: Counter[str]) -> dict[str, float]:
        starts = Counter()
        for pair, n in pairs.items():
            starts[pair[0]] += n
        size = len(ALPHABET)
        return {a + b: math.log((pairs[a + b] + 1) / (starts[a] + size)) for a in ALPHABET for b in ALPHABET}

    left, right = model(secrets), model(ordinary)
    return [left[pair] - right[pair] for pair in left]


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> list[float]:
    """Log-likelihood ratios of character pairs.

    Secrets come from all texts, each distinct string once. Identifiers come
    from about ``sample_texts`` texts, chosen by a hash of the text. Where no text
    holds a known secret, all characters are equally likely in a secret.
    """
    known = docs.select(F.explode(pattern_spans(F.coalesce("text", F.lit("")))).alias("span")).select("span.value")
    secrets = pair_counts(known.distinct())
    step = max(1, docs.count() // sample_texts)
    sample = docs.where(F.xxhash64("text") % step == 0)
    words = sample.select(F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0))).alias("value"))
    return log_ratios(secrets, pair_counts(words.distinct().join(known.distinct(), "value", "left_anti")))


def random_spans(text: Column, known: Column, ratios: list[float]) -> Column:
    """Long strings outside the ``known`` spans that look more random than ordinary."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def place(value: Column, at: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(value, at, F.lit(1)))

    def ratio(value: Column) -> Column:
        pairs = F.sequence(F.lit(1), F.length(value) - 1)
        total = F.aggregate(
            pairs,
            F.lit(0.0),
            lambda sum_, at: sum_
            + F.element_at(table, (place(value, at) - 1) * len(ALPHABET) + place(value, at + 1)),
        )
        return total / F.size(pairs)

    found = matches(text, RANDOM, CANDIDATE, CANDIDATE, 0, 1, len(PATTERNS))
    free = F.filter(found, lambda x: ~F.exists(known, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])))
    return F.filter(free, lambda x: ratio(x["value"]) >= LEAST_RATIO)


def find_secrets(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """Add ``known`` (pattern spans) and ``spans`` (these and random strings), both by start.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and
    ``value``. A null text holds none. ``ratios`` is trained on ``docs`` if not
    given. Columns named ``known`` or ``spans`` are replaced.
    """
    ratios = ratios or train(docs)
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("known", pattern_spans(text))
    return found.withColumn("spans", F.array_sort(F.concat("known", random_spans(text, F.col("known"), ratios))))


def redact(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """Replace every secret in ``text`` by its kind in angle brackets; null texts stay null.

    ``ratios`` is trained on ``docs`` if not given.
    """

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        text = F.concat(done["text"], gap, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], text).otherwise(done["text"]).alias("text"),
        )

    def after(at: Column) -> Column:
        return F.substring(F.col("text"), at + 1, F.length("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = F.aggregate("spans", start, cut, lambda x: F.concat(x["text"], after(x["at"])))
    clean = F.when(F.size("spans") > 0, rest).otherwise(F.col("text"))
    packed = docs.select("text", F.struct(docs.columns).alias("row"))
    columns = [clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return find_secrets(packed, ratios).select(columns)


def listing(spans: str) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def number_of(kind: str) -> Column:
    return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return find_secrets(docs).select(
        "doc_id", *(number_of(kind) for kind in PATTERNS), F.sha2(listing("known"), 256).alias("base_sha256"), listing("spans").alias("spans")
    )
