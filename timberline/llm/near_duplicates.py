"""Groups of near-duplicate texts by ProbMinHash sketches, banding and exact checks.

1. Texts with the same words in the same order are copies; one of them goes on.
2. Each text gets a ProbMinHash sketch. Every distinct five-word shingle sends
   out a Poisson process whose rate is its weight; each arrival falls on a
   random register, and a register keeps its earliest shingle. A text is done
   as soon as no later arrival can change a register. Two sketches agree in a
   register with the probability Jaccard similarity of the weighted shingles.
   All weights are 1, as links rest on the sets: a passage that one text repeats
   must not keep it from meeting the other.
3. Texts that agree in all registers of a band share a bucket.
4. Within a bucket, texts are first compared with one pivot, then with the text
   closest to it. Linked texts form components, and only texts of different
   components that share a bucket are still compared with each other, so large
   groups of copies cost one or two comparisons a text. Distances obey the
   triangle inequality: pairs whose similarities to the pivot differ by more
   than a link allows need no check, nor do pairs whose sketches disagree in far
   more registers than those of a link would. Parity bits of the shingle hashes
   settle most of the others: they differ in at most as many places as the sets
   do, so too many differing bits prove that a pair is no link.

A link always rests on the exact Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.components import connected_components
from timberline.llm.texts import PUNCTUATION, mix, text_slices, word_hashes
from timberline.session import run_dir

SHINGLE_WORDS = 5
BANDS = 48
BAND_REGISTERS = 8
SIMILARITY = 0.8
PARITY_BITS = 1024
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, ...]:
    """Distinct shingles of all texts: text number, hash, count in the text; then the words.

    Words ignore case and punctuation. A text shorter than a shingle is one shingle.
    """
    words, at = word_hashes(data, bounds, PUNCTUATION)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(at))
    place = np.arange(len(words))
    joined = np.zeros(len(words), np.uint64)
    for step in range(size):
        inside = place + step < at[1:][text]
        joined = joined * np.uint64(3) + np.where(inside, words[np.minimum(place + step, len(words) - 1)], 0).astype(np.uint64)
    whole = (place + size <= at[1:][text]) | (place == at[:-1][text])
    text_of, joined = text[whole], mix(joined[whole])
    order = np.lexsort((joined, text_of))
    text_of, joined = text_of[order], joined[order]
    new = np.ones(len(joined), bool)
    new[1:] = (joined[1:] != joined[:-1]) | (text_of[1:] != text_of[:-1])
    first = np.flatnonzero(new)
    return text_of[first], joined[first], np.diff(np.append(first, len(joined))), words, at


def sketch(text: np.ndarray, keys: np.ndarray, weights: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """ProbMinHash sketches (texts x registers) of weighted elements; texts without elements stay 0."""
    earliest = np.full(n_texts * registers, np.inf)
    winner = np.zeros(n_texts * registers, np.uint64)
    time, state = np.zeros(len(keys)), keys.copy()
    while len(keys):
        state = mix(state + GOLDEN)
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weights
        register = text * registers + (mix(state ^ GOLDEN) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        winner[register[won]] = keys[won]
        live = time < earliest.reshape(n_texts, registers).max(axis=1)[text]
        text, keys, weights, time, state = text[live], keys[live], weights[live], time[live], state[live]
    return winner.reshape(n_texts, registers)


def sketches(docs: DataFrame, bands: int = BANDS, rows: int = BAND_REGISTERS) -> DataFrame:
    """``copy_of`` (hash of the word sequence) and ``buckets`` (one key a band) of every text.

    ``low`` and ``high`` hold the two lowest bits of all registers, ``parity``
    whether an odd number of shingles fell on each of ``PARITY_BITS`` places,
    and ``n_shingles`` their number. The first two columns are null for texts
    without a word.
    """

    def register_bits(winners: np.ndarray, place: int) -> pa.Array:
        return packed_bits(winners.reshape(len(winners), -1) >> np.uint64(place) & np.uint64(1))

    def packed_bits(plane: np.ndarray) -> pa.Array:
        plane = plane.astype(np.uint8)
        packed = np.packbits(np.pad(plane, ((0, 0), (0, -plane.shape[1] % 64))), axis=1).view(np.int64)
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(packed) + 1) * packed.shape[1], pa.int32()), pa.array(packed.reshape(-1))
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_slices(batches):
            text, keys, _, words, at = shingles(data, bounds)
            n, filled = len(bounds) - 1, np.diff(at) > 0
            winners = sketch(text, keys, np.ones(len(keys)), n, bands * rows).reshape(n, bands, rows)
            buckets = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands))
            for row in range(rows):
                buckets = mix(buckets * np.uint64(3) + winners[:, :, row])
            place = (np.arange(len(words)) - np.repeat(at[:-1], np.diff(at))).astype(np.uint64)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + mix(place + GOLDEN)), dtype=np.uint64)])
            order = mix(sums[at[1:]] - sums[at[:-1]])
            places = text * PARITY_BITS + (keys % np.uint64(PARITY_BITS)).astype(np.int64)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1) * bands, pa.int32()), pa.array(buckets.reshape(-1).view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_id"),
                    pa.array(order.view(np.int64), mask=~filled),
                    pc.if_else(pa.array(filled), lists, None),
                    register_bits(winners, 0),
                    register_bits(winners, 1),
                    packed_bits(np.bincount(places, minlength=n * PARITY_BITS).reshape(n, PARITY_BITS) & 1),
                    pa.array(np.bincount(text, minlength=n)),
                ],
                ["doc_id", "text_id", "copy_of", "buckets", "low", "high", "parity", "n_shingles"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        run,
        f"doc_id {kind}, text_id long, copy_of long, buckets array<long>, low array<long>, high array<long>, "
        "parity array<long>, n_shingles long",
    )


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``text_id`` and the 32-bit hashes of its distinct shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_slices(batches):
            text, keys, *_ = shingles(data, bounds)
            at = np.searchsorted(text, np.arange(len(bounds)))
            sets = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(keys.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("text_id"), sets], ["text_id", "shingles"])

    return docs.select("text_id", "text").mapInArrow(run, "text_id long, shingles array<int>")


def may_link(threshold: float, registers: int = BANDS * BAND_REGISTERS) -> Column:
    """Whether the sketches of ``a`` and ``b`` agree about as often as a link's would.

    Two bits of different registers still agree once in four times. Five
    standard deviations are allowed for, so a link fails once in some million.
    """
    share = 0.75 * (1 - threshold)
    most = registers * share + 5 * math.sqrt(registers * share * (1 - share))
    words = -(-registers // 64)
    differing = [
        F.bit_count(
            F.col("a.low")[i].bitwiseXOR(F.col("b.low")[i]).bitwiseOR(F.col("a.high")[i].bitwiseXOR(F.col("b.high")[i]))
        )
        for i in range(words)
    ]
    return sum(differing[1:], differing[0]) <= most


def few_differences(threshold: float) -> Column:
    """Whether the parity bits of ``a`` and ``b`` leave room for a link; true for every link.

    Shingles that both texts have cancel out, so each differing bit stands for
    at least one shingle that only one of them has.
    """
    differing = [F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_BITS // 64)]
    most = (F.col("a.n_shingles") + F.col("b.n_shingles")) * ((1 - threshold) / (1 + threshold))
    return sum(differing[1:], differing[0]) <= most + 1e-6


def similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact Jaccard similarity of each pair (``a``, ``b``)."""
    left = sets.select(F.col("text_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("text_id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    joined = pairs.join(left, "a").join(right, "b")
    return joined.select("a", "b", (both / (F.size("left") + F.size("right") - both)).alias("similarity"))


def duplicate_classes(docs: DataFrame, folder: str | None = None, threshold: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the texts it is linked to.

    Texts are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``threshold``, and classes are the connected
    components. Null, empty and wordless texts stay alone. Rows that repeat a
    ``doc_id`` get a row each. ``folder`` must be new and reachable from every
    executor; steps are written there.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "near-duplicates")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_id"))
    sketched = stored("sketches", sketches(texts))
    firsts = stored(
        "firsts",
        sketched.where("copy_of is not null").groupBy("copy_of").agg(F.min("text_id").alias("text_id")),
    )
    keyed = sketched.join(firsts, ["copy_of", "text_id"], "left_semi").select(
        "text_id", F.explode("buckets").alias("bucket")
    )
    pivots = keyed.groupBy("bucket").agg(F.min("text_id").alias("pivot"), F.max("text_id").alias("last"))
    members = stored("members", keyed.join(pivots.where("pivot <> last").drop("last"), "bucket").distinct())
    shared = members.select("text_id").distinct()
    sets = stored("sets", shingle_sets(texts.dropDuplicates(["text_id"]).join(shared, "text_id", "left_semi")))

    to_pivot = stored(
        "to-pivot",
        similarities(members.where("text_id <> pivot").select(F.col("text_id").alias("a"), F.col("pivot").alias("b")).distinct(), sets),
    )
    near = to_pivot.select(F.col("a").alias("text_id"), F.col("b").alias("pivot"), "similarity")
    placed = members.join(near, ["text_id", "pivot"], "left").fillna(1.0, "similarity")
    closest = placed.where("text_id <> pivot").groupBy("bucket").agg(
        F.max_by("text_id", F.struct("similarity", "text_id")).alias("second")
    )
    seconds = members.join(closest, "bucket").where("text_id not in (pivot, second)")
    to_second = stored(
        "to-second",
        similarities(seconds.select(F.col("text_id").alias("a"), F.col("second").alias("b")).distinct(), sets),
    )
    links = to_pivot.union(to_second).where(F.col("similarity") >= threshold).select("a", "b")
    parts = stored("parts", connected_components(links, f"{folder}/first"))

    # What is left: texts of different components that share a bucket.
    part = F.coalesce("component", "text_id").alias("part")
    parted = placed.join(parts.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "bucket", "text_id", "similarity", part
    )
    mixed = parted.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
    details = sketched.select("text_id", "buckets", "low", "high", "parity", "n_shingles").dropDuplicates(["text_id"])
    open_texts = stored(
        "open", parted.join(mixed.select("bucket"), "bucket", "left_semi").join(details, "text_id")
    )
    a, b = open_texts.alias("a"), open_texts.alias("b")
    first_met = F.array_min(F.array_intersect("a.buckets", "b.buckets")) == F.col("a.bucket")
    reachable = F.abs(F.col("a.similarity") - F.col("b.similarity")) <= 1 - threshold + 1e-9
    unlinked = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.part") < F.col("b.part"))
    rest = a.join(b, unlinked & reachable & few_differences(threshold) & may_link(threshold) & first_met)
    checked = similarities(rest.select(F.col("a.text_id").alias("a"), F.col("b.text_id").alias("b")), sets)
    more = stored("more", checked.where(F.col("similarity") >= threshold).select("a", "b"))
    classes = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more), f"{folder}/second")

    grouped = firsts.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "copy_of", F.coalesce("component", "text_id").alias("component")
    )
    labelled = sketched.select("doc_id", "copy_of").join(grouped, "copy_of", "left")
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return labelled.join(smallest, "component", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))
