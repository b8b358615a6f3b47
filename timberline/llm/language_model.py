"""Log-probabilities of whole texts under a model learned from the training part.

Every word and word pair of the training texts counts, however rare it is and
however large the corpus. Frequent ones are broadcast in tables of fixed size:
words with their exact counts, pairs in a log-frequency Bloom filter. A pair is
stored as one entry a level, and the number of levels found by probing upwards
gives its count back to within a factor of two.

The log-probability of a token is a sum of one term for its word, one for the
word before and one for the pair. Terms that need a rare count are left open, and
their tokens are sent to a bucket, once each: by their word if that is rare,
otherwise by their pair. A bucket thus holds every occurrence of what it counts.
No bucket can be hot, as all its keys are rare. The counts go back to the run of
texts that the tokens came from, once a token, and are added up there: what moves
is in proportion to the tokens, however many buckets there are.

Beside the model score there is a unigram baseline with exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timberline.llm.texts import WHITE_SPACE, mix, text_slices, word_hashes
from timberline.session import run_dir

CAPACITY = 2_000_000  # a word is frequent if it makes up more than 1 / CAPACITY of all tokens
PAIR_CAPACITY = 200_000
LEAST_PAIRS = 16  # rarer pairs are counted exactly, also in a small corpus
SEGMENTS = 64
SEGMENT_BITS = 21
PROBES = 4
LEVEL_MEAN = 1.4  # typical count in a level, relative to the level's least
CONTEXT_WEIGHT = 50.0  # tokens of context at which pair and word estimates weigh the same
BUCKET_TOKENS = 2_000_000
SEND_TOKENS = 1_000_000  # open tokens in a run of texts
SEND_TEXTS = 100_000
END = np.uint64(0x51ED270B7F2C9A4D)
FLUSH_KEYS = 3_000_000


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with one end token after each text, and the offsets between texts."""
    words, at = word_hashes(data, bounds, WHITE_SPACE)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def pairs(hashes: np.ndarray) -> np.ndarray:
    """Hash of every token with the one before it; texts begin after an end token."""
    before = np.concatenate([[END], hashes[:-1]]).astype(np.uint64)
    return mix(before * np.uint64(3) + hashes)


def positions(keys: np.ndarray, level: int, probe: int) -> np.ndarray:
    """Bit position within the key's segment for one probe of one level."""
    salt = np.uint64((level * PROBES + probe) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    return mix(keys ^ salt) & np.uint64((1 << SEGMENT_BITS) - 1)


def levels_found(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many levels of each key the filter holds, 0 for unknown keys."""
    found, live, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
    segment = (keys >> np.uint64(58)) << np.uint64(SEGMENT_BITS)
    while len(live):
        for probe in range(PROBES):
            at = segment[live] | positions(keys[live], level, probe)
            live = live[(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        found[live] = level
        level += 1
    return found


def count_hashes(docs: DataFrame, pick, share: float = 0.0) -> DataFrame:
    """``key``, ``n`` (in training texts) and ``seen`` (in all texts) of 64-bit keys.

    ``pick`` turns the hashes of all tokens into the keys and the tokens that they
    belong to. Tasks add up their own counts first. With a ``share``, they only
    hand out keys that repeat and make up at least that share of what they read;
    keys with twice the share in all texts then reach at least half their count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merge(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
            keys, n, seen = map(np.concatenate, zip(*parts))
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            return keys[first], np.add.reduceat(n[order], first), np.add.reduceat(seen[order], first)

        def rows(keys: np.ndarray, n: np.ndarray, seen: np.ndarray) -> Iterator[pa.RecordBatch]:
            if share:
                chosen = seen >= max(2, share * seen.sum())
                keys, n, seen = keys[chosen], n[chosen], seen[chosen]
            for a in range(0, len(keys), 1 << 18):
                part = slice(a, a + (1 << 18))
                columns = [pa.array(keys[part].view(np.int64)), pa.array(n[part]), pa.array(seen[part])]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n", "seen"])

        for batch, data, bounds in text_slices(batches):
            hashes, at = tokens(data, bounds)
            keys, places = pick(hashes)
            if not len(keys):
                continue
            training = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(at))
            held.append(merge([(keys, training[places].astype(np.int64), np.ones(len(keys), np.int64))]))
            if sum(len(part[0]) for part in held) > FLUSH_KEYS:
                held[:] = [merge(held)]
                if len(held[0][0]) > FLUSH_KEYS // 2:
                    yield from rows(*held.pop())
        if held:
            yield from rows(*merge(held))

    counted = docs.select("text", "held_out").mapInArrow(run, "key long, n long, seen long")
    return counted.groupBy("key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


@dataclass
class Model:
    """Everything a worker needs; its size has a fixed bound."""

    bits: np.ndarray
    frequent: np.ndarray  # sorted hashes
    counts: np.ndarray  # their exact counts in the training texts
    total: int  # training tokens
    distinct: int
    all_tokens: int  # also of texts held out

    @property
    def scale(self) -> float:
        return self.total + 0.1 * (self.distinct + 1)

    def exact(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of frequent words, -1 for all others."""
        return lookup(self.frequent, self.counts, hashes)

    def log10(self, hashes: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of every token after the one before it, and which pairs are not frequent.

        ``exact`` holds the counts of the words; what is not frequent counts as unseen.
        """
        seen = np.maximum(exact, 0)
        before = np.concatenate([np.maximum(self.exact(np.array([END], np.uint64)), 0), seen[:-1]])
        level = levels_found(self.bits, pairs(hashes))
        level[(exact < 0) | (np.concatenate([[0], exact[:-1]]) < 0)] = 0  # a frequent pair has frequent words
        both = np.where(level > 1, LEVEL_MEAN * 2.0 ** (level - 2), 0.0)
        both = np.minimum(both, np.minimum(seen, before))
        alone = (seen + 0.1) / self.scale
        return np.log10((both + CONTEXT_WEIGHT * alone) / (before + CONTEXT_WEIGHT)), level == 0


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], -1)


def filter_bits(entries: DataFrame) -> np.ndarray:
    """The Bloom filter of ``entries`` (``key``, ``levels``), built one segment a group."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys, levels = rows["key"].to_numpy().view(np.uint64), rows["levels"].to_numpy()
        bits = np.zeros(1 << SEGMENT_BITS, bool)
        for level in range(1, int(levels.max()) + 1):
            for probe in range(PROBES):
                bits[positions(keys[levels >= level], level, probe)] = True
        part = int(keys[0] >> np.uint64(58))
        return pd.DataFrame({"part": [part], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    size = (1 << SEGMENT_BITS) // 8
    bits = np.zeros(SEGMENTS * size, np.uint8)
    part = F.shiftrightunsigned("key", 58)
    for row in entries.groupBy(part).applyInPandas(build, "part int, bits binary").collect():
        bits[row.part * size : (row.part + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return bits


def table_of(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their training counts."""
    table = rows.select("key", "n").toPandas()
    keys = table["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["n"].to_numpy(np.int64)[order]


def train(docs: DataFrame, folder: str) -> Model:
    """Count what is frequent in ``docs`` (``text``, ``held_out``)."""
    spark = docs.sparkSession
    count_hashes(docs, lambda hashes: (hashes, np.arange(len(hashes)))).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    total, distinct, everything = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.coalesce(F.sum("seen"), F.lit(0))
    ).first()
    least = everything / CAPACITY
    # The end token stands before every text, so its count is always at hand.
    frequent, counts = table_of(words.where((F.col("seen") >= least) | (F.col("key") == int(END.view(np.int64)))))

    def all_pairs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return pairs(hashes), np.arange(len(hashes))

    least_pairs = max(LEAST_PAIRS, least, everything / PAIR_CAPACITY)
    chosen = count_hashes(docs, all_pairs, least_pairs / max(everything, 1)).where(F.col("seen") >= least_pairs)
    shared = spark.sparkContext.broadcast(table_of(chosen)[0])

    def chosen_pairs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = pairs(hashes)
        places = np.flatnonzero(lookup(shared.value, np.zeros(len(shared.value), np.int64), keys) == 0)
        return keys[places], places

    levels = F.when(F.col("n") > 0, F.floor(F.log2("n")) + 2).otherwise(1).cast("int").alias("levels")
    bits = filter_bits(count_hashes(docs, chosen_pairs).select("key", levels))
    return Model(bits, frequent, counts, total, distinct, everything)


def occurrences(keys: np.ndarray, training: np.ndarray) -> np.ndarray:
    """For every key, how often it occurs in training texts."""
    _, group = np.unique(keys, return_inverse=True)
    return np.bincount(group, weights=training)[group]


def score_texts(docs: DataFrame, held_out: Column, folder: str | None = None) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) with a model of those not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that occur in the training texts), ``train_tokens``, ``base_score``
    and ``score``, both log10 probabilities of the whole text. A null text is
    empty and holds the end token alone. Repeated ids are scored row by row.
    Within a bucket, pairs are told apart by 32 bits, so about one in ten thousand
    shares its count with another. ``docs`` must give its rows in the same order
    whenever a lost task is repeated, as stored tables do. ``folder`` must be new
    and reachable from every executor.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "language-model")
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train(marked, folder)
    shared = spark.sparkContext.broadcast(model)
    scale, buckets = model.scale, model.all_tokens // BUCKET_TOKENS + 1
    counted = count_in_buckets(send_open_tokens(marked, shared, buckets))
    trained = F.lit(model.total).cast("long").alias("train_tokens")
    return add_up(counted, scale).select("doc_id", "held_out", "n_tokens", "n_known", trained, "base_score", "score")


def batch_of(columns: dict[str, pa.Array], names: list[str], id_kind: pa.DataType) -> pa.RecordBatch:
    """The columns in order; those not given are null."""
    kinds = {"doc_id": id_kind, "held_out": pa.bool_(), "base_score": pa.float64(), "score": pa.float64()}
    kinds |= {c: pa.list_(pa.int32()) for c in ("steps", "pairs", "counts")} | {"words": pa.list_(pa.int64())}
    n = len(columns["first"])
    arrays = [columns[c] if c in columns else pa.nulls(n, kinds.get(c, pa.int64())) for c in names]
    return pa.RecordBatch.from_arrays(arrays, names)


def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The values cut into lists; ``ends`` begins with 0."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def flat(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def places_of(steps: pa.ChunkedArray) -> np.ndarray:
    """Adds up the steps within each list; lists are not empty."""
    values, lengths = flat(steps).astype(np.int64), pc.list_value_length(steps).to_numpy()
    places, starts = np.cumsum(values), np.cumsum(lengths) - lengths
    return places - np.repeat(places[starts] - values[starts], lengths)


def send_open_tokens(docs: DataFrame, shared: Broadcast[Model], buckets: int) -> DataFrame:
    """One row a text with the terms known so far, and one for each run of texts and bucket.

    ``first`` names the run, ``row`` is the text's place in it. The latter rows list the
    open tokens: ``steps`` leads from one token's place to the next, which is twice its
    text's place, plus 1 if held out; ``counts`` is -1 for rare words, given in ``words``.
    """
    sent = T.StructType([T.StructField("first", T.LongType()), T.StructField("row", T.LongType()), docs.schema["doc_id"]])
    sent = sent.add("held_out", "boolean").add("n_tokens", "long").add("n_known", "long").add("base_score", "double")
    sent = sent.add("score", "double").add("bucket", "long").add("steps", T.ArrayType(T.IntegerType()))
    sent = sent.add("pairs", T.ArrayType(T.IntegerType())).add("counts", T.ArrayType(T.IntegerType())).add("words", T.ArrayType(T.LongType()))
    names = sent.names

    def open_terms(first: int, parts: list[tuple[np.ndarray, ...]], id_kind: pa.DataType) -> pa.RecordBatch:
        places, pair, counts, words = map(np.concatenate, zip(*parts))
        key = np.where(counts < 0, words, pair)
        bucket = ((key >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, places, rare = bucket[order], places[order], counts[order] < 0
        starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        ends = np.append(starts, len(bucket))
        steps = np.diff(places, prepend=0)
        steps[starts] = places[starts]
        columns = {
            "first": pa.array(np.full(len(starts), first)),
            "bucket": pa.array(bucket[starts]),
            "steps": lists(steps.astype(np.int32), ends),
            "pairs": lists(pair[order].astype(np.uint32).view(np.int32), ends),
            "counts": lists(np.minimum(counts[order], (1 << 31) - 1).astype(np.int32), ends),
            "words": lists(words[order][rare].view(np.int64), np.concatenate([[0], np.cumsum(rare)])[ends]),
        }
        return batch_of(columns, names, id_kind)

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, first = shared.value, TaskContext.get().partitionId() << 36
        n, parts = 0, []
        for batch, data, bounds in text_slices(batches):
            hashes, at = tokens(data, bounds)
            exact = model.exact(hashes)
            score, is_open = model.log10(hashes, exact)
            base = np.log10(np.maximum(exact, 0) + 0.1) - np.log10(model.scale)
            rows = np.arange(n, n + batch.num_rows)
            columns = {
                "first": pa.array(np.full(len(rows), first)),
                "row": pa.array(rows),
                "doc_id": batch.column("doc_id"),
                "held_out": batch.column("held_out"),
                "n_tokens": pa.array(np.diff(at)),
                "n_known": pa.array(np.add.reduceat((exact > 0).astype(np.int64), at[:-1])),
                "base_score": pa.array(np.add.reduceat(base, at[:-1])),
                "score": pa.array(np.add.reduceat(score, at[:-1])),
                "bucket": pa.array(np.full(len(rows), -1 - first)),
            }
            id_kind = batch.column("doc_id").type
            yield batch_of(columns, names, id_kind)
            places = 2 * rows + batch.column("held_out").to_numpy(zero_copy_only=False)
            if is_open.any():
                parts.append((np.repeat(places, np.diff(at))[is_open], pairs(hashes)[is_open], exact[is_open], hashes[is_open]))
            n += batch.num_rows
            if n > SEND_TEXTS or sum(len(part[0]) for part in parts) > SEND_TOKENS:
                if parts:
                    yield open_terms(first, parts, id_kind)
                first, n, parts = first + n, 0, []
        if parts:
            yield open_terms(first, parts, id_kind)

    return docs.mapInArrow(read_texts, sent)


def count_in_buckets(sent: DataFrame) -> DataFrame:
    """Fills in the counts in training texts: ``pairs`` of pairs, ``counts`` of words, as -1 - n if rare."""
    result = T.StructType([field for field in sent.schema if field.name not in ("bucket", "words")])
    names = result.names

    def count(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:  # whole texts
            return table.select(names)
        training, counts = places_of(table["steps"]) % 2 == 0, flat(table["counts"]).copy()
        rare = counts < 0
        counts[rare] = -1 - occurrences(flat(table["words"]), training[rare])
        n_pair = occurrences(flat(table["pairs"]), training).astype(np.int32)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(table["steps"]).to_numpy())])
        columns = {
            "first": table["first"].combine_chunks(),
            "steps": table["steps"].combine_chunks(),
            "pairs": lists(n_pair, ends),
            "counts": lists(counts, ends),
        }
        return pa.Table.from_batches([batch_of(columns, names, table.schema.field("doc_id").type)])

    return sent.groupBy("bucket").applyInArrow(count, result)


def add_up(counted: DataFrame, scale: float) -> DataFrame:
    """Adds the terms that were open to the sums of their texts, one run of texts a group."""
    result = T.StructType([field for field in counted.schema if field.name not in ("first", "row", "steps", "pairs", "counts")])
    names = result.names

    def add(table: pa.Table) -> pa.Table:
        whole = pc.is_valid(table["row"])
        texts, terms = table.filter(whole).sort_by("row"), table.filter(pc.invert(whole))
        if not terms.num_rows:
            return texts.select(names)
        rows, n_pair, counts = places_of(terms["steps"]) // 2, flat(terms["pairs"]), flat(terms["counts"])
        rare = counts < 0
        n_word = np.where(rare, -1.0 - counts, counts)
        word = np.where(rare, np.log10(n_word + 0.1) + 1, 0.0)  # relative to an unseen word
        context = np.where(rare, np.log10(n_word / CONTEXT_WEIGHT + 1), 0.0)  # the word before the next token
        gain = word - context + np.log10(1 + n_pair * scale / (CONTEXT_WEIGHT * (n_word + 0.1)))
        for name, values in (("n_known", rare & (n_word > 0)), ("base_score", word), ("score", gain)):
            sums = texts[name].to_numpy() + np.bincount(rows, weights=values, minlength=texts.num_rows)
            texts = texts.set_column(texts.column_names.index(name), name, pa.array(sums.astype(texts[name].to_numpy().dtype)))
        return texts.select(names)

    return counted.groupBy("first").applyInArrow(add, result)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; a tenth, chosen by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
