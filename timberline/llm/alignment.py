"""Links between the tokens that two tokenizers give the same texts.

Which tokens cover which bytes is a sparse matrix with a row for each token and
a column for each byte. With A and B for the two tokenizers, the product A·Bᵀ
has an entry for every two tokens that overlap; its value is the number of
bytes they share. Where a token of either side ends at the same byte, the text
can be cut into groups; the product of the token-group matrices links all
tokens of a group. Matrices are held as compressed rows (CSR) in plain arrays
and multiplied row by row (Gustavson's algorithm) for many texts at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from sentencepiece import SentencePieceProcessor

from timberline.llm import bpe
from timberline.llm.texts import text_slices, utf8
from timberline.session import run_dir

EMPTY, SPACE = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
BLOCK_PRODUCTS = 1 << 20
FREQUENT_PAIRS = 1 << 20
ALIGNMENT = (
    "n_a long, n_b long, n_groups long, n_links long, n_group_links long, "
    "groups string, pairs array<struct<a:int,b:int,n:int>>"
)


class Rows(NamedTuple):
    """A sparse matrix of ones: row ``i`` has them in ``columns[first[i]:first[i + 1]]``."""

    first: np.ndarray
    columns: np.ndarray

    def products(self, other: Rows) -> np.ndarray:
        """How many products of ones each row of ``self @ other`` adds up."""
        sizes = np.concatenate([[0], np.cumsum(np.diff(other.first)[self.columns])])
        return sizes[self.first[1:]] - sizes[self.first[:-1]]

    def times(self, other: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Entries (row, column, value) of ``self @ other`` for runs of rows, in order.

        A run adds up ``BLOCK_PRODUCTS`` products of ones, or those of one row.
        """
        ends = np.cumsum(self.products(other))
        width = int(other.columns.max(initial=0)) + 1
        row = 0
        while row < len(ends):
            done = ends[row - 1] if row else 0
            last = max(row + 1, int(np.searchsorted(ends, done + BLOCK_PRODUCTS, side="right")))
            inner = self.columns[self.first[row] : self.first[last]]
            sizes = other.first[inner + 1] - other.first[inner]
            rows = np.repeat(np.arange(row, last), np.diff(self.first[row : last + 1]))
            shift = other.first[inner] - (np.cumsum(sizes) - sizes)
            columns = other.columns[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]
            entries = np.repeat(rows, sizes) * width + columns
            if np.any(entries[1:] < entries[:-1]):
                entries.sort()
            new = np.flatnonzero(np.concatenate([[True], entries[1:] != entries[:-1]])) if len(entries) else entries
            yield *np.divmod(entries[new], width), np.diff(np.append(new, len(entries)))
            row = last


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links (a token, b token, shared bytes) between two ways to cut the same bytes."""
    size = int(a_ends[-1]) if len(a_ends) else 0
    b_of_byte = np.repeat(np.arange(len(b_ends)), np.diff(b_ends, prepend=0))
    a_bytes = Rows(np.concatenate([[0], a_ends]), np.arange(size))
    return a_bytes.times(Rows(np.arange(size + 1), b_of_byte))


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, Rows, Rows]:
    """Where the groups end, the groups of each a token, and the b tokens of each group."""
    ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
    a_groups = Rows(np.arange(len(a_ends) + 1), np.searchsorted(ends, a_ends))
    first = np.concatenate([[0], np.searchsorted(b_ends, ends, side="right")])
    return ends, a_groups, Rows(first, np.arange(len(b_ends)))


class Vocabulary:
    """Byte spellings of all tokens, back to back."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.first = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        shift = self.first[ids] - (np.cumsum(sizes) - sizes)
        return self.data[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


def piece_bytes(piece: str) -> bytes:
    """Bytes of a sentencepiece piece: ``<0xHH>`` is one byte, U+2581 a space."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def plain(definition: str) -> str:
    """The tokenizer without special tokens, whose strings are then ordinary text."""
    return json.dumps(json.loads(definition) | {"added_tokens": []})


class Aligner:
    """Both tokenizers of one worker process."""

    def __init__(self, definition: str, model: bytes):
        self.a = bpe.ByteBpe(plain(definition))
        self.b = SentencePieceProcessor(model_proto=model)
        self.a_bytes = Vocabulary(self.a.tokens)
        self.b_bytes = Vocabulary([piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())])
        # Each id as text, followed by the sign that stands between it and the next.
        top = max(len(self.a.tokens), self.b.get_piece_size())
        self.names = pa.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(top)])
        self.top = top

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both sides, and how many each text has; none where the bytes don't add up to the text."""
        data, bounds = utf8(pc.binary_join_element_wise(EMPTY, texts, SPACE))
        a_ids, a_at = self.a.encode(data, bounds)
        lists = self.b.encode(texts.to_pylist(), num_threads=1)
        b_counts = np.fromiter(map(len, lists), np.int64, len(lists))
        b_ids = np.fromiter(chain.from_iterable(lists), np.int32, int(b_counts.sum()))
        b_at = np.concatenate([[0], np.cumsum(b_counts)])
        sizes = np.concatenate([[0], np.cumsum(self.b_bytes.sizes[b_ids])])[b_at]
        same = (np.diff(sizes) == np.diff(bounds)) & (np.diff(bounds) > 1)
        b_ids, data = b_ids[np.repeat(same, b_counts)], data[np.repeat(same, np.diff(bounds))]
        differs = np.concatenate([[0], np.cumsum(self.b_bytes.spell(b_ids) != data)])
        ends = np.cumsum(np.diff(bounds)[same])
        wrong = np.flatnonzero(same)[np.diff(differs[ends], prepend=0) > 0]
        good = same.copy()
        good[wrong] = False
        a_ids = a_ids[np.repeat(good, np.diff(a_at))]
        b_ids = b_ids[np.repeat(good[same], b_counts[same])]
        return a_ids, b_ids, np.diff(a_at) * good, b_counts * good

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """The columns that ``align_texts`` adds, in its order."""
        a_ids, b_ids, a_counts, b_counts = self.encode(texts)
        a_ends, b_ends = np.cumsum(self.a_bytes.sizes[a_ids]), np.cumsum(self.b_bytes.sizes[b_ids])
        n = len(texts)
        a_doc = np.repeat(np.arange(n), a_counts)
        group_ends, a_groups, b_groups = token_groups(a_ends, b_ends)
        # Groups as text: the a ids of a group, its b ids, then the next group.
        a_last = np.searchsorted(a_ends, group_ends, side="right")
        a_place = np.arange(len(a_ids)) + b_groups.first[a_groups.columns]
        b_place = np.arange(len(b_ids)) + np.repeat(a_last, np.diff(b_groups.first))
        names = np.empty(len(a_ids) + len(b_ids), np.int64)
        names[a_place], names[b_place] = a_ids, b_ids
        names[a_place[a_last - 1]] += self.top
        names[b_place[b_groups.first[1:] - 1]] += 2 * self.top
        tokens = np.concatenate([[0], np.cumsum(a_counts + b_counts)])
        names[np.unique(tokens[1:][tokens[1:] > 0]) - 1] += self.top
        written = self.names.take(pa.array(names))
        offsets = np.frombuffer(written.buffers()[1], np.int32)[tokens] if len(names) else np.zeros(n + 1, np.int32)
        groups = pa.StringArray.from_buffers(n, pa.py_buffer(offsets.tobytes()), written.buffers()[2])
        keys, links = [], np.zeros(n, np.int64)
        for a, b, _ in overlaps(a_ends, b_ends):
            links += np.bincount(a_doc[a], minlength=n)
            keys.append((a_doc[a] * self.top + a_ids[a]) * self.top + b_ids[b])
        pairs, times = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True)
        pairs, b = np.divmod(pairs, self.top)
        doc, a = np.divmod(pairs, self.top)
        listed = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(doc, np.arange(n + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (a, b, times)], ["a", "b", "n"]),
        )
        group_doc = a_doc[a_last - 1]
        shared = np.bincount(a_doc, a_groups.products(b_groups), minlength=n).astype(np.int64)
        counts = (a_counts, b_counts, np.bincount(group_doc, minlength=n), links, shared)
        return [*(pa.array(c, pa.int64()) for c in counts), groups, listed]


_LOADED: dict[int, Aligner] = {}


def loaded(definition: str, model: bytes) -> Aligner:
    key = hash((definition, model))
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Aligner(definition, model)
    return _LOADED[key]


def align_texts(docs: DataFrame, definition: str, model: bytes, text: str = "text") -> DataFrame:
    """Replace column ``text`` by its tokens on both sides and the links between them.

    ``definition`` is a byte-level BPE tokenizer (side a), which reads a space
    and the text; ``model`` a sentencepiece model (side b), which adds the space
    itself. Special tokens written out in a text are ordinary text. Added are

    * ``n_a``, ``n_b``, ``n_groups``: tokens of both sides, and groups between
      the bytes at which tokens of both sides end;
    * ``n_links``, ``n_group_links``: pairs of tokens that overlap, and pairs
      that share a group;
    * ``groups``: the ids by group, as in ``a1,a2|b1;a3|b2,b3``;
    * ``pairs``: each linked pair of ids and how many links it has in the text.

    A text that is null or empty, or that side b changes before it cuts it, has
    no tokens. Other columns pass through; those named like an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    added = DataType.fromDDL(ALIGNMENT)
    kept = [c for c in docs.columns if c != text and c not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = loaded(*shared.value)
        for batch, _, _ in text_slices(batches, text):
            texts = batch.column(text).fill_null("").cast(pa.large_string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *aligner.align(texts)], [*kept, *added.names]
            )

    return docs.select(*kept, text).mapInArrow(run, StructType([*(docs.schema[c] for c in kept), *added.fields]))


def pair_totals(aligned: DataFrame) -> DataFrame:
    """Links of each id pair over all texts: ``a``, ``b``, ``total``, and ``best`` if no pair of ``b`` has more."""
    totals = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("n").alias("total"))
    # A window holds the pairs of one b token: at most the vocabulary of side a.
    return totals.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy("b")))


def score_links(aligned: DataFrame, totals: DataFrame, key: str, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Sum up the corpus-wide counts of each text's links.

    ``key`` is a column of ``aligned`` without repeated values. The ``frequent``
    most common pairs are broadcast, so the many links of common words are not
    shuffled; links of other pairs are joined. Returns ``key``, ``n_best`` (links
    whose pair is the best of its b token) and ``count_sum``, for texts with links.
    """
    links = aligned.select(key, F.inline("pairs"))
    common = totals.orderBy(F.desc("total"), "a", "b").limit(frequent)
    scored = links.join(F.broadcast(common), ["a", "b"])
    if totals.count() > frequent:
        rare = totals.join(F.broadcast(common), ["a", "b"], "left_anti")
        scored = scored.unionByName(links.join(F.broadcast(common), ["a", "b"], "left_anti").join(rare, ["a", "b"]))
    return scored.groupBy(key).agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("total") * F.col("n")).alias("count_sum"),
    )


def document_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token links of every document between a byte-level and a sentencepiece vocabulary."""
    definition = bpe.tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    folder = run_dir(spark, "alignment")
    aligned = align_texts(docs.withColumn("row", F.monotonically_increasing_id()), definition, model)
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned.withColumn("groups", groups).write.parquet(f"{folder}/texts")
    stored = spark.read.parquet(f"{folder}/texts")
    pair_totals(stored).write.parquet(f"{folder}/totals")
    scores = score_links(stored, spark.read.parquet(f"{folder}/totals"), "row")
    return stored.join(scores, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        F.col("groups").alias("groups_sha256"),
        "n_group_links",
    )
