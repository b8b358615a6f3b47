"""Training sequences of related documents, packed by lexical retrieval.

Documents are dealt to shards as they lie in the input, and each shard gets a
BM25 inverted index over its token ids. A sequence starts with a document not
packed yet. If that seed leaves room, the index ranks the other documents by
the seed's tokens, and unused ones follow in that order. The document that
crosses the end of the sequence is cut there, and its rest seeds the next one.
All sequences of a shard are full but its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from timberline.llm.bpe import loaded, tokenizer_file
from timberline.llm.texts import text_slices

SEQUENCE_TOKENS = 1024
SHARD_TEXTS = 2048
SHARD_TOKENS = 4 << 20
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
PIECES = "start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Index:
    """BM25 inverted index of one shard, from token id to documents and weights."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        sizes = np.diff(bounds)
        self.n = len(sizes)
        entries = np.sort(ids.astype(np.int64) * self.n + np.repeat(np.arange(self.n), sizes))
        new = np.flatnonzero(np.diff(entries, prepend=-1))
        times = np.diff(np.append(new, len(entries)))
        token, self.docs = np.divmod(entries[new], self.n)
        within = np.bincount(token)
        # Zero for tokens of more than half the documents, which say nothing about likeness.
        rarity = np.log(np.maximum((self.n - within + 0.5) / (within + 0.5), 1))
        damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * sizes / max(sizes.mean(), 1))
        self.weights = rarity[token] * times * (SATURATION + 1) / (times + damping[self.docs])
        self.first = np.concatenate([[0], np.cumsum(within)])
        self.telling = rarity > 0

    def scores(self, query: np.ndarray) -> np.ndarray:
        """BM25 score of every document for the distinct tokens of ``query``."""
        present = np.zeros(len(self.telling), bool)
        present[query] = True
        terms = np.flatnonzero(present & self.telling)
        sizes = self.first[terms + 1] - self.first[terms]
        at = np.repeat(self.first[terms] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
        return np.bincount(self.docs[at], self.weights[at], self.n)


def pack(ids: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Deal the texts of a shard to sequences: rows (text, start in it, size, sequence, offset).

    Equal scores go to the earlier text.
    """
    index = Index(ids, bounds)
    sizes = np.diff(bounds).tolist()
    waiting = np.ones(index.n, bool)
    pieces, sequence, offset, earliest = [], 0, 0, 0
    text, seed, scores = None, None, None
    for _ in range(index.n):
        if offset == 0:
            while not waiting[earliest]:
                earliest += 1
            text = seed = earliest
            scores = None
        else:
            if scores is None:
                scores = index.scores(ids[bounds[seed] : bounds[seed + 1]])
                scores[~waiting] = -1
            text = int(scores.argmax())
        waiting[text] = False
        if scores is not None:
            scores[text] = -1
        done = 0
        while done < sizes[text]:
            size = min(length - offset, sizes[text] - done)
            pieces.append((text, done, size, sequence, offset))
            done, offset = done + size, offset + size
            if offset == length:
                sequence, offset, seed, scores = sequence + 1, 0, text, None
    return np.array(pieces, np.int64).reshape(-1, 5)


def pack_texts(
    docs: DataFrame, definition: str, end_id: int, length: int = SEQUENCE_TOKENS, text: str = "text"
) -> DataFrame:
    """Cut the token ids of all texts into pieces and deal these to sequences of ``length`` ids.

    One row per piece: ``start`` (ids of the text before it), ``ids`` (unsigned
    32-bit numbers, little-endian), ``doc_tokens`` (all ids of the text, with
    ``end_id`` behind them), ``sequence_id`` and ``offset`` (ids before it in the
    sequence). Other columns are repeated for each piece; those named like an
    added one are replaced. A null or empty text has the end id alone. Every id
    lies in exactly one piece.

    Nothing is shuffled. A task holds one shard: ``SHARD_TEXTS`` texts or
    ``SHARD_TOKENS`` ids and a slice more, or one longer text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    added = DataType.fromDDL(PIECES)
    kept = [c for c in docs.columns if c != text and c not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value)
        sequences = TaskContext.get().partitionId() << 40
        held, ids, sizes = [], [], []

        def shard() -> pa.RecordBatch:
            nonlocal sequences
            all_ids, bounds = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            row, start, size, sequence, offset = pack(all_ids, bounds, length).T
            ends = np.cumsum(size)
            at = np.repeat(bounds[row] + start - (ends - size), size) + np.arange(int(ends[-1]))
            blobs = pa.Array.from_buffers(
                pa.binary(),
                len(row),
                [None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(all_ids[at].astype("<u4"))],
            )
            columns = pa.Table.from_batches(held).take(pa.array(row)).combine_chunks()
            numbers = [pa.array(x) for x in (start, np.diff(bounds)[row], sequence + sequences, offset)]
            sequences += int(sequence[-1]) + 1
            return pa.RecordBatch.from_arrays(
                [*(c.combine_chunks() for c in columns.columns), numbers[0], blobs, *numbers[1:]], [*kept, *added.names]
            )

        for batch, data, cuts in text_slices(batches, text):
            coded, at = bpe.encode(data, cuts)
            held.append(batch.select(kept))
            ids.append(np.insert(coded, at[1:], end_id))
            sizes.append(np.diff(at) + 1)
            if sum(map(len, sizes)) >= SHARD_TEXTS or sum(map(len, ids)) >= SHARD_TOKENS:
                yield shard()
                held, ids, sizes = [], [], []
        if held:
            yield shard()

    return docs.select(*kept, text).mapInArrow(run, StructType([*(docs.schema[c] for c in kept), *added.fields]))


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None, end_id: int = 0) -> DataFrame:
    """Place, size and checksum of every piece of all documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    pieces = pack_texts(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
