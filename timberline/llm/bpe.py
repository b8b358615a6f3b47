"""Byte-level BPE encoding and decoding of whole texts.

A merge joins two neighbouring pieces into one vocabulary token, so a pair of
bytes that occurs inside no token can never be merged across. Each such pair
is a certain cut: the fragments between cuts are encoded on their own, looked
up in a cache per worker process, and their ids are put back together. No text
is ever encoded as one long string. The cache is a table of fixed size in which
a new fragment takes the place of an older one; whole columns of fragments are
looked up at once.

A cut must also leave the split pattern that runs before the merges unchanged:

* none after white space, because the pattern looks ahead from there;
* none before an apostrophe, because a contraction could start at it;
* none inside a character.

Special tokens written out in a text are kept whole and get their own id, as
the tokenizers library does by default.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from timberline.llm.texts import mix, text_slices

CACHE_BITS = 19
CACHE_BYTES = 23  # longer fragments are encoded each time
CACHE_IDS = 8 << 20
BLOCK_FRAGMENTS = 1 << 18
DECODE_ROWS = 512
SPACES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32]
# First bytes of the characters beyond ASCII that count as white space.
SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the rest follow from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class FragmentCache:
    """Ids of recent fragments of up to ``CACHE_BYTES`` bytes, compared byte by byte.

    A fragment is held as three 64-bit numbers: its bytes, zeros, and its size in
    the last byte. It has one place in the table; the latest fragment there stays.
    """

    def __init__(self):
        self.table = np.zeros((3, 1 << CACHE_BITS), np.uint64)
        self.start = np.zeros(1 << CACHE_BITS, np.int64)
        self.count = np.zeros(1 << CACHE_BITS, np.int64)
        self.ids = np.zeros(CACHE_IDS, np.int32)
        self.used = 0

    @staticmethod
    def keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and place of each fragment; ``data`` goes on for 24 bytes after the last start."""
        windows = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
        keys = np.stack([windows[starts + 8 * i] & LOW_BYTES[np.clip(sizes - 8 * i, 0, 8)] for i in range(3)])
        keys[2] = (keys[2] & LOW_BYTES[7]) | (np.minimum(sizes, 255).astype(np.uint64) << np.uint64(56))
        spread = mix(keys[0] ^ (keys[1] * np.uint64(0x9E3779B97F4A7C15)) ^ (keys[2] * np.uint64(0xC2B2AE3D27D4EB4F)))
        return keys, (spread >> np.uint64(64 - CACHE_BITS)).astype(np.int64)

    def reserve(self, size: int) -> None:
        """Make room for ``size`` more ids; a full store starts anew."""
        if self.used + size > len(self.ids):
            self.table[:] = 0
            self.used = 0
            self.ids = np.zeros(max(CACHE_IDS, size), np.int32)


class ByteBpe:
    """Encoder and decoder of one byte-level BPE vocabulary, with its fragment cache."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.alphabet = byte_alphabet()
        self.letters = str.maketrans({chr(b): c for b, c in enumerate(self.alphabet)})
        to_byte = {c: b for b, c in enumerate(self.alphabet)}
        added = {t["id"]: t["content"] for t in json.loads(definition)["added_tokens"]}
        self.specials = [text.encode() for text in added.values()]
        self.tokens = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.tokens[i] = added[i].encode() if i in added else bytes(to_byte[c] for c in token)
        self.cuts = self._cut_table([t for i, t in enumerate(self.tokens) if i not in added])
        self.cache = FragmentCache()

    @staticmethod
    def _cut_table(tokens: list[bytes]) -> np.ndarray:
        """True at ``first byte * 256 + second byte`` where a text may be cut."""
        cut = np.ones((256, 256), bool)
        for token in tokens:
            pair = np.frombuffer(token, np.uint8)
            cut[pair[:-1], pair[1:]] = False
        cut[SPACES] = False
        cut[:, ord("'")] = False
        cut[:, 0x80:0xC0] = False
        return cut.ravel()

    def boundaries(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sorted fragment boundaries in ``data``, among them every text's start and end."""
        at = np.flatnonzero(self.cuts[data[:-1].astype(np.uint16) * 256 + data[1:]]) + 1
        wide = data[at - 1] >= 0x80
        lead = np.isin(data[at - 2], SPACE_LEADS) | (np.isin(data[at - 3], SPACE_LEADS) & (data[at - 2] >= 0x80))
        at = at[~(wide & lead)]
        whole = data.tobytes()
        for special in self.specials:
            start = whole.find(special)
            while start >= 0:
                end = start + len(special)
                at = np.concatenate([at[(at <= start) | (at >= end)], [start, end]])
                start = whole.find(special, end)
        at = np.sort(np.concatenate([at, bounds]))
        return at[np.concatenate([[True], at[1:] != at[:-1]])]

    def _encode_new(self, fragments: list[bytes]) -> list[list[int]]:
        model, coded, rest = self.tokenizer.model, [], []
        for i, fragment in enumerate(fragments):
            word = fragment[1:] if fragment[:1] == b" " else fragment
            if word.isalpha() and len(word) < 100:  # one piece for the split pattern
                coded.append([t.id for t in model.tokenize(fragment.decode().translate(self.letters))])
            else:
                coded.append([])
                rest.append(i)
        texts = [fragments[i].decode() for i in rest]
        for i, found in zip(rest, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            coded[i] = found.ids
        return coded

    def _encode_block(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the fragments between ``cuts``, and how many each has."""
        cache, starts, sizes = self.cache, cuts[:-1], np.diff(cuts)
        cache.reserve(int(cuts[-1] - cuts[0]))  # a byte gives one id at most
        keys, place = cache.keys(data, starts, sizes)
        hit = (cache.table[0][place] == keys[0]) & (cache.table[1][place] == keys[1]) & (cache.table[2][place] == keys[2])
        missed = np.flatnonzero(~hit | (sizes > CACHE_BYTES))
        start, count = cache.start[place], cache.count[place]
        if len(missed):
            block = data[cuts[0] : cuts[-1]].tobytes()
            number: dict[bytes, int] = {}
            ends = (starts[missed] + sizes[missed] - cuts[0]).tolist()
            which = [number.setdefault(block[a:b], len(number)) for a, b in zip((starts[missed] - cuts[0]).tolist(), ends)]
            coded = self._encode_new(list(number))
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            at = np.cumsum(lengths) - lengths + cache.used
            size = int(lengths.sum())
            cache.ids[cache.used : cache.used + size] = np.fromiter(chain.from_iterable(coded), np.int32, size)
            cache.used += size
            start[missed], count[missed] = at[which], lengths[which]
            kept = missed[sizes[missed] <= CACHE_BYTES]
            kept = kept[np.unique(place[kept], return_index=True)[1]]
            cache.table[:, place[kept]] = keys[:, kept]
            cache.start[place[kept]], cache.count[place[kept]] = start[kept], count[kept]
        first = np.cumsum(count) - count
        return cache.ids[np.repeat(start - first, count) + np.arange(int(count.sum()))], count

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and the offsets between the texts."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        cuts = self.boundaries(data, bounds)
        padded = np.concatenate([data, np.zeros(24, np.uint8)])
        ids, counts = [], [np.zeros(1, np.int64)]
        for first in range(0, len(cuts) - 1, BLOCK_FRAGMENTS):
            part, count = self._encode_block(padded, cuts[first : first + BLOCK_FRAGMENTS + 1])
            ids.append(part)
            counts.append(count)
        ends = np.cumsum(np.concatenate(counts))
        return np.concatenate(ids), ends[np.searchsorted(cuts, bounds)]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


_LOADED: dict[int, ByteBpe] = {}


def loaded(definition: str) -> ByteBpe:
    """The worker process's encoder for this definition, with its warm cache."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBpe(definition)
    return _LOADED[key]


def encode_texts(docs: DataFrame, definition: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace column ``text`` by the array of its token ids; a null text gives no ids.

    One narrow step per input partition: no shuffle, and memory bounded by the
    fragment cache and the longest single text. All other columns pass through,
    except one already named ``ids``, which is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kept = [c for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value)
        for batch, data, bounds in text_slices(batches, text):
            values, ends = bpe.encode(data, bounds)
            coded = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), coded], [*kept, ids])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return docs.select(*kept, text).mapInArrow(run, schema)


def decode_ids(docs: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text`` decoded from ``ids``, special tokens written out; null ids give ''.

    Bytes that form no valid UTF-8 become U+FFFD. A null or unknown id is an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kept = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, DECODE_ROWS):
                part = batch.slice(first, DECODE_ROWS)
                rows = (row.values if row.is_valid else [] for row in part.column(ids))
                texts = pa.array([bpe.decode(row.to_numpy().tolist() if len(row) else []) for row in rows], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), texts], [*kept, text])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(text, T.StringType())])
    return docs.select(*kept).mapInArrow(run, schema)


def ids_digest(ids: str = "ids") -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256)


def encode_and_decode(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    definition = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, definition), definition)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest().alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
