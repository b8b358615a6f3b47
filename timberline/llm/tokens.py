"""Token counts of whole texts through a two-tier table of word lengths.

For a tokenizer that drops white space, the token count of a text is the sum
over its white-space-separated words. Most words are frequent ones, so:

1. every task summarises the words it reads in a fixed number of counters, and
   the summed summaries give the corpus's frequent words;
2. their token counts are broadcast as one compact table;
3. a second pass looks each word up there, then in the worker process's own
   cache, and encodes only what neither holds.

Words are never shuffled: only the summaries are, a fixed number of rows a task.
The counts are exact whatever the table holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from timberline.llm.bpe import tokenizer_file
from timberline.llm.texts import text_slices

TABLE_WORDS = 50_000
CACHE_WORDS = 400_000
LONG_WORD = 64  # bytes; longer words, such as paragraphs written without spaces, are never kept


class WordLengths:
    """Token counts of single words: the shared table first, then this process's cache."""

    def __init__(self, definition: str, table: dict[bytes, int]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.table = table
        self.cache: dict[bytes, int] = {}

    def measure(self, words: list[bytes]) -> list[int]:
        """Encode words; those of ASCII letters alone are one piece and go straight to the merges."""
        model, normalizer, lengths = self.tokenizer.model, self.tokenizer.normalizer, {}
        for word in words:
            if word.isalpha() and len(word) < 100:
                text = word.decode()
                lengths[word] = len(model.tokenize(normalizer.normalize_str(text) if normalizer else text))
        rest = [w for w in words if w not in lengths]
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        lengths.update(zip(rest, (len(c.ids) for c in coded)))
        return [lengths[w] for w in words]

    def count(self, text: bytes) -> int:
        words = text.split()
        lengths = list(map(self.table.get, words))
        if None not in lengths:
            return sum(lengths)
        missing = [w for w, n in zip(words, lengths) if n is None]
        rare = [w for w in missing if len(w) <= LONG_WORD]
        long = [w for w in missing if len(w) > LONG_WORD] if len(rare) < len(missing) else []
        new = [w for w in set(rare) if w not in self.cache]
        if len(self.cache) + len(new) > CACHE_WORDS:
            self.cache.clear()
            new = list(set(rare))
        self.cache.update(zip(new, self.measure(new)))
        known = sum(n for n in lengths if n is not None)
        return known + sum(map(self.cache.__getitem__, rare)) + sum(self.measure(long))


_LOADED: dict[tuple[int, int], WordLengths] = {}


def loaded(definition: str, words: bytes, lengths: np.ndarray) -> WordLengths:
    """The worker process's word lengths for this table, with their warm cache."""
    key = hash(definition), hash(words)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordLengths(definition, dict(zip(words.split(), lengths.tolist())))
    return _LOADED[key]


def frequent_words(docs: DataFrame, text: str = "text", size: int = TABLE_WORDS) -> DataFrame:
    """The ``size`` words with the highest counts over all texts, as ``word`` and ``n``; long words are left out.

    A task keeps the ``4 * size`` words with the most sightings whenever it
    holds twice as many, so ``n`` may fall short for words near that cut.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for _, data, bounds in text_slices(batches, text):
            whole, at = data.tobytes(), bounds.tolist()
            for a, b in zip(at, at[1:]):
                words = whole[a:b].split()
                if max(map(len, words), default=0) > LONG_WORD:
                    words = [w for w in words if len(w) <= LONG_WORD]
                seen.update(words)
            if len(seen) > 8 * size:
                seen = Counter(dict(seen.most_common(4 * size)))
        top = seen.most_common(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["word", "n"]
        )

    found = docs.select(text).mapInArrow(summarise, "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)


def count_tokens(docs: DataFrame, definition: str, text: str = "text", table_size: int = TABLE_WORDS) -> DataFrame:
    """Replace column ``text`` by ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``definition`` is a tokenizers file whose pre-tokens never span white space.
    Special tokens written out in a text count as one token each, none are
    added. A null text counts as empty: 0 and 0. Columns already named
    ``n_bytes`` or ``n_tokens`` are replaced, all others pass through.
    """
    context = docs.sparkSession.sparkContext
    words = [bytes(row.word) for row in frequent_words(docs, text, table_size).select("word").collect()]
    lengths = WordLengths(definition, {}).measure(words)
    shared = context.broadcast((definition, b" ".join(words), np.array(lengths, np.uint32)))
    kept = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = loaded(*shared.value)
        for batch, data, bounds in text_slices(batches, text):
            whole, at = data.tobytes(), bounds.tolist()
            counts = [counter.count(whole[a:b]) for a, b in zip(at, at[1:])]
            sizes = [pa.array(np.diff(bounds), pa.int64()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *sizes], [*kept, "n_bytes", "n_tokens"]
            )

    added = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    return docs.select(*kept, text).mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), *added]))


def document_tokens(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None, context_length: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > context_length)
