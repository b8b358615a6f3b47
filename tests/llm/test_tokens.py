"""Token ids, counts and sequence files against the tokenizers library."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from timberline.llm import bpe
from timberline.llm.bpe import ByteBpe, decode_ids, encode_texts, tokenizer_file
from timberline.llm.sequences import located, read_documents, write_sequences
from timberline.llm.texts import utf8
from timberline.llm.tokens import WordLengths, count_tokens, frequent_words
from timberline.session import run_dir

ODD = [
    None, "", " ", "plain words", "plain words", "a  b\n\n c", "it's !'s §'s don't", "x<|endoftext|>y <|endoftext|>",
    "<|startoftext|>", "日本語 テキスト　x", "\x1cab\x1d \x85 \xa0x", "naïve café  été\t\tİK", "🙂🙂 ok", "word" * 3000, " " * 300 + "x",
]


@pytest.fixture(scope="module")
def byte_file():
    return tokenizer_file("byte_bpe_50k.json")


def library_ids(definition, texts):
    tokenizer = Tokenizer.from_str(definition)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_random_texts_encode_as_in_the_library(byte_file):
    letters = random.Random(7)
    texts = ["".join(letters.choices("ab 's'tlre\n\t.,!<|>§é  あ12'🙂", k=60)) for _ in range(2000)]
    ids, at = ByteBpe(byte_file).encode(*utf8(pa.array(texts)))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == library_ids(byte_file, texts)


def test_repeated_and_evicted_fragments_keep_their_ids(byte_file, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BITS", 4)
    monkeypatch.setattr(bpe, "CACHE_IDS", 64)
    monkeypatch.setattr(bpe, "BLOCK_FRAGMENTS", 7)
    words = ["a", "a\0", "a\0\0", "antidisestablishmentarianism", "exactly23bytesinthisone", "\x07", "seven7\x07", "eight888", "é" * 12]
    letters = random.Random(9)
    texts = [" ".join(letters.choices(words, k=30)) for _ in range(40)]
    encoder = ByteBpe(byte_file)
    for _ in range(2):
        ids, at = encoder.encode(*utf8(pa.array(texts)))
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == library_ids(byte_file, texts)


def test_round_trip_keeps_other_columns(docs, byte_file):
    table = docs(ODD, extra="kept").withColumnRenamed("extra", "ids")
    rows = decode_ids(encode_texts(table, byte_file), byte_file).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == library_ids(byte_file, ODD)
    assert [r.decoded for r in rows] == [t or "" for t in ODD]
    assert encode_texts(docs(ODD, extra="kept"), byte_file).columns == ["doc_id", "extra", "ids"]
    assert encode_texts(docs([]), byte_file).count() == 0


@pytest.mark.parametrize("table_size", [2, 1000])
def test_counts_do_not_depend_on_the_shared_table(docs, table_size):
    words = tokenizer_file("word_bpe_49k.json")
    rows = count_tokens(docs(ODD, extra="kept"), words, table_size=table_size).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len(ids) for ids in library_ids(words, ODD)]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in ODD]
    assert count_tokens(docs([]), words).count() == 0


def test_long_words_are_counted_but_not_kept(docs):
    texts = ["短い文 " + "長い段落" * 40, "w" * 65 + " " + "w" * 65 + " w"] * 3
    definition = tokenizer_file("word_bpe_49k.json")
    counter = WordLengths(definition, {})
    assert [counter.count(t.encode()) for t in texts] == [len(ids) for ids in library_ids(definition, texts)]
    assert set(counter.cache) == {"短い文".encode(), b"w"}
    assert {bytes(r.word) for r in frequent_words(docs(texts)).collect()} == set(counter.cache)


def test_sequence_files_hold_all_documents_in_order(spark, docs, byte_file):
    folder = run_dir(spark, "sequences")
    manifest = write_sequences(docs(ODD).repartition(3), byte_file, 2, folder, length=64)
    rows = read_documents(located(manifest), folder).orderBy("doc_id").collect()
    start = 0
    for i, (row, ids) in enumerate(zip(rows, library_ids(byte_file, ODD), strict=True)):
        stored = np.array([*ids, 2], "<u4")
        assert tuple(row) == (i, start, len(stored), zlib.crc32(stored.tobytes()))
        start += len(stored)


def test_no_documents_give_no_sequences(spark, docs, byte_file):
    folder = run_dir(spark, "sequences")
    assert read_documents(located(write_sequences(docs([]), byte_file, 2, folder)), folder).count() == 0
