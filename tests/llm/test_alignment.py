"""Links between the tokens of two tokenizers against a search over all token pairs."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from timberline.llm import alignment
from timberline.llm.alignment import Rows, align_texts, pair_totals, piece_bytes, score_links
from timberline.llm.bpe import ByteBpe, tokenizer_file

TEXTS = [
    None, "", " ", "plain words", "plain words", "x<|endoftext|>y </s> <s>", "日本語 テキスト　x", "🙂 naïve\tcafé", "a▁b",
    "  two  spaces ", "<0x41> 41", "word" * 500, "=" * 77, "e\u0301 ﬁ ①", "line\nline\n\n  1234567", "a\0b",
]


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return tokenizer_file("byte_bpe_50k.json"), file.read()


def tokens(texts, files):
    """(id, first byte, last byte) on both sides, from the libraries themselves."""
    left, right, spelling = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1]), ByteBpe(files[0]).tokens
    left.encode_special_tokens = True
    for text in texts:
        sides = []
        for ids, spell in (
            (left.encode(" " + (text or ""), add_special_tokens=False).ids, spelling.__getitem__),
            (right.encode(text or ""), lambda i: piece_bytes(right.id_to_piece(i))),
        ):
            at, side = 0, []
            for i in ids:
                side.append((i, at, at + len(spell(i))))
                at += len(spell(i))
            sides.append((side, b"".join(map(spell, ids))))
        whole = text and all(data == (" " + text).encode() for _, data in sides)
        yield (sides[0][0], sides[1][0]) if whole else ([], [])


def brute(texts, files):
    cut = list(tokens(texts, files))
    linked = [[(a[0], b[0]) for a in left for b in right if a[1] < b[2] and b[1] < a[2]] for left, right in cut]
    total = Counter(pair for links in linked for pair in links)
    best = Counter()
    for (_, b), n in total.items():
        best[b] = max(best[b], n)
    for (left, right), links in zip(cut, linked):
        ends = sorted({a[2] for a in left} & {b[2] for b in right})
        groups = [[[t[0] for t in side if start < t[2] <= end] for side in (left, right)] for start, end in zip([0, *ends], ends)]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (
            len(left), len(right), len(groups), len(links), sum(len(a) * len(b) for a, b in groups), written,
            sum(total[p] == best[p[1]] for p in links), sum(total[p] for p in links),
        )


@pytest.mark.parametrize("frequent", [3, 1000])
def test_links_match_a_search_over_all_pairs(docs, files, frequent):
    table = docs(TEXTS, extra="kept").withColumnRenamed("extra", "pairs")
    aligned = align_texts(table, *files).repartition(3)
    assert aligned.columns[0] == "doc_id" and aligned.columns.count("pairs") == 1
    scores = {r.doc_id: (r.n_best, r.count_sum) for r in score_links(aligned, pair_totals(aligned), "doc_id", frequent).collect()}
    rows = [
        (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_group_links, r.groups, *scores.get(r.doc_id, (0, 0)))
        for r in aligned.orderBy("doc_id").collect()
    ]
    assert rows == list(brute(TEXTS, files))


def test_no_documents_have_no_links(docs, files):
    aligned = align_texts(docs([]), *files)
    assert aligned.count() == 0 and score_links(aligned, pair_totals(aligned), "doc_id").count() == 0


def test_sparse_products_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_PRODUCTS", 10)
    rng = np.random.default_rng(1)
    left, right = rng.random((9, 7)) < 0.4, rng.random((7, 8)) < 0.4
    left[3] = False
    sparse = [Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in (left, right)]
    product = np.zeros((9, 8), int)
    for row, column, value in sparse[0].times(sparse[1]):
        product[row, column] = value
    dense = left.astype(int) @ right.astype(int)
    assert (product == dense).all()
    assert (sparse[0].products(sparse[1]) == dense.sum(1)).all()
