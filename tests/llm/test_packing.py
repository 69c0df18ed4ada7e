"""Packing: every id once, in place, and little padding."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tabselect.llm import packing

FILE = "word_bpe_49k.json"


def _tokenizer() -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return path, tokenizer


def test_pieces_rebuild_every_document(spark):
    path, tokenizer = _tokenizer()
    texts = [
        "Hello, World!!  It's 12 o'clock.",
        None,
        "",
        " \n\t",
        "x.y,z|w*** été, É. A b <|endoftext|> i.e. 'tis l'eau",
        "lorem Ipsum dolor; " * 3000,
        *[f"Word{i} and some more words, {i}." * (i % 40) for i in range(400)],
        "Hello, World!!  It's 12 o'clock.",
    ]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "doc_id long, start long, text string")
    rows = packing.pack(docs, path, end_id=1, capacity=512, piece=64, bin_bytes=40_000).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        by_doc[row.doc_id].append((row.start, ids, row.doc_tokens))
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(by_doc[doc_id])
        assert [i for _, ids, _ in pieces for i in ids] == expected
        assert [start for start, _, _ in pieces] == np.cumsum([0, *[len(ids) for _, ids, _ in pieces]])[:-1].tolist()
        assert {total for _, _, total in pieces} == {len(expected)}
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512
    assert sum(r.length for r in rows) > 0.97 * 512 * len(by_sequence)


def test_differencing_balances_and_keeps_the_capacity():
    sizes = np.random.default_rng(1).integers(1, 257, 3000)
    parts = packing.near_equal(sizes, 2048)
    sums = np.bincount(parts, sizes)
    assert sums.max() <= 2048
    assert sums.max() - sums.min() < 40
    assert sums.min() > 2000
    # 8, 7, 6, 5, 4 in two parts: differencing gives 16 and 14.
    assert sorted(np.bincount(packing.difference(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]


def test_empty_table(spark):
    path, _ = _tokenizer()
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), path, 1).collect() == []
