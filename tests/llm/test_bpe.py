"""Byte-level BPE against the tokenizer library that defines the ids."""

from __future__ import annotations

import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from tabselect.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    "Hello  world, it's 12345 o'clock!\n\n  \tWe'll see.",
    "",
    None,
    "   ",
    "é è 漢字かな交じり文 🎉🎉   x\u0085y \u0001\u001c z",
    "a" * 3000 + "b",
    "the the the " * 2000,
    "<|endoftext|> isn't special",
    "Hello  world, it's 12345 o'clock!\n\n  \tWe'll see.",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("dictionary_words", [1 << 20, 3, 0])
def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, dictionary_words):
    docs = spark.createDataFrame([(i, t, [i]) for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids array<int>")
    encoded = bpe.encode(docs, ranks, dictionary_words=dictionary_words)
    assert encoded.columns == ["doc_id", "token_ids"]
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = encoded.withColumn("bytes", bpe.decode(F.col("token_ids"), ranks)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.bytes).decode() == text


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs, ranks).collect() == []
