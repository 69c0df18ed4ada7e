"""Scores against a plain version of the model, and sums of probabilities."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabselect.llm import katz, queries

SCHEMA = "doc_id long, text string, train boolean, score string"


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


class Plain:
    """The same model over dictionaries."""

    def __init__(self, texts):
        documents = [_tokens(text) for text in texts]
        self.words = Counter(word for tokens in documents for word in tokens)
        self.pairs = Counter(pair for tokens in documents for pair in zip(["\n", *tokens], tokens, strict=False))
        self.total = sum(self.words.values())
        self.slopes = [katz.fitted_slope(*np.unique(list(c.values()), return_counts=True)) for c in (self.words, self.pairs)]

    def single(self, word):
        kept = {w: float(katz.discounted(np.array(n), self.slopes[0])) / self.total for w, n in self.words.items()}
        return kept.get(word, 1 - sum(kept.values()))

    def after(self, first, word):
        seen = {b: float(katz.discounted(np.array(n), self.slopes[1])) / self.words[a] for (a, b), n in self.pairs.items() if a == first}
        if word in seen:
            return seen[word]
        return self.single(word) * (1 - sum(seen.values())) / (1 - sum(map(self.single, seen)))

    def row(self, doc_id, text):
        tokens = _tokens(text)
        base = sum(math.log10((self.words[t] + 1) / (self.total + len(self.words) + 1)) for t in tokens)
        score = sum(math.log10(self.after(a, b)) for a, b in zip(["\n", *tokens], tokens, strict=False))
        return doc_id, len(tokens), sum(t in self.words for t in tokens), self.total, pytest.approx(base), pytest.approx(score)


def _check(spark, docs, **options):
    model = Plain([text for _, text, train in docs if train])
    rows = spark.createDataFrame([(*row, "x") for row in docs], SCHEMA).repartition(4)
    got = katz.score(rows, F.col("train"), **options).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == [model.row(doc_id, text) for doc_id, text, _ in docs]
    return model


def test_equals_plain_version_and_sums_to_one(spark):
    texts = ["The cat sat", " the cat  ate\tthe dog ", None, "", "a new DOG sat", "É the É", "cat", "unseen words here", "the dog sat"]
    model = _check(spark, [(i, text, i % 4 != 3) for i, text in enumerate(texts * 3)])
    for first in ("the", "cat", "\n", "never seen"):
        assert sum(model.after(first, word) for word in [*model.words, "unknown"]) == pytest.approx(1)


def test_frequent_words_are_split_over_partitions(spark):
    # No pair comes up twice in training, so every partition discounts alike.
    docs = [(i, f"a{i} the b{i}", True) for i in range(40)] + [(40 + i, f"the a{i} the x the b{i + 1}", False) for i in range(9)]
    docs = [(i, f"{i}s {text} {i}e", train) for i, text, train in docs]
    ends = [(i, text, train) for i, text, train in docs if i < 1 or not train]
    _check(spark, ends, block_tokens=5, part_tokens=7)
    rows = [(1, " ".join(f"the u{i}" for i in range(60)), True), (2, "the x the u3 u4", False), (3, "x the", False)]
    _check(spark, rows, block_tokens=10, part_tokens=9)


@pytest.mark.parametrize("docs", [[], [(1, "nothing to learn from", False)]])
def test_no_training_texts(spark, docs):
    rows = spark.createDataFrame([(*row, "x") for row in docs], SCHEMA)
    assert [(r.n_known, r.train_tokens, r.base_score, r.score) for r in katz.score(rows, F.col("train")).collect()] == [
        (0, 0, 0.0, 0.0) for _ in docs
    ]


def test_held_out_documents_score_above_single_words(spark, small_dir):
    rows = queries.score_by_language_model(spark, small_dir).where("held_out").collect()
    assert sum(row["score"] for row in rows) > 0.9 * sum(row["base_score"] for row in rows)
