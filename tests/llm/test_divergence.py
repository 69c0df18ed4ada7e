"""Distances and marking terms against a plain version, and the perfect hashes alone."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tabselect.llm import divergence, queries

SCHEMA = "text string, lang string, source string, term string, n string"


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _expected(docs, least, most):
    docs = [tuple(value or "" for value in row) for row in docs]
    found = []
    for lang in {row[1] for row in docs}:
        own = [row for row in docs if row[1] == lang]
        documents = Counter(term for text, _, _ in own for term in set(_terms(text)))
        kept = {term for term, n in documents.items() if n >= least}
        counts = {None: Counter(term for text, _, _ in own for term in _terms(text) if term in kept)}
        for source in {row[2] for row in own}:
            counts[source] = Counter(t for text, _, s in own if s == source for t in _terms(text) if t in kept)

        def share(source, term, counts=counts, kept=kept):
            total = sum(counts[source].values()) + 5 * len(kept)
            return 1 + 10**9 * (counts[source][term] + 5) // total

        for source in counts.keys() - {None}:
            pairs = [(-sum(abs(share(source, t) - share(o, t)) for t in kept), o) for o in counts.keys() - {None, source}]
            over = [(share(None, t) - share(source, t), t) for t in counts[source]]
            over = [pair for pair in over if pair[0] < 0]
            for part, items in (("pair", sorted(pairs, key=_by_bytes)), ("term", sorted(over, key=_by_bytes)[:most])):
                found += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


def _by_bytes(pair):
    return pair[0], pair[1].encode()


def _audited(spark, docs, **options):
    rows = spark.createDataFrame([(*row, "x", "y") for row in docs], SCHEMA).repartition(4)
    return sorted(map(tuple, divergence.audit(rows, **options).collect()))


def _documents():
    docs = []
    for i in range(120):
        words = [f"w{'abcdefghij'[i * k % 10]}{'xyz'[k % 3]}" for k in range(i % 13)]
        docs.append((" ".join(words) + " É9été-The", ("en", "fr", None)[i % 3], f"s{i % 7}" if i % 11 else None))
    return [*docs, *docs[:9], (None, "en", "silent"), ("rare words", "xx", "one"), ("other", "xx", "two"), ("...", "yy", "alone")]


@pytest.mark.parametrize("split", [False, True])
def test_equals_plain_version(spark, monkeypatch, split):
    if split:
        # Many shards, bundles and blocks, and tasks that pass on what they hold early.
        monkeypatch.setattr(divergence, "_SHARD_TERMS", 4)
        monkeypatch.setattr(divergence, "_BROADCAST_BYTES", 2000)
        monkeypatch.setattr(divergence, "_BLOCK_SOURCES", 2)
    docs = _documents()
    assert _audited(spark, docs, least_documents=5, terms=4) == _expected(docs, 5, 4)


def test_no_documents(spark):
    assert _audited(spark, []) == []


def test_shares_are_exact_for_large_counts():
    import numpy as np

    n, total, kept = 9 * 10**14 + 7, 4 * 10**15 + 1, 10**7
    assert divergence.shares(np.array([n, 0]), total, kept).tolist() == [
        1 + 10**9 * (n + 5) // (total + 5 * kept),
        1 + 10**9 * 5 // (total + 5 * kept),
    ]


def test_perfect_hash_gives_each_term_a_slot_and_knows_strangers():
    terms = [f"term{i}".encode() for i in range(5000)]
    built = divergence.perfect_hash(terms)
    assert sorted(built.slot(term) for term in terms) == list(range(5000))
    assert all(built.slot(b"other%d" % i) is None for i in range(5000))
    assert divergence.perfect_hash([]).slot(b"a") is None


def test_whole_table(spark, small_dir):
    rows = queries.audit_divergence(spark, small_dir).collect()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, rows)) == _expected([tuple(row) for row in docs], 30, 50)
