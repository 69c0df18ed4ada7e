"""Fingerprints, links and groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tabselect.llm import simhash
from tabselect.llm.common import components


def _plain(text, shingle=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_links_equal_brute_force(spark):
    rng = random.Random(3)
    values = {0, -1}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(4):
            values.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(rng.randrange(4)):
                value ^= 1 << rng.randrange(64)
    values = sorted(values)
    expected = {(a, b) for a in values for b in values if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = [tuple(r) for r in simhash.links(frame, 2).collect()]
    assert len(expected) > 200
    assert sorted(found) == sorted(expected)


@pytest.mark.parametrize("edges", [[(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 50)], []])
def test_components(spark, edges):
    edges = [*edges, (100, 200), (200, 150)] if edges else edges
    nodes = {n for e in edges for n in e}
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(_groups(edges, nodes).items())


def test_near_duplicates(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(30):
        words = [f"w{rng.randrange(10_000)}" for _ in range(rng.choice([2, 40, 400]))]
        texts.append(" ".join(words))
        words[len(words) // 2] = "CHANGED"
        texts += [" ".join(words), " \n".join(words).upper()]
    texts += [None, "", " \t", "É é word", "\x1c split \x85 not"]
    ids = [*range(100, 100 + len(texts) - 1), None]
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, component_id string")
    docs = docs.union(docs.limit(3))
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 3
    prints = {i: _plain(t) for i, t in zip(ids, texts)}
    real = [i for i in ids if i is not None]
    links = [(a, b) for a in real for b in real if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = _groups(links, real)
    for row in rows:
        assert row.fingerprint % (1 << 64) == prints[row.doc_id]
        assert row.component_id == expected.get(row.doc_id)
    assert len(set(expected.values())) < len(real) - 30


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_pattern_has_one_anchor():
    counts = simhash._reachable(0)[1]
    assert np.all(counts == 1)


def test_anchors_are_never_broadcast(spark, capsys):
    simhash.links(spark.range(100).select(F.xxhash64("id").alias("fingerprint"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
