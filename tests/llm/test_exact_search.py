"""Top-k search against a full scan."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabselect.llm import exact_search


def _brute(rows, asked, k):
    usable = [(i, v) for i, v in rows if i is not None and v and None not in v]
    longest = max((len(v) for _, v in usable), default=0)
    usable = sorted({(i, tuple(v)) for i, v in usable if len(v) == longest})
    found = []
    for q, ask in usable:
        if asked(q):
            scores = sorted((-int(np.dot(ask, v)), i) for i, v in usable if i != q)[:k]
            found += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    return sorted(found)


def test_a_longer_vector_hides_no_other(spark):
    rows = [(i, [i, 1]) for i in range(6)] + [(10, [1, 2, 3])]
    found = exact_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<int>"), F.col("vec_id") % 5 == 0, 2).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 1), (0, 2, 2, 1), (5, 1, 4, 21), (5, 2, 3, 16)]


@pytest.mark.parametrize("scale,count", [(100, 600), (3, 400), (50_000, 300), (100, 4), (1, 0)])
def test_equals_full_scan(spark, scale, count):
    rng = np.random.default_rng(scale)
    rows = [(i, rng.integers(-scale, scale + 1, 8).tolist()) for i in range(count)]
    if count > 100:
        rows += [(1000 + i, rows[20][1]) for i in range(60)]  # copies of a query
        rows += [(2000, None), (2001, []), (2002, [1, None, 1, 1, 1, 1, 1, 1]), (2003, [1]), (None, rows[0][1]), (2004, [0] * 8)]
        rows += rows[:3]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, vector array<int>, score int")
    found = exact_search.top_k(frame, F.col("vec_id") % 20 == 0, 5).collect()
    assert sorted(map(tuple, found)) == _brute(rows, lambda q: q % 20 == 0, 5)


def test_a_query_of_zeros_leaves_few_candidates(spark, monkeypatch):
    rows = [(i, [i % 50 - 25, i % 7, i]) for i in range(1, 3000)] + [(0, [0, 0, 0]), (5000, [0, 0, 0])]
    sizes, scan = [], exact_search._scan

    def counted(*args):
        found = scan(*args)
        sizes.append(found.count())
        return found

    monkeypatch.setattr(exact_search, "_scan", counted)
    frame = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    found = exact_search.top_k(frame, F.col("vec_id") % 5000 == 0, 5).collect()
    assert sorted(map(tuple, found)) == _brute(rows, lambda q: q % 5000 == 0, 5)
    assert sizes[1] <= 12
