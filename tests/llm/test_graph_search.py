"""Graph search: recall, exact distances and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabselect.llm import graph_search


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(5, 12))[rng.integers(5, size=1500)] + rng.normal(size=(1500, 12)) / 2).tolist()
    rows = list(enumerate(points)) + [(5000 + i, points[50]) for i in range(300)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0]]
    frame = spark.createDataFrame(rows + [(9000 + 50 * i, v) for i, v in enumerate(odd)], "vec_id long, vector array<double>")
    found = graph_search.nearest(frame, F.col("vec_id") % 50 == 0, 10, neighbours=16, beam=48).collect()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = 0
    by_query = {}
    for row in found:
        by_query.setdefault(row.query_id, []).append(row)
        assert row.score == pytest.approx(np.linalg.norm(matrix[ids == row.query_id][0] - matrix[ids == row.vec_id][0]))
    assert sorted(by_query) == sorted(i for i, _ in rows if i % 50 == 0)
    for query, own in by_query.items():
        assert [r.rank for r in sorted(own, key=lambda r: (r.score, r.vec_id))] == list(range(1, 11))
        apart = np.linalg.norm(matrix - matrix[ids == query][0], axis=1)
        apart[ids == query] = np.inf
        hits += len({r.vec_id for r in own} & set(ids[np.lexsort((ids, apart))[:10]].tolist()))
    assert hits >= 0.9 * 10 * len(by_query)


def test_clusters_without_an_entry_point(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "_ENTRIES", 4)
    rng = np.random.default_rng(6)
    cluster = np.repeat(np.arange(30), 50)
    points = 100 * rng.normal(size=(30, 8))[cluster] + rng.normal(size=(1500, 8))
    frame = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, vector array<double>")
    found = graph_search.nearest(frame, F.col("vec_id") % 25 == 0, 10).collect()
    near = {q: set(np.argsort(np.linalg.norm(points - points[q], axis=1))[1:11].tolist()) for q in range(0, 1500, 25)}
    assert sum(r.vec_id in near[r.query_id] for r in found) >= 0.9 * 10 * len(near)


def test_vectors_of_each_length_are_compared(spark):
    rows = [(i, [1.0, float(i)]) for i in range(4)] + [(10 + i, [1.0, 1.0, float(i)]) for i in range(2)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = graph_search.nearest(frame, F.col("vec_id") % 10 == 0, 2).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 1.0), (0, 2, 2, 2.0), (10, 1, 11, 1.0)]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_vectors(spark, count):
    frame = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(count)], "vec_id long, vector array<double>")
    found = graph_search.nearest(frame, F.col("vec_id") == 0, 10).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank)] == list(range(1, count))
