"""The ring keeps shards even, slots gapless and most rows in place."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabselect.llm import sharding


def _slots(rows):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    return slots


@pytest.mark.parametrize("rows", [0, 3, 8, 4001])
def test_even_and_gapless(spark, rows):
    docs = spark.range(rows).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard")).repartition(5)
    slots = _slots(sharding.shard(docs, 8).collect())
    sizes = [len(slots[s]) for s in range(8)]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1
    assert all(sorted(slots[s]) == list(range(n)) for s, n in enumerate(sizes))


def test_equal_and_null_keys_are_spread(spark):
    keys = [(7,)] * 500 + [(None,)] * 500 + [(i,) for i in range(200)]
    slots = _slots(sharding.shard(spark.createDataFrame(keys, "doc_id long"), 8).collect())
    assert [len(slots[s]) for s in range(8)] == [150] * 8


def test_one_more_shard_moves_few_rows(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"))
    before = {r.doc_id: r.shard for r in sharding.shard(docs, 8).collect()}
    after = {r.doc_id: r.shard for r in sharding.shard(docs, 9).collect()}
    moved = sum(before[i] != after[i] for i in before)
    assert 20_000 // 9 <= moved < 20_000 * 0.25
