"""Exact stratified quotas and the split built from them."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabselect.operators.sampling import largest_remainder, split_quotas, stratified_sample_flags, stratified_split


@given(st.dictionaries(st.sampled_from("abcdefg"), st.integers(0, 500), min_size=1), st.integers(0, 2000))
@settings(max_examples=200, deadline=None)
def test_largest_remainder_is_exact(sizes, total):
    total = min(total, sum(sizes.values()))
    out = largest_remainder(total, sizes)
    assert sum(out.values()) == total
    whole = sum(sizes.values())
    for k, n in sizes.items():
        if whole:
            assert abs(out[k] - total * n / whole) < 1


@given(st.dictionaries(st.sampled_from("abcdefg"), st.integers(2, 500), min_size=1))
@settings(max_examples=200, deadline=None)
def test_split_quotas_cover_each_class(sizes):
    quotas = split_quotas(sizes)
    n = sum(sizes.values())
    assert sum(q["train"] for q in quotas.values()) == n - (3 * n + 9) // 10
    assert sum(q["val"] for q in quotas.values()) == ((3 * n + 9) // 10) // 2
    for k, q in quotas.items():
        assert min(q.values()) >= 0
        assert sum(q.values()) == sizes[k]


def _rows(spark, counts):
    data = [(f"k{cls}{i}", cls) for cls, n in counts.items() for i in range(n)]
    # Repeated label texts with odd spacing are real rows of their own class.
    return spark.createDataFrame(data, "row_key string, label string")


def test_split_meets_quotas_exactly(spark):
    counts = {"C53": 101, "C54": 37, "C55": 2, " C55": 5}
    df = _rows(spark, counts)
    out = stratified_split(spark, df, "label", seed=7)
    got = Counter((r["label"], r["split"]) for r in out.collect())
    for cls, q in split_quotas(counts).items():
        for part, n in q.items():
            assert got.get((cls, part), 0) == n
    assert out.count() == sum(counts.values())
    assert out.select("row_key").distinct().count() == sum(counts.values())


def test_split_is_seeded(spark):
    df = _rows(spark, {"a": 50, "b": 20})
    one = {r["row_key"]: r["split"] for r in stratified_split(spark, df, "label", seed=1).collect()}
    again = {r["row_key"]: r["split"] for r in stratified_split(spark, df, "label", seed=1).collect()}
    other = {r["row_key"]: r["split"] for r in stratified_split(spark, df, "label", seed=2).collect()}
    assert one == again
    assert one != other


def test_single_row_class_is_refused(spark):
    df = _rows(spark, {"a": 10, "b": 1})
    with pytest.raises(ValueError):
        stratified_split(spark, df, "label").collect()


def test_sample_finds_a_rows_seeds_before_copying_it(spark, capsys):
    rows = _rows(spark, {"a": 300, "b": 100})
    sample, quotas = stratified_sample_flags(spark, rows.withColumn("wide", F.lit("x")), "label", [1, 2, 3], 40)
    assert {(r["seed"], r["label"]): r["count"] for r in sample.groupBy("seed", "label").count().collect()} == {
        (seed, label): n for seed, own in quotas.items() for label, n in own.items()
    }
    assert sample.distinct().count() == 120
    sample.explain()
    assert "Filter" not in capsys.readouterr().out


def test_seeds_draw_rows_without_hashing_each_row_for_each_seed(spark, capsys):
    rows, seeds = _rows(spark, {"a": 300, "b": 100}), list(range(200))
    sample, _ = stratified_sample_flags(spark, rows, "label", seeds, 20)
    got = sample.select("seed", "row_key", "label").collect()
    assert Counter((r["seed"], r["label"]) for r in got) == {(s, c): n for s in seeds for c, n in (("a", 15), ("b", 5))}
    assert len({(r["seed"], r["row_key"]) for r in got}) == 4_000
    # Each row is as likely as any other: 10 times among 200 seeds on average.
    drawn = Counter(r["row_key"] for r in got)
    assert max(drawn.values()) < 30 and len(drawn) == 400
    sample.explain()
    assert "md5(" not in capsys.readouterr().out
