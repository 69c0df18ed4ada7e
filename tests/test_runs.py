"""Run comparison on hand-built traces, against plain-Python versions."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tabselect.operators import runs as R
from tabselect.plans.runs import dedupe_run_traces

# Run 1 is finished and restarted (generation 1 repeated), run 2 is finished
# with a gap at generation 2 and stops early, run 3 never finished.
TRACES = [
    (1, 0, 0.50, 0.40), (1, 1, 0.60, 0.45), (1, 1, 0.62, 0.44), (1, 2, 0.65, 0.50), (1, 3, 0.70, 0.55),
    (2, 1, 0.55, 0.30), (2, 3, 0.58, 0.35),
    (3, 0, 0.90, 0.80), (3, 1, 0.95, 0.85),
]
METRICS = [(1, 42, 0.70, 0.75, 0.72, 3), (2, 43, 0.58, 0.60, float("nan"), 5)]


def _frames(spark):
    traces = spark.createDataFrame(TRACES, "run_id bigint, generation bigint, best_fitness double, mean_fitness double")
    metrics = spark.createDataFrame(
        [(r, s, f, (v,), (t,), n) for r, s, f, v, t, n in METRICS],
        "run_id bigint, seed bigint, fitness double, val struct<f1:double>, test struct<f1:double>, n_selected bigint",
    )
    return traces, metrics


def _expected_curve():
    done = {m[0] for m in METRICS}
    best = {}
    for run, gen, b, m in TRACES:
        if run in done and ((run, gen) not in best or (b, m) > best[(run, gen)]):
            best[(run, gen)] = (b, m)
    last = max(g for _, g in best)
    per_gen = defaultdict(list)
    for run in sorted(done):
        value = None
        for g in range(last + 1):
            if (run, g) in best:
                value = best[(run, g)][0]
            if value is not None:
                per_gen[g].append(value)
    out = []
    for g in range(last + 1):
        xs = per_gen[g]
        mean = sum(xs) / len(xs) if xs else None
        std = math.sqrt(sum((x - mean) ** 2 for x in xs) / len(xs)) if xs else None
        out.append((g, mean, std, len(xs)))
    return out


def test_convergence_curve_matches_brute_force(spark):
    traces, metrics = _frames(spark)
    got = [tuple(r) for r in R.convergence_curve(traces, metrics).collect()]
    want = _expected_curve()
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[3] == w[3]
        for a, b in zip(g[1:3], w[1:3]):
            assert (a is None and b is None) or a == pytest.approx(b)


def test_unfinished_runs(spark):
    traces, metrics = _frames(spark)
    got = {r["run_id"]: (r["last_generation"], r["traced_rows"]) for r in R.unfinished_runs(traces, metrics).collect()}
    assert got == {3: (1, 2)}


def test_run_summary_skips_nan(spark):
    _, metrics = _frames(spark)
    row = R.run_summary(metrics).first()
    assert row["n_experiments"] == 2
    assert row["fitness_mean"] == pytest.approx(0.64)
    assert row["fitness_std"] == pytest.approx(0.06)
    assert row["f1_test_mean"] == pytest.approx(0.72)
    assert row["f1_test_std"] == pytest.approx(0.0)


def test_run_summary_requires_runs(spark):
    _, metrics = _frames(spark)
    with pytest.raises(ValueError):
        R.run_summary(metrics.filter("run_id < 0"))


def test_selection_frequency(spark):
    _, metrics = _frames(spark)
    subsets = spark.createDataFrame(
        [(1, ["age", "sex"]), (2, ["age"]), (3, ["sex", "race"])], "run_id bigint, selected_features array<string>"
    )
    got = [tuple(r) for r in R.selection_frequency(subsets, metrics).collect()]
    assert got == [("age", 2, 1.0), ("sex", 1, 0.5)]


def test_score_subsets_formula(spark):
    _, metrics = _frames(spark)
    rows = {r["run_id"]: r for r in R.score_subsets(metrics, n_total=10).collect()}
    assert rows[1]["fitness"] == pytest.approx(0.9 * 0.75 + 0.1 * (1 - 3 / 10))
    assert rows[2]["fitness"] == pytest.approx(0.9 * 0.60 + 0.1 * (1 - 5 / 10))
    assert rows[2]["consistent"] is False


def test_repeated_metrics_rows_reduce_to_one(spark):
    _, metrics = _frames(spark)
    # A rewritten metrics file: run 1 appears again with a NaN fitness.
    again = spark.createDataFrame(
        [(1, 42, float("nan"), (0.1,), (0.1,), 9)],
        "run_id bigint, seed bigint, fitness double, val struct<f1:double>, test struct<f1:double>, n_selected bigint",
    )
    one = R.one_metrics_row(metrics.unionByName(again).repartition(3))
    rows = {r["run_id"]: r for r in one.collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["fitness"] == 0.70 and rows[1]["n_selected"] == 3
    assert one.columns == metrics.columns
    assert R.run_summary(metrics.unionByName(again)).first()["n_experiments"] == 2


def test_reconciled_traces_are_one_file_per_run(spark, tmp_path):
    traces, metrics = _frames(spark)
    for name, table in (("run_traces", traces), ("run_metrics", metrics), ("run_subsets", metrics.select("run_id"))):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        found = dedupe_run_traces(spark, str(tmp_path))
    finally:
        spark.conf.unset(merging)
    assert len(found.inputFiles()) == 3
    assert sorted(map(tuple, found.collect())) == sorted(t for t in TRACES if t != (1, 1, 0.60, 0.45))
