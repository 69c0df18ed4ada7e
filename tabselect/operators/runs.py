"""Comparison of many seeded search runs.

A run is *finished* exactly when it has a metrics row; traces of restarted
runs may repeat generations, and unfinished runs stop early.  Everything
here is a grouped aggregate or a window partitioned by run, so it scales
with the number of runs and generations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finished(traces: DataFrame, metrics: DataFrame) -> DataFrame:
    """Trace rows of finished runs only."""
    return traces.join(metrics.select("run_id").distinct(), "run_id", "left_semi")


def dedupe_traces(traces: DataFrame) -> DataFrame:
    """One row per (run_id, generation): the copy with the largest
    best_fitness, then the largest mean_fitness."""
    best = F.max_by(F.struct("best_fitness", "mean_fitness"), F.struct("best_fitness", "mean_fitness"))
    return traces.groupBy("run_id", "generation").agg(best.alias("_b")).select(
        "run_id", F.col("generation").cast("int"), "_b.best_fitness", "_b.mean_fitness"
    )


def align_traces(traces: DataFrame, metrics: DataFrame) -> DataFrame:
    """Best fitness of every finished run at every generation 0..G, where G
    is the longest finished trace; the last value is carried forward and
    generations before a run's first trace row are null."""
    dedup = dedupe_traces(finished(traces, metrics))
    last_gen = dedup.agg(F.max("generation")).first()[0]
    if last_gen is None:
        return dedup.sparkSession.createDataFrame([], "run_id bigint, generation int, best_fitness double")
    runs = dedup.select("run_id").distinct()
    grid = runs.select("run_id", F.explode(F.sequence(F.lit(0), F.lit(int(last_gen)))).alias("generation"))
    w = Window.partitionBy("run_id").orderBy("generation").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(dedup.select("run_id", "generation", "best_fitness"), ["run_id", "generation"], "left")
    return filled.select(
        "run_id", F.col("generation").cast("int"), F.last("best_fitness", ignorenulls=True).over(w).alias("best_fitness")
    )


def convergence_curve(traces: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per generation: mean and population std of the aligned best fitness,
    and the number of finished runs with a value there."""
    aligned = align_traces(traces, metrics)
    return aligned.groupBy("generation").agg(
        F.avg("best_fitness").alias("mean_best_fitness"),
        F.stddev_pop("best_fitness").alias("std_best_fitness"),
        F.count("best_fitness").cast("bigint").alias("n_experiments"),
    ).orderBy("generation")


def selection_frequency(subsets: DataFrame, metrics: DataFrame, top: int | None = None) -> DataFrame:
    """Times and rate each attribute was chosen by finished runs' subsets."""
    done = subsets.join(metrics.select("run_id").distinct(), "run_id", "left_semi")
    n = done.count()
    counts = done.select(F.explode("selected_features").alias("attribute")).groupBy("attribute").agg(
        F.count("*").cast("bigint").alias("times_selected")
    )
    out = counts.select("attribute", "times_selected", (F.col("times_selected") / F.lit(float(max(n, 1)))).alias("selection_rate"))
    out = out.orderBy(F.desc("times_selected"), "attribute")
    return out.limit(top) if top else out


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


# Summary name and source field of each summarised run metric.
SUMMARY_FIELDS = {
    "fitness": "fitness",
    "f1_val": "val.f1",
    "f1_test": "test.f1",
    "n_selected": "n_selected",
}


def one_metrics_row(metrics: DataFrame) -> DataFrame:
    """One metrics row per run.  Repeated rows of a run (a rewritten file)
    reduce to the greatest copy: a real fitness before NaN or null, then the
    larger fitness, then the other fields in order, so the pick never depends
    on partitioning."""
    rest = [c for c in metrics.columns if c not in ("run_id", "fitness")]
    fit = F.col("fitness")
    real = F.when(fit.isNull() | F.isnan(fit), F.lit(0)).otherwise(F.lit(1)).alias("_real")
    best = F.max(F.struct(real, fit, *[F.col(c) for c in rest])).alias("_m")
    return metrics.groupBy("run_id").agg(best).select(
        *[F.col(c) if c == "run_id" else F.col(f"_m.{c}") for c in metrics.columns]
    )


def run_summary(metrics: DataFrame, require: bool = True) -> DataFrame:
    """Run count and mean and population std of fitness, validation F1, test
    F1 and subset size over finished runs, NaN values skipped."""
    done = one_metrics_row(metrics)
    aggs = [F.count("*").cast("bigint").alias("n_experiments")]
    for name, field in SUMMARY_FIELDS.items():
        v = _nan_to_null(F.col(field).cast("double"))
        aggs += [F.avg(v).alias(f"{name}_mean"), F.stddev_pop(v).alias(f"{name}_std")]
    out = done.agg(*aggs)
    if require and out.first()["n_experiments"] == 0:
        raise ValueError("no finished runs")
    return out


def best_run(subsets: DataFrame, metrics: DataFrame) -> DataFrame:
    """The finished run with the highest fitness (NaN last, ties to the
    smaller run_id), with its chosen attributes."""
    fit = F.col("fitness")
    ranked = metrics.select("run_id", "seed", "fitness", F.col("test.f1").alias("test_f1")).orderBy(
        F.when(F.isnan(fit) | fit.isNull(), 1).otherwise(0), F.desc("fitness"), "run_id"
    ).limit(1)
    return ranked.join(subsets.select("run_id", "selected_features"), "run_id", "left").select(
        "run_id", "seed", "fitness", "test_f1", "selected_features"
    )


def scan_runs(traces: DataFrame, subsets: DataFrame, metrics: DataFrame) -> DataFrame:
    """What each finished run left behind."""
    per_run = traces.groupBy("run_id").agg(
        F.count_distinct("generation").alias("traced_generations"), F.max("generation").cast("int").alias("last_generation")
    )
    has = subsets.select("run_id", F.lit(True).alias("has_subset")).dropDuplicates(["run_id"])
    return (
        metrics.select("run_id", "seed")
        .join(has, "run_id", "left")
        .join(per_run, "run_id", "left")
        .select(
            "run_id", "seed", F.coalesce("has_subset", F.lit(False)).alias("has_subset"),
            F.coalesce("traced_generations", F.lit(0)).cast("bigint").alias("traced_generations"), "last_generation",
        )
    )


def run_records(subsets: DataFrame, metrics: DataFrame) -> DataFrame:
    """One record per finished run: metrics and the chosen attributes."""
    return metrics.join(subsets.select("run_id", "selected_features"), "run_id", "left").select(
        "run_id", "seed", "fitness", "generations_run", "n_evaluations", F.col("val.f1").alias("val_f1"),
        F.col("test.f1").alias("test_f1"), F.col("test.accuracy").alias("test_accuracy"), "n_selected", "n_columns_used",
        "selected_features",
    )


def unfinished_runs(traces: DataFrame, metrics: DataFrame) -> DataFrame:
    """Runs with a trace but no metrics: the ones to run again."""
    started = traces.join(metrics.select("run_id"), "run_id", "left_anti")
    return started.groupBy("run_id").agg(
        F.max("generation").cast("int").alias("last_generation"), F.count_distinct("generation").cast("bigint").alias("traced_rows")
    )


def chromosome_mask(length: int) -> Column:
    """The column ``chromosome`` as text of ``0`` and ``1`` for the first ``length`` attributes."""
    bits = F.transform(F.col("chromosome"), lambda b: F.when(b == 1, F.lit("1")).otherwise(F.lit("0")))
    return F.rpad(F.substring(F.concat_ws("", bits), 1, length), length, "0")


def project_subset(subsets: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """One row per run and switched-on attribute of its chromosome."""
    names = F.array(*[F.lit(a) for a in attributes])
    bits = F.posexplode(F.slice(F.col("chromosome"), 1, len(attributes)))
    exploded = subsets.select("run_id", bits.alias("attribute_index", "_bit"))
    return exploded.filter(F.col("_bit") == 1).select(
        "run_id", F.col("attribute_index").cast("int"), F.element_at(names, F.col("attribute_index") + 1).alias("attribute")
    )


def score_subsets(metrics: DataFrame, n_total: int, f1_weight: float = 0.9, tol: float = 1e-9) -> DataFrame:
    """Fitness recomputed from validation F1 and subset size, checked
    against the stored value (NaN on either side is inconsistent)."""
    f1 = F.col("val.f1")
    n = F.col("n_selected")
    fit = F.when(n == 0, F.lit(0.0)).otherwise(F.lit(f1_weight) * f1 + F.lit(1 - f1_weight) * (1 - n / F.lit(float(n_total))))
    fit = F.when(F.isnan(f1) & (n != 0), F.lit(float("nan"))).otherwise(fit)
    stored = F.col("fitness")
    ok = ~F.isnan(stored) & ~F.isnan(F.col("_fit")) & (F.abs(stored - F.col("_fit")) <= tol)
    return metrics.withColumn("_fit", fit).select(
        "run_id", F.col("n_selected").cast("int"), f1.alias("val_f1"), F.col("_fit").alias("fitness"),
        F.coalesce(ok, F.lit(False)).alias("consistent"),
    )


__all__ = []
