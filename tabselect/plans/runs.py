"""Jobs comparing stored search runs: ``run_traces``, ``run_subsets`` and
``run_metrics`` in a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabselect.operators import runs as R
from tabselect.session import read_table, shared_dir
from tabselect.spec import REGISTRY


def _tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "run_traces"),
        read_table(spark, data_dir, "run_subsets"),
        read_table(spark, data_dir, "run_metrics"),
    )


def scan_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs and what each left behind."""
    t, s, m = _tables(spark, data_dir)
    return R.scan_runs(t, s, m)


def run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged record per finished run."""
    _, s, m = _tables(spark, data_dir)
    return R.run_records(s, m)


def dedupe_run_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traces reconciled to one row per run and generation, and stored run
    by run (each run's partition replaced whole)."""
    t, _, _ = _tables(spark, data_dir)
    out = os.path.join(shared_dir(spark, "traces"), "trace")
    # All rows of a run in one task, which writes them as one file.
    R.dedupe_traces(t.repartition("run_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(out)
    stored = spark.read.parquet(out)
    return stored.select(F.col("run_id").cast("bigint"), "generation", "best_fitness", "mean_fitness")


def align_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs' best fitness carried forward to the longest run."""
    t, _, m = _tables(spark, data_dir)
    return R.align_traces(t, m)


def convergence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean convergence curve over finished runs, stored as a table."""
    t, _, m = _tables(spark, data_dir)
    out = os.path.join(shared_dir(spark, "curve"), "convergence_curve")
    R.convergence_curve(t, m).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).orderBy("generation")


def selection_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often finished runs chose each attribute."""
    _, s, m = _tables(spark, data_dir)
    return R.selection_frequency(s, m)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and spread of the finished runs' metrics."""
    _, _, m = _tables(spark, data_dir)
    return R.run_summary(m)


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished run with the highest fitness."""
    _, s, m = _tables(spark, data_dir)
    return R.best_run(s, m)


def resume_unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Started runs without metrics, to be run again."""
    t, _, m = _tables(spark, data_dir)
    return R.unfinished_runs(t, m)


def project_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes switched on by each stored chromosome."""
    _, s, _ = _tables(spark, data_dir)
    return R.project_subset(s, REGISTRY.attributes)


def score_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitness recomputed from validation F1 and subset size, and checked."""
    _, _, m = _tables(spark, data_dir)
    return R.score_subsets(m, len(REGISTRY.attributes))


def publish_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the curve, the selection frequency and the summary of finished
    runs; returns the summary with the best run.  Fails, writing nothing,
    when no run is finished."""
    t, s, m = _tables(spark, data_dir)
    done = m.join(s.select("run_id"), "run_id", "left_semi")
    summary = R.run_summary(done)
    out = shared_dir(spark, "summary")
    R.convergence_curve(t, done).write.mode("overwrite").parquet(os.path.join(out, "convergence_curve"))
    R.selection_frequency(s, done).write.mode("overwrite").parquet(os.path.join(out, "selection_frequency"))
    best = R.best_run(s, done).select(
        F.col("run_id").alias("best_run_id"), F.col("fitness").alias("best_fitness"), F.col("selected_features").alias("best_features")
    )
    best_row = best.first()
    result = summary.select(
        "*",
        F.lit(best_row["best_run_id"]).cast("bigint").alias("best_run_id"),
        F.lit(best_row["best_fitness"]).cast("double").alias("best_fitness"),
        F.lit(best_row["best_features"]).cast("array<string>").alias("best_features"),
    )
    result.write.mode("overwrite").json(os.path.join(out, "summary"))
    return spark.read.schema(result.schema).json(os.path.join(out, "summary"))
