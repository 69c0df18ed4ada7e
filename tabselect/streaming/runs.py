"""Run summaries kept current while search runs report in.

``run_summary_stream`` is a streaming aggregate: metrics rows are
deduplicated by run and summarised in complete mode, so the summary is
always that of every distinct run seen so far.

``convergence_curve_stream`` has to align traces of runs that finish
later, so each micro-batch appends its rows to an accumulated table
(idempotently, by batch id) and recomputes the curve from that table:
a trace that arrives before its run's metrics counts once they arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabselect.operators.runs import SUMMARY_FIELDS, convergence_curve

METRICS_SCHEMA = (
    "run_id bigint, seed bigint, fitness double, generations_run int, n_evaluations int, n_selected int, "
    "n_columns_used int, fitness_train_rows bigint, elapsed_seconds double, "
    "val struct<f1: double, accuracy: double, precision: double, recall: double, n_selected: int, n_columns: int, fitness: double>, "
    "test struct<f1: double, accuracy: double, precision: double, recall: double>"
)
TRACES_SCHEMA = "run_id bigint, generation int, best_fitness double, mean_fitness double"


def _summary_aggs():
    aggs = [F.count("*").cast("bigint").alias("n_experiments")]
    for name, field in SUMMARY_FIELDS.items():
        v = F.col(field).cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.avg(v).alias(f"{name}_mean"), F.stddev_pop(v).alias(f"{name}_std")]
    return aggs


def run_summary_stream(spark: SparkSession, metrics_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
    """Streaming summary of the metrics files landing in ``metrics_dir``,
    rewritten to ``out_dir`` after every micro-batch."""
    reader = spark.readStream.schema(METRICS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    metrics = reader.parquet(metrics_dir)
    summary = metrics.dropDuplicates(["run_id"]).agg(*_summary_aggs())

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(out_dir)

    writer = summary.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def convergence_curve_stream(
    spark: SparkSession,
    traces_dir: str,
    metrics_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Streaming convergence curve over trace and metrics files; the curve
    is rewritten to ``out_dir/curve`` after every micro-batch."""

    def stream(schema: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)

    traces = stream(TRACES_SCHEMA, traces_dir).select(
        F.lit("trace").alias("kind"), "run_id", "generation", "best_fitness", "mean_fitness"
    )
    finished = stream(METRICS_SCHEMA, metrics_dir).select(
        F.lit("metrics").alias("kind"), "run_id", F.lit(None).cast("int").alias("generation"),
        F.lit(None).cast("double").alias("best_fitness"), F.lit(None).cast("double").alias("mean_fitness"),
    )
    arrivals = traces.unionByName(finished)
    seen = os.path.join(out_dir, "arrivals")
    curve = os.path.join(out_dir, "curve")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(seen)
        )
        acc = spark.read.parquet(seen)
        t = acc.filter(F.col("kind") == "trace").select("run_id", "generation", "best_fitness", "mean_fitness")
        m = acc.filter(F.col("kind") == "metrics").select("run_id").distinct()
        convergence_curve(t, m).write.mode("overwrite").parquet(curve)

    writer = arrivals.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
