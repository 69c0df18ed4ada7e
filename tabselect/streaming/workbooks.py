"""Continuous ingestion of spreadsheet extracts landing in a folder.

A Structured Streaming file source lists new ``.xlsx`` files; every
micro-batch checks each file's header, appends the rows of complete files
to the raw table and lists the others in a quarantine table.  The source's
checkpoint records which files were taken, and each batch writes only its
own ``batch_id`` partition (replaced whole if the batch is replayed), so
after a stop and restart every file is ingested exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabselect.sources.workbooks import REQUIRED_COLUMNS, header_check, scan_workbooks


# Schema of Spark's binary-file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def ingest_workbooks(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    required: tuple[str, ...] = REQUIRED_COLUMNS,
):
    """Start (and, with ``available_now``, finish) the ingestion of
    ``landing``; rows go to ``out_dir/raw``, rejected files to
    ``out_dir/quarantine``.  Returns the streaming query."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(landing)
    raw_path = os.path.join(out_dir, "raw")
    quarantine_path = os.path.join(out_dir, "quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("path", "content").persist()
        checked = header_check(files, required).persist()
        good = files.join(checked.filter("ok").select("path"), "path", "left_semi")
        _write_batch(scan_workbooks(good), raw_path, batch_id)
        _write_batch(checked.filter(~F.col("ok")).select("path", "missing_required"), quarantine_path, batch_id)
        checked.unpersist()
        files.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The raw table built so far."""
    return spark.read.parquet(os.path.join(out_dir, "raw")).drop("batch_id")


def quarantined_files(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "quarantine")).drop("batch_id")
