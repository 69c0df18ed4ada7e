"""Ingestion jobs over the stored spreadsheet listing ``workbook_files``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabselect.operators.merge import missing_records, typed_rows
from tabselect.plans.common import raw_records
from tabselect.session import read_table, shared_dir
from tabselect.sources import workbooks as W
from tabselect.spec import REGISTRY_COLUMNS


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of every workbook's first sheet with data, as text."""
    return W.scan_workbooks(read_table(spark, data_dir, "workbook_files"))


def sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of every workbook with its size and whether it has data."""
    return W.sheet_inventory(read_table(spark, data_dir, "workbook_files"))


def validate_workbook_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check of each workbook; files missing a required column are
    listed in a quarantine table before any ingestion."""
    checked = W.header_check(read_table(spark, data_dir, "workbook_files"))
    out = shared_dir(spark, "workbook_check")
    checked.write.parquet(os.path.join(out, "checked"))
    stored = spark.read.parquet(os.path.join(out, "checked"))
    stored.filter(~F.col("ok")).write.parquet(os.path.join(out, "quarantine"))
    return stored


def merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the spreadsheet extracts that the registry lacks, each added once.

    Under the shared folder, ``registry`` holds the merged registry, ``unusable``
    the rows set apart with the columns at fault, and ``files`` what each file
    lacks; files without a required column are left out.
    """
    out = shared_dir(spark, "merged-extracts")
    files, registry = read_table(spark, data_dir, "workbook_files"), raw_records(spark, data_dir).select(*REGISTRY_COLUMNS)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(out, name))
        return spark.read.parquet(os.path.join(out, name))

    usable = written(W.header_check(files), "files").where("ok").select("path")
    rows = written(typed_rows(W.scan_workbooks(files.join(usable, "path", "left_semi")), registry.schema), "typed")
    written(rows.where(F.size("unusable") > 0).select("path", "row_number", "unusable"), "unusable")
    added = written(missing_records(registry, rows.where(F.size("unusable") == 0)), "added")
    written(registry.unionByName(added.drop("path", "row_number")), "registry")
    return added
