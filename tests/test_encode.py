"""Indicator columns, and what is stored between the steps of preparation."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabselect.operators.clean import ROW_KEY
from tabselect.operators.encode import attribute_frame, onehot_block
from tabselect.plans import preparation
from tabselect.plans.common import raw_records, split_records
from tabselect.spec import REGISTRY


def test_indicators_take_one_lookup_per_row(spark, capsys):
    frame = spark.createDataFrame([("a",), ("c",), ("new",), (None,)], "value string")
    blocks = frame.select(onehot_block(F.col("value"), ["a", "b", "c"]).alias("block"))
    assert [row["block"] for row in blocks.collect()] == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0] * 3, [0.0] * 3]
    blocks.explain()
    assert "lambda" not in capsys.readouterr().out


def test_cleaned_rows_are_stored_by_column(spark, small_dir, capsys):
    split_records(spark, small_dir, columns=()).explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan and "OCUP" not in plan


def test_each_date_is_parsed_once_per_row(spark, small_dir, capsys):
    attribute_frame(raw_records(spark, small_dir), REGISTRY).select("ano_obito", "mes_obito", "ano_nascimento", "mes_nascimento").explain()
    assert capsys.readouterr().out.count("ddMMyyyy") == len(REGISTRY.dates)


def test_wide_expressions_are_compiled_in_parts(spark, small_dir):
    # The JVM never compiles methods of more than 8,000 bytes.
    attribute_frame(raw_records(spark, small_dir), REGISTRY)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_encoders_fitted_on_all_rows_store_no_row_key(spark, small_dir):
    assert ROW_KEY not in preparation._all_cleaned_frame(spark, small_dir).columns
