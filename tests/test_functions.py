"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tabselect.functions import code_group, dmy_date, flag_value, normalize_category, ymd_date


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def _apply(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr.alias("out")).collect()]


def test_dmy_dates(spark):
    df = _one_column(spark, ["01012020", "1012020", "1012020.0", "31022020", "010120201", None, "", "05-06-2019", "01011600"])
    out = _apply(df, dmy_date(F.col("v")))
    assert out == [
        dt.date(2020, 1, 1),
        dt.date(2020, 1, 1),
        dt.date(2020, 1, 1),
        None,
        None,
        None,
        None,
        dt.date(2019, 6, 5),
        None,
    ]


def test_ymd_dates(spark):
    df = _one_column(spark, ["20200131", "20200131.0", "2020013", "2020-01-31", "20201341", None])
    out = _apply(df, ymd_date(F.col("v")))
    assert out == [dt.date(2020, 1, 31), dt.date(2020, 1, 31), None, None, None, None]


def test_normalize_category(spark):
    df = _one_column(spark, [" 1.0 ", "9", "99", "nan", "None", "<NA>", "", None, "Casado", "9.0"])
    out = _apply(df, normalize_category(F.col("v")))
    assert out == ["1", "IGNORADO", "IGNORADO", "IGNORADO", "IGNORADO", "IGNORADO", "IGNORADO", "IGNORADO", "Casado", "IGNORADO"]


def test_month_keeps_nine(spark):
    df = _one_column(spark, ["9", "99", "12"])
    out = _apply(df, normalize_category(F.col("v"), exempt=("9",)))
    assert out == ["9", "IGNORADO", "12"]


def test_flag_value(spark):
    df = _one_column(spark, ["S", " n ", "2", "1.5", "x", None, ""])
    out = _apply(df, flag_value(F.col("v")))
    assert out == [1.0, 0.0, 2.0, 1.5, 0.0, 0.0, 0.0]


def test_code_group(spark):
    df = _one_column(spark, ["223505", "22-35.0", "9999", "", None, "99123", "7"])
    out = _apply(df, code_group(F.col("v")))
    assert out == ["22", "22", "IGNORADO", "IGNORADO", "IGNORADO", "IGNORADO", "7"]
