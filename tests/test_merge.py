"""Merging extracts into a small registry; all records are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabselect.operators.merge import missing_records, typed_cell, typed_rows
from tabselect.operators.profile import label_leakage

NAN = float("nan")


def test_typed_cells(spark):
    whole = {
        "2": 2, " 2.0\t": 2, "+1e3": 1000, "1.50e1": 15, "-0.0": 0, "120e-1": 12, "9223372036854775807": 2**63 - 1,
        "9007199254740993": 2**53 + 1, "5.": 5, "": None, "  ": None, None: None,
    }
    unusable = ["9223372036854775808", "1.5", "1.25e1", "12e-1", "1e-400", "x", "1 2", ".", "e5", "NaN", "0x10", "1d", "2.00000000000000000000000001"]
    df = spark.createDataFrame([(t,) for t in [*whole, *unusable]], "t string")
    value, bad = typed_cell(F.col("t"), T.LongType())
    found = {r["t"]: (r["v"], r["bad"]) for r in df.select("t", value.alias("v"), bad.alias("bad")).collect()}
    assert found == {t: (v, False) for t, v in whole.items()} | {t: (None, True) for t in unusable}

    real = {"1.5": 1.5, " .5e1 ": 5.0, "-7": -7.0, "1e-400": 0.0, "": None, None: None}
    unusable = ["1e999", "Infinity", "NaN", "1,5", "1.5f"]
    df = spark.createDataFrame([(t,) for t in [*real, *unusable]], "t string")
    value, bad = typed_cell(F.col("t"), T.DoubleType())
    found = {r["t"]: (r["v"], r["bad"]) for r in df.select("t", value.alias("v"), bad.alias("bad")).collect()}
    assert found == {t: (v, False) for t, v in real.items()} | {t: (None, True) for t in unusable}


def test_each_missing_record_is_added_once(spark):
    registry = spark.createDataFrame([(1, 1.0, "a"), (1, 1.0, "a"), (2, NAN, None), (3, -0.0, "c")], "code bigint, age double, name string")
    rows = [
        ("f2", 2, "1", "1.0", "a"), ("f2", 3, "2", "", None), ("f2", 4, "3", "0", "c"),  # held already
        ("f2", 5, "4", "5", "d"), ("f1", 9, "4.0", " 5 ", "d"), ("f1", 10, "4", "5", "d"),  # equal to each other
        ("f1", 11, "4", "5", "D"), ("f1", 12, "4", "5", "d "), ("f1", 13, None, None, None),
        ("f1", 14, "4.5", "old", "e"),
    ]
    extracts = spark.createDataFrame(rows, "path string, row_number int, code string, age string, name string")
    typed = typed_rows(extracts, registry.schema)
    assert [tuple(r) for r in typed.where("size(unusable) > 0").select("row_number", "unusable").collect()] == [(14, ["code", "age"])]
    usable = typed.where("size(unusable) = 0")
    added = missing_records(registry, usable)
    assert sorted(map(tuple, added.collect()), key=lambda r: r[1]) == [
        ("f1", 9, 4, 5.0, "d"), ("f1", 11, 4, 5.0, "D"), ("f1", 12, 4, 5.0, "d "), ("f1", 13, None, None, None),
    ]
    merged = registry.unionByName(added.drop("path", "row_number"))
    assert missing_records(merged, usable).count() == 0


def test_leakage_counts_other_rows_only(spark):
    rows = [("a", 1.0, "C53")] * 3 + [("a", 2.0, "C54"), ("b", 3.0, "C53"), ("b", 4.0, "C53"), ("b", 5.0, "C54"), (None, NAN, "C55")]
    df = spark.createDataFrame([(*r, None) for r in rows], "t string, x double, label string, empty int")
    found = {r["column_name"]: tuple(r)[1:] for r in label_leakage(df, ["t", "x", "empty"], "label").collect()}
    assert found == {"t": (7, 2, 3, 3 / 7, 5 / 7), "x": (7, 5, 3, 3 / 7, 5 / 7), "empty": (0, 0, 0, None, None)}
