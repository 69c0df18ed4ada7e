"""Copies of rows, compared over all columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabselect.operators.clean import dedup_rows
from tabselect.operators.profile import duplicate_profile

ROWS = [
    ("a", None, 1.0), (None, "a", 1.0), ("a", None, 1.0), ("a", "", 1.0), ("", "a", 1.0), (None, None, None), (None, None, None),
    ("n", "n", float("nan")), ("n", "n", float("nan")), ("z", "z", 0.0), ("z", "z", -0.0), ("a", None, None),
]


def _table(spark, tmp_path):
    """The rows above among 70,000 different ones and a copy of each of these, in several files."""
    many = spark.range(70_000).select(F.col("id").cast("string").alias("x"), F.lit("y").alias("y"), F.rand(1).alias("z"))
    own = spark.createDataFrame(ROWS, "x string, y string, z double")
    many.coalesce(1).write.parquet(str(tmp_path / "many"))
    many = spark.read.parquet(str(tmp_path / "many"))
    many.union(own).union(many.orderBy("z")).coalesce(3).write.parquet(str(tmp_path / "table"))
    return spark.read.parquet(str(tmp_path / "table"))


def test_one_copy_of_each_row_stays(spark, tmp_path):
    table = _table(spark, tmp_path)
    found = dedup_rows(table)
    expected = table.dropDuplicates()
    assert found.count() == expected.count() == 70_008
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
    assert dedup_rows(table.where("x = 'a'")).count() == 3


def test_whole_rows_are_not_shuffled_to_find_copies(spark, tmp_path, capsys):
    table = _table(spark, tmp_path)
    dedup_rows(table).explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan
    duplicate_profile(table).explain()
    assert "hashpartitioning(x" not in capsys.readouterr().out


def test_surplus_copies_are_counted(spark, tmp_path):
    assert duplicate_profile(_table(spark, tmp_path)).first()[:1] == (70_004,)
