"""Estimated numbers of distinct values."""

from pyspark.sql import functions as F

from tabselect.operators.profile import approx_cardinality_profile, sketched_counts


def test_columns_are_estimated_without_multiplying_rows(spark):
    number = F.col("id") % 5_000
    table = spark.range(20_000).select(
        number.alias("whole"),
        F.when(number > 0, number.cast("double")).otherwise(F.lit(float("nan"))).alias("real"),
        F.when(number > 0, number.cast("string")).otherwise(F.lit("")).alias("text"),
        F.when(number % 2 == 0, F.lit(0.0)).when(number % 3 == 0, F.lit(-0.0)).alias("few"),
        F.lit(None).cast("string").alias("none"),
    )
    assert "Generate" not in sketched_counts(table)._jdf.queryExecution().toString()
    found = {row["column_name"]: row["distinct_estimate"] for row in approx_cardinality_profile(table).collect()}
    assert all(abs(found[name] - 5_000) <= 250 for name in ("whole", "real", "text"))
    assert found["none"] == 0
