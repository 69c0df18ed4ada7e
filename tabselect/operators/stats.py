"""Exact order statistics computed from value counts.

A percentile over raw rows would hold every value of a group in one task.
Here values are first counted (a partial aggregate that collapses repeats
map-side).  The distinct values are then cut into narrow ranges; the rows in
each range are summed, and only within a range are values sorted.  So a column
whose values all differ is spread over as many tasks as it has ranges.

Interpolation is linear between order statistics at position
``p * (count - 1)``, the rule of the usual ``describe``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """``(group..., value, _n)`` over the rows of ``df``."""
    return df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_n"))


def value_range(value: Column, per_doubling: int = 4096) -> Column:
    """Number of the narrow range that a double lies in; never falls as the
    value rises.

    Each doubling of the magnitude has ``per_doubling`` ranges, so their number
    is bounded (about 17 million over all doubles) and needs no look at the data.
    """
    # The exponents of doubles lie within +-1,100; infinities go beyond the largest.
    steps = F.floor(F.least(F.log2(F.abs(value)), F.lit(1_100.0)) * per_doubling) + 1_200 * per_doubling
    return F.when(value == 0, F.lit(0)).when(value > 0, steps).otherwise(-steps).cast("bigint")


def with_running_counts(counts: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Adds ``_cum`` (rows with a value <= this one), ``_total`` and ``_mean``
    per group.  The groups' columns must hold no nulls, the values neither
    nulls nor NaN."""
    ranged = counts.withColumn("_range", value_range(F.col(value_col)))
    ranges = ranged.groupBy(*group_cols, "_range").agg(
        F.sum("_n").alias("_in_range"), F.sum(F.col(value_col) * F.col("_n")).alias("_sum")
    )
    group = Window.partitionBy(*group_cols)
    upto = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.select(
        *group_cols,
        "_range",
        (F.sum("_in_range").over(upto) - F.col("_in_range")).alias("_before"),
        F.sum("_in_range").over(group).alias("_total"),
        (F.sum("_sum").over(group) / F.sum("_in_range").over(group)).alias("_mean"),
    )
    within = Window.partitionBy(*group_cols, "_range").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(ranges, [*group_cols, "_range"])
        .withColumn("_cum", F.col("_before") + F.sum("_n").over(within))
        .drop("_range", "_before")
    )


def moment_aggs(value_col: str) -> list[Column]:
    """``count``, ``mean`` and sample ``std`` (null under two values) over a
    running-count table."""
    n = F.sum("_n")
    m2 = F.sum(F.col("_n") * (F.col(value_col) - F.col("_mean")) * (F.col(value_col) - F.col("_mean")))
    return [
        n.cast("bigint").alias("count"),
        F.first("_mean").alias("mean"),
        F.when(n >= 2, F.sqrt(m2 / (n - 1))).alias("std"),
    ]


def percentile_aggs(value_col: str, probs: dict[str, float]) -> list[Column]:
    """Aggregates, over a running-count table, of interpolated percentiles."""
    out = []
    v = F.col(value_col)
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_total") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        v_lo = F.min(F.when(F.col("_cum") > lo, v))
        v_hi = F.min(F.when(F.col("_cum") > hi, v))
        frac = F.max(pos - lo)
        value = F.when((v_lo == v_hi) | (frac == 0), v_lo).otherwise(v_lo + frac * (v_hi - v_lo))
        out.append(value.alias(name))
    return out


def long_numeric(df: DataFrame, columns: list[str], finite: bool = True) -> DataFrame:
    """``(column_name, value)`` for the usable values of numeric columns:
    non-null, non-NaN and, when ``finite``, not infinite."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value double")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    )
    long = df.select(pairs.alias("_p")).select("_p.column_name", "_p.value")
    cond = F.col("value").isNotNull() & ~F.isnan("value")
    if finite:
        cond = cond & (F.abs(F.col("value")) != F.lit(float("inf")))
    return long.filter(cond)
