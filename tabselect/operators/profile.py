"""Profiles of a raw table: quality checks, statistics and distributions.

Every operator takes a DataFrame (and column lists) and returns a small
DataFrame.  Wide checks are one aggregate over all columns; per-value
checks share a long ``(column_name, value)`` form whose counts are combined
map-side, so a value holding a third of all rows costs no more than any
other.  Percentiles are exact, computed from value counts (see ``stats``).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabselect.functions import dmy_date, is_profile_sentinel, value_text
from tabselect.functions.text import value_text_of
from tabselect.operators.clean import row_digests
from tabselect.operators.stats import long_numeric, moment_aggs, percentile_aggs, value_counts, with_running_counts

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INF = float("inf")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_float(df, name) else c.isNull()


def text_long(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """``(keep..., column_name, value)`` with each value's canonical text
    (null for null and NaN)."""
    keep = keep or []
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), value_text(df, c).alias("value")) for c in columns])
    )
    return df.select(*keep, pairs.alias("_p")).select(*keep, "_p.column_name", "_p.value")


def text_counts(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """``(keep..., column_name, value, _n)``: rows per canonical text of each
    column (null for null and NaN).

    Values are counted in their own type, one pass for each type present, and
    only the distinct ones become text.
    """
    keep = keep or []
    by_type: dict[T.DataType, list[str]] = {}
    cells = {}
    for c in columns:
        kind = df.schema[c].dataType
        cells[c] = F.col(c)
        if isinstance(kind, (T.FloatType, T.DoubleType, T.DecimalType)):
            # One value for null and NaN, so that they share one count.
            kind, cells[c] = T.DoubleType(), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        by_type.setdefault(kind, []).append(c)
    held = [F.col(k).alias(f"_keep_{k}") for k in keep]
    parts = []
    for kind, names in by_type.items():
        long = df.select(*held, *[cells[c].alias(c) for c in names]).unpivot(
            [f"_keep_{k}" for k in keep], names, "column_name", "value"
        )
        counted = long.groupBy(*long.columns).agg(F.count("*").alias("_n"))
        parts.append(
            counted.select(
                *[F.col(f"_keep_{k}").alias(k) for k in keep],
                "column_name",
                value_text_of(F.col("value"), kind).alias("value"),
                "_n",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _percent(n: Column, total: Column) -> Column:
    return F.try_divide(n.cast("double") * F.lit(100.0), total.cast("double"))


def table_overview(df: DataFrame) -> DataFrame:
    """Rows, columns, numeric columns and other columns."""
    n_num = len(numeric_columns(df))
    return df.agg(F.count("*").alias("rows")).select(
        "rows",
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.lit(n_num).cast("int").alias("numeric_columns"),
        F.lit(len(df.columns) - n_num).cast("int").alias("other_columns"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN in a floating column); blank
    text is a value.  Largest first, ties by column name."""
    cols = df.columns
    wide = df.agg(F.count("*").alias("_rows"), *[F.count_if(_missing(df, c)).alias(c) for c in cols])
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("nulls")) for c in cols])
    )
    long = wide.select("_rows", pairs.alias("_p")).select("_p.column_name", "_p.nulls", "_rows")
    return long.select(
        "column_name", F.col("nulls").cast("bigint").alias("nulls"), _percent(F.col("nulls"), F.col("_rows")).alias("percent")
    ).orderBy(F.desc("nulls"), "column_name")


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, distinct_values)``: exact count of distinct non-null,
    non-NaN values, text compared exactly; every column has a row."""
    columns = columns or df.columns
    per_value = text_counts(df, columns).filter(F.col("value").isNotNull())
    counted = per_value.groupBy("column_name").agg(F.count("*").alias("distinct_values"))
    names = df.sparkSession.createDataFrame(
        [(c, df.schema[c].dataType.simpleString(), i) for i, c in enumerate(columns)],
        "column_name string, data_type string, _i int",
    )
    return (
        F.broadcast(names)
        .join(counted, "column_name", "left")
        .select("column_name", "data_type", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"), "_i")
    )


def cardinality_profile(df: DataFrame) -> DataFrame:
    """Type and exact distinct count of every column."""
    return distinct_counts(df).orderBy("_i").drop("_i")


def constant_columns(df: DataFrame, near: int = 3) -> DataFrame:
    """Columns with 0 or 1 distinct values (constant) or 2 to ``near``
    (near_constant)."""
    counts = distinct_counts(df)
    return (
        counts.filter(F.col("distinct_values") <= near)
        .select(
            "column_name",
            "distinct_values",
            F.when(F.col("distinct_values") <= 1, F.lit("constant")).otherwise(F.lit("near_constant")).alias("status"),
            "_i",
        )
        .orderBy("_i")
        .drop("_i")
    )


def infinity_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Values equal to +inf or -inf per numeric column."""
    columns = columns or numeric_columns(df)
    aggs = []
    for c in columns:
        if _is_float(df, c):
            aggs.append(F.count_if(F.abs(F.col(c)) == F.lit(INF)).alias(c))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(c))
    wide = df.agg(F.count("*").alias("_rows"), *aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("infinities")) for c in columns]))
    long = wide.select("_rows", pairs.alias("_p")).select("_p.column_name", "_p.infinities", "_rows")
    return long.select("column_name", "infinities", _percent(F.col("infinities"), F.col("_rows")).alias("percent"))


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Surplus copies of rows equal in every column (the first copy is not
    counted).  Rows are compared by their digests, map-side first."""
    per_row = df.select(*row_digests(df)).groupBy("_digest", "_digest2").agg(F.count("*").alias("_n"))
    return per_row.agg(
        F.sum("_n").alias("_rows"), F.count("*").alias("distinct_rows")
    ).select(
        (F.col("_rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        _percent(F.col("_rows") - F.col("distinct_rows"), F.col("_rows")).alias("percent"),
        F.col("distinct_rows").cast("bigint"),
    )


def rule_violations(df: DataFrame, age: str, birth: str, death: str, max_age: float = 120.0) -> DataFrame:
    """Counts of implausible records; a null comparison is no violation."""
    a = F.col(age).cast("double")
    a = F.when(~F.isnan(a), a)
    b = dmy_date(value_text(df, birth))
    d = dmy_date(value_text(df, death))
    rules = {
        "age_null": a.isNull(),
        "age_negative": a < 0,
        "age_above_120": a > max_age,
        "birth_after_death": b > d,
    }
    wide = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.coalesce(cond, F.lit(False))).alias(n) for n, cond in rules.items()])
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("violations")) for n in rules]))
    return wide.select("_rows", pairs.alias("_p")).select(
        "_p.rule", "_p.violations", _percent(F.col("_p.violations"), F.col("_rows")).alias("percent")
    )


def date_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per day-first date column: parsed rows, the rest, and the range,
    all from one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        d = dmy_date(value_text(df, c))
        aggs += [
            F.count(d).alias(f"v{i}"),
            F.count_if(d.isNull()).alias(f"n{i}"),
            F.min(d).alias(f"lo{i}"),
            F.max(d).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"v{i}").cast("bigint").alias("valid"),
                    F.col(f"n{i}").cast("bigint").alias("invalid_or_null"),
                    F.col(f"lo{i}").alias("min_date"),
                    F.col(f"hi{i}").alias("max_date"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(rows.alias("_p")).select("_p.*")


def sentinel_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Not-informed codes per column; columns without any give no row.

    Each distinct value is tested once and weighs as many rows as hold it."""
    columns = columns or df.columns
    flagged = F.coalesce(is_profile_sentinel(F.col("value")), F.lit(False))
    per_column = text_counts(df, columns).groupBy("column_name").agg(
        F.sum("_n").alias("_rows"), F.sum(F.when(flagged, F.col("_n")).otherwise(0)).alias("sentinels")
    )
    return per_column.filter(F.col("sentinels") > 0).select(
        "column_name", "sentinels", _percent(F.col("sentinels"), F.col("_rows")).alias("percent")
    )


def iqr_outliers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Tukey fences 1.5 IQR beyond the quartiles and the values beyond them."""
    long = long_numeric(df, columns)
    counts = value_counts(long, ["column_name"], "value")
    running = with_running_counts(counts, ["column_name"], "value")
    quart = running.groupBy("column_name").agg(*percentile_aggs("value", {"q1": 0.25, "q3": 0.75}))
    fences = quart.select(
        "column_name", "q1", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    beyond = counts.join(F.broadcast(fences), "column_name").groupBy("column_name").agg(
        F.sum(F.when(F.col("value") < F.col("lower_fence"), F.col("_n")).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("value") > F.col("upper_fence"), F.col("_n")).otherwise(0)).alias("above"),
    )
    rows = F.lit(df.count())
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _i int")
    out = F.broadcast(names).join(fences, "column_name", "left").join(beyond, "column_name", "left")
    return out.select(
        "column_name", "q1", "q3", "lower_fence", "upper_fence",
        F.coalesce("below", F.lit(0)).cast("bigint").alias("below"),
        F.coalesce("above", F.lit(0)).cast("bigint").alias("above"),
        (F.coalesce("below", F.lit(0)) + F.coalesce("above", F.lit(0))).cast("bigint").alias("total"),
        _percent(F.coalesce("below", F.lit(0)) + F.coalesce("above", F.lit(0)), rows).alias("percent"),
        "_i",
    ).orderBy("_i").drop("_i")


def _counts_running(long: DataFrame, group_cols: list[str]) -> DataFrame:
    return with_running_counts(value_counts(long, group_cols, "value"), group_cols, "value")


def _order_by_list(df: DataFrame, key: str, names: list[str]) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col(key))
    return df.orderBy(order)


def numeric_summary(df: DataFrame, columns: list[str], probs: dict[str, float], finite: bool) -> DataFrame:
    """count, mean, sample std, min, max and percentiles per numeric column,
    over non-null, non-NaN values (finite ones only when ``finite``)."""
    long = long_numeric(df, columns, finite=finite)
    running = _counts_running(long, ["column_name"])
    stats = running.groupBy("column_name").agg(
        *moment_aggs("value"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *percentile_aggs("value", probs),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _i int")
    return F.broadcast(names).join(stats, "column_name", "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    )


def missing_share(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, missing_percent)``: null (or NaN) rows over all rows."""
    wide = df.agg(F.count("*").alias("_rows"), *[F.count_if(_missing(df, c)).alias(c) for c in columns])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("_m")) for c in columns]))
    return wide.select("_rows", pairs.alias("_p")).select(
        "_p.column_name", _percent(F.col("_p._m"), F.col("_rows")).alias("missing_percent")
    )


def numeric_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Numeric describe with tail percentiles, IQR and missing share."""
    columns = columns or numeric_columns(df)
    probs = {"p01": 0.01, "p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}
    stats = numeric_summary(df, columns, probs, finite=True)
    out = stats.join(F.broadcast(missing_share(df, columns)), "column_name").select(
        "column_name", "count", "mean", "std", "min", *probs.keys(), "max",
        (F.col("p75") - F.col("p25")).alias("iqr"), "missing_percent", "_i",
    )
    return out.orderBy("_i").drop("_i")


def text_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column over non-null values: count, distinct, most frequent
    value (ties to the smaller text) and its count."""
    per_value = text_counts(df, columns).filter(F.col("value").isNotNull())
    stats = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("count"),
        F.count("*").cast("bigint").alias("distinct"),
        F.min_by("value", F.struct(-F.col("_n"), F.col("value"))).alias("top"),
        F.max("_n").cast("bigint").alias("top_count"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _i int")
    return F.broadcast(names).join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
        "top", "top_count", "_i",
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Describe every column: statistics for numeric ones (infinities
    included), distinct count and mode for the rest."""
    num = numeric_columns(df)
    txt = [c for c in df.columns if c not in set(num)]
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("bigint")
    parts = []
    if num:
        n = numeric_summary(df, num, {"p25": 0.25, "p50": 0.5, "p75": 0.75}, finite=False)
        parts.append(
            n.select(
                "column_name", F.lit("numeric").alias("kind"), "count", "mean", "std", "min", "p25", "p50", "p75", "max",
                null_l.alias("distinct"), F.lit(None).cast("string").alias("top"), null_l.alias("top_count"),
            )
        )
    if txt:
        t = text_summary(df, txt)
        parts.append(
            t.select(
                "column_name", F.lit("text").alias("kind"), "count",
                *[null_d.alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
                "distinct", "top", F.col("top_count").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _order_by_list(out, "column_name", df.columns)


def categorical_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct count (nulls excluded, exact text) and missing share of text
    columns."""
    columns = columns or text_columns(df)
    counts = distinct_counts(df, columns)
    return (
        counts.join(F.broadcast(missing_share(df, columns)), "column_name")
        .select("column_name", "distinct_values", "missing_percent", "_i")
        .orderBy("_i")
        .drop("_i")
    )


def _bin_of(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 1..bins holding x with lower <= x < upper (last bin closed),
    consistent with the edges ``lower``/``upper`` below."""
    w = (hi - lo) / F.lit(float(bins))
    b0 = F.least(F.lit(bins), F.greatest(F.lit(1), (F.floor((x - lo) / w) + 1).cast("int")))
    lower = lo + (b0 - 1).cast("double") * w
    upper = F.when(b0 == bins, hi).otherwise(lo + b0.cast("double") * w)
    return (
        F.when(hi == lo, F.lit(1))
        .when((x < lower) & (b0 > 1), b0 - 1)
        .when((x >= upper) & (b0 < bins), b0 + 1)
        .otherwise(b0)
    )


def _bin_edges(lo: Column, hi: Column, b: Column, bins: int) -> tuple[Column, Column]:
    w = (hi - lo) / F.lit(float(bins))
    lower = F.when(hi == lo, lo).otherwise(lo + (b - 1).cast("double") * w)
    upper = F.when((hi == lo) | (b == bins), hi).otherwise(lo + b.cast("double") * w)
    return lower, upper


def histogram(df: DataFrame, columns: list[str] | None = None, bins: int = 40) -> DataFrame:
    """Equal-width histogram of each numeric column over its finite values;
    empty bins included, a constant column gives one bin."""
    columns = columns or numeric_columns(df)
    long = long_numeric(df, columns, finite=True)
    ranges = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    # One row for each column is broadcast, so bins are counted before any shuffle.
    binned = (
        long.join(F.broadcast(ranges), "column_name")
        .groupBy("column_name", _bin_of(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"))
        .agg(F.count("*").alias("rows"))
    )
    grid = ranges.withColumn(
        "bin", F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins))))
    )
    lower, upper = _bin_edges(F.col("lo"), F.col("hi"), F.col("bin"), bins)
    return (
        grid.join(binned, ["column_name", "bin"], "left")
        .select(
            "column_name", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def class_density(df: DataFrame, value: str, label: str, bins: int = 40) -> DataFrame:
    """Per-label histogram on bins shared by all labels, each label scaled
    to area one (rows / (bin width * label rows))."""
    v = F.col(value).cast("double")
    rows = df.filter(_finite(v) & F.col(label).isNotNull()).select(F.col(label).alias("label"), v.alias("value"))
    rng = rows.agg(F.min("value").alias("lo"), F.max("value").alias("hi")).first()
    schema = "label string, bin int, lower double, upper double, rows bigint, density double"
    if rng["lo"] is None:
        return df.sparkSession.createDataFrame([], schema)
    lo, hi = F.lit(float(rng["lo"])), F.lit(float(rng["hi"]))
    binned = rows.groupBy("label", _bin_of(F.col("value"), lo, hi, bins).alias("bin")).agg(F.count("*").alias("rows"))
    per_label = binned.groupBy("label").agg(F.sum("rows").alias("_label_rows"))
    n_bins = 1 if rng["lo"] == rng["hi"] else bins
    grid = per_label.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(n_bins))))
    lower, upper = _bin_edges(lo, hi, F.col("bin"), bins)
    width = (hi - lo) / F.lit(float(bins))
    n = F.coalesce(F.col("rows"), F.lit(0))
    return grid.join(binned, ["label", "bin"], "left").select(
        "label", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"), n.cast("bigint").alias("rows"),
        F.try_divide(n.cast("double"), width * F.col("_label_rows")).alias("density"),
    )


def _grouped_values(df: DataFrame, value: str, label: str, finite: bool = True) -> DataFrame:
    """``(grp, value)``: every usable value under ``all`` and under its raw
    non-null label."""
    v = F.col(value).cast("double")
    ok = _finite(v) if finite else (v.isNotNull() & ~F.isnan(v))
    usable = df.filter(ok).select(F.col(label).alias("_label"), v.alias("value"))
    groups = F.when(
        F.col("_label").isNull(), F.array(F.lit("all"))
    ).otherwise(F.array(F.lit("all"), F.col("_label")))
    return usable.select(F.explode(groups).alias("grp"), "value")


def kernel_density(df: DataFrame, value: str, label: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density (bandwidth ``s * n^(-1/5)``) on a grid of
    ``points`` from each group's min to max; groups ``all`` and each label.

    Values are counted first, so the work is distinct values times grid
    points, whatever the number of rows.
    """
    counts = value_counts(_grouped_values(df, value, label), ["grp"], "value")
    running = with_running_counts(counts, ["grp"], "value")
    stats = running.groupBy("grp").agg(*moment_aggs("value"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.filter((F.col("count") >= 2) & (F.col("std") > 0)).withColumn(
        "h", F.col("std") * F.pow(F.col("count").cast("double"), F.lit(-0.2))
    )
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    terms = (
        counts.join(F.broadcast(stats.select("grp", "count", "lo", "hi", "h")), "grp")
        .select("grp", "value", "_n", "count", "lo", "hi", "h", grid.alias("k"))
        .withColumn("x", F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1)))
        .withColumn("_z", (F.col("x") - F.col("value")) / F.col("h"))
    )
    norm = F.col("count") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return terms.groupBy("grp", "k", "x").agg(
        F.sum(F.col("_n") * F.exp(-0.5 * F.col("_z") * F.col("_z")) / norm).alias("density")
    ).select("grp", F.col("k").cast("int"), "x", "density")


def box_summary(df: DataFrame, columns: list[str], value: str, label: str) -> DataFrame:
    """Quartiles, whiskers (most extreme values inside the 1.5 IQR fences)
    and outlier counts: each column over all rows, and ``value`` per label."""
    by_column = long_numeric(df, columns, finite=True).select("column_name", F.lit("all").alias("grp"), "value")
    v = F.col(value).cast("double")
    by_label = df.filter(_finite(v) & F.col(label).isNotNull()).select(
        F.lit(value).alias("column_name"), F.col(label).alias("grp"), v.alias("value")
    )
    long = by_column.unionByName(by_label)
    counts = value_counts(long, ["column_name", "grp"], "value")
    running = with_running_counts(counts, ["column_name", "grp"], "value")
    quart = running.groupBy("column_name", "grp").agg(*percentile_aggs("value", {"q1": 0.25, "median": 0.5, "q3": 0.75}))
    fenced = quart.withColumns(
        {"_lf": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")), "_uf": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))}
    )
    whiskers = counts.join(fenced, ["column_name", "grp"]).groupBy("column_name", "grp", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= F.col("_lf"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_uf"), F.col("value"))).alias("whisker_high"),
        F.sum(F.when((F.col("value") < F.col("_lf")) | (F.col("value") > F.col("_uf")), F.col("_n")).otherwise(0)).alias("outliers"),
    )
    return whiskers.select(
        "column_name", "grp", "q1", "median", "q3", "whisker_low", "whisker_high", F.col("outliers").cast("bigint")
    )


def year_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per year of each day-first date column; unparsed dates left out."""
    years = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.year(dmy_date(value_text(df, c))).alias("year")) for c in columns])
    )
    long = df.select(years.alias("_p")).select("_p.column_name", "_p.year").filter(F.col("year").isNotNull())
    return long.groupBy("column_name", "year").agg(F.count("*").cast("bigint").alias("rows")).select(
        "column_name", F.col("year").cast("int"), "rows"
    )


def describe_by_class(df: DataFrame, value: str, label: str) -> DataFrame:
    """Per non-null label, over non-null non-NaN values: count, mean, sample
    std, min, percentiles 10 to 90 and max."""
    v = F.col(value).cast("double")
    rows = df.filter(v.isNotNull() & ~F.isnan(v) & F.col(label).isNotNull()).select(
        F.col(label).alias("label"), v.alias("value")
    )
    running = _counts_running(rows, ["label"])
    probs = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    return running.groupBy("label").agg(
        *moment_aggs("value"), F.min("value").alias("min"), *percentile_aggs("value", probs), F.max("value").alias("max")
    ).select("label", "count", "mean", "std", "min", *probs.keys(), "max")


def _value_label_counts(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    return text_counts(df, columns, keep=[label]).filter(F.col("value").isNotNull())


def class_crosstab(df: DataFrame, columns: list[str], label: str, classes: tuple[str, ...], top: int = 20) -> DataFrame:
    """For the ``top`` values of each column by row count (null labels
    included; ties to the smaller text): the percentage of each class among
    the value's rows with a non-null label."""
    counts = _value_label_counts(df, columns, label)
    labelled = F.when(F.col(label).isNotNull(), F.col("_n")).otherwise(0)
    aggs = [F.sum("_n").alias("total"), F.sum(labelled).alias("_labelled")]
    aggs += [F.sum(F.when(F.col(label) == F.lit(c), F.col("_n")).otherwise(0)).alias(f"_c_{c}") for c in classes]
    per_value = counts.groupBy("column_name", "value").agg(*aggs)
    w = Window.partitionBy("column_name").orderBy(F.desc("total"), F.asc("value"))
    ranked = per_value.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= top)
    pct = [
        F.coalesce(_percent(F.col(f"_c_{c}"), F.col("_labelled")), F.lit(0.0)).alias(f"pct_{c}") for c in classes
    ]
    return ranked.select("column_name", "value", F.col("total").cast("bigint"), *pct)


def class_composition(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Class shares within every value of each column, zero cells included;
    rows with a null value or null label are left out."""
    labelled = df.filter(F.col(label).isNotNull())
    counts = _value_label_counts(labelled, columns, label).withColumnRenamed(label, "label")
    totals = counts.groupBy("column_name", "value").agg(F.sum("_n").alias("_total"))
    names = F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    cells = totals.join(labelled.select(F.col(label).alias("label")).distinct().select(names, "label"), "column_name")
    rows = F.coalesce("_n", F.lit(0))
    return cells.join(counts, ["column_name", "value", "label"], "left").select(
        "column_name", "value", "label", rows.cast("bigint").alias("rows"), _percent(rows, F.col("_total")).alias("percent")
    )


def label_leakage(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """How far each column alone gives away the label.

    Per column: ``rows`` with a value, ``n_values``, ``hits``, ``hit_rate`` and
    ``base_rate``, the share of the most frequent label.  A row is a hit if its
    label is the single most frequent one among the *other* rows of its value, so
    a column of different values scores nothing.
    """
    counts = _value_label_counts(df, columns, label)
    # Only a value's leading label can hit, and only if it leads without the row itself.
    most = F.sort_array(F.collect_list("_n"), asc=False)
    first, second = F.get(most, F.lit(0)), F.coalesce(F.get(most, F.lit(1)), F.lit(0))
    values = counts.groupBy("column_name", "value").agg(F.when(first - 1 > second, first).otherwise(0).alias("hits"))
    hits = values.groupBy("column_name").agg(F.count("*").alias("n_values"), F.sum("hits").alias("hits"))
    labels = counts.groupBy("column_name", label).agg(F.sum("_n").alias("_n"))
    totals = labels.groupBy("column_name").agg(F.sum("_n").alias("rows"), F.max("_n").alias("_most"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    found = names.join(totals, "column_name", "left").join(hits, "column_name", "left").fillna(0, ["rows", "n_values", "hits"])
    return found.select(
        "column_name", "rows", "n_values", "hits",
        F.try_divide("hits", "rows").alias("hit_rate"), F.try_divide("_most", "rows").alias("base_rate"),
    )


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Count, percent and running percent per raw label (null is a class),
    largest first, ties by label, null last.  The window runs over the
    small per-label table, not over rows."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count("*").alias("rows"))
    order = [F.desc("rows"), F.asc_nulls_last("label")]
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    running = F.sum("rows").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return counts.select(
        "label", F.col("rows").cast("bigint"), _percent(F.col("rows"), total).alias("percent"),
        _percent(running, total).alias("cumulative_percent"),
    ).orderBy(*order)


def top_values(df: DataFrame, columns: list[str] | None = None, k: int = 15) -> DataFrame:
    """The ``k`` most frequent values of each column (null and NaN as one
    value shown as null), ties by text ascending with null last."""
    columns = columns or df.columns
    counts = text_counts(df, columns).withColumnRenamed("_n", "rows")
    total = df.count()
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc_nulls_last("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "column_name", F.col("rank").cast("int"), "value", F.col("rows").cast("bigint"),
        _percent(F.col("rows"), F.lit(total)).alias("percent"),
    )


def sketched_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row with each column's estimated number of distinct non-null, non-NaN values.

    Values are hashed in their own type and each column has a sketch of its own,
    so rows are neither turned into text nor multiplied.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return df.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(~_missing(df, c), F.xxhash64(c)), registers)).alias(c) for c in df.columns
    ])


def approx_cardinality_profile(df: DataFrame, rsd: float = 0.01, exact_below: int = 2_000) -> DataFrame:
    """Distinct-count estimates by HyperLogLog; columns whose estimate is
    small are then counted exactly (cheap, as they have few values)."""
    cols = df.columns
    estimates = sketched_counts(df, rsd).first().asDict()
    small = [c for c in cols if estimates[c] <= exact_below]
    exact = {}
    if small:
        exact = {r["column_name"]: r["distinct_values"] for r in distinct_counts(df, small).collect()}
    rows = [
        (c, df.schema[c].dataType.simpleString(), float(exact.get(c, estimates[c])))
        for c in cols
    ]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, distinct_estimate double")


def approx_numeric_profile(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Exact counts and approximate percentiles (rank error at most
    ``1/accuracy`` of the count) over finite values, without sorting."""
    columns = columns or numeric_columns(df)
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    names = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]
    long = long_numeric(df, columns, finite=True)
    stats = long.groupBy("column_name").agg(
        F.count("*").alias("count"), F.percentile_approx("value", probs, accuracy).alias("_p")
    )
    base = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _i int")
    out = F.broadcast(base).join(stats, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        *[F.col("_p")[i].alias(n) for i, n in enumerate(names)], "_i",
    ).orderBy("_i").drop("_i")


def approx_top_values(df: DataFrame, columns: list[str], min_share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Values holding at least ``min_share`` of a column's non-null rows.

    A frequent-items pass with bounded memory per task finds candidates
    (every value above ``support`` is among them); one filtered pass then
    counts the candidates exactly, so estimates carry no error.
    """
    spark = df.sparkSession
    candidates: dict[str, list[str]] = {}
    for c in columns:
        texts = df.select(value_text(df, c).alias("v")).filter(F.col("v").isNotNull())
        items = texts.stat.freqItems(["v"], support).first()[0]
        candidates[c] = [x for x in items if x is not None]
    cand_rows = [(c, v) for c, vs in candidates.items() for v in vs]
    if not cand_rows:
        return spark.createDataFrame([], "column_name string, value string, rows_estimate bigint")
    cand = spark.createDataFrame(cand_rows, "column_name string, value string")
    long = text_long(df, columns).filter(F.col("value").isNotNull())
    nonnull = long.groupBy("column_name").agg(F.count("*").alias("_nonnull"))
    hits = long.join(F.broadcast(cand), ["column_name", "value"]).groupBy("column_name", "value").agg(
        F.count("*").alias("rows_estimate")
    )
    return (
        hits.join(F.broadcast(nonnull), "column_name")
        .filter(F.col("rows_estimate") >= F.lit(min_share) * F.col("_nonnull"))
        .select("column_name", "value", F.col("rows_estimate").cast("bigint"))
    )
