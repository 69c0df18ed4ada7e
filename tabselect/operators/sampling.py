"""Exact stratified splits and samples without a full sort.

Each row gets a seeded hash of its row key.  Within a class, the rows with
the ``k`` smallest hashes are taken.  Instead of ranking every row (which
would shuffle and sort the whole table), the k-th smallest hash is located:

1. count rows per (class, 12-bit hash prefix) with a partial aggregate;
2. a running sum over that small table finds the prefix holding rank k;
3. only rows of those few prefixes are ranked, giving the hash threshold.

Membership is then a plain comparison ``hash <= threshold``, a projection
that needs no shuffle and does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabselect.operators.clean import ROW_KEY

# Hash prefixes used to locate a rank: 12 bits, 4,096 buckets per class.  Every
# task may send a count for each bucket of each class and seed.
PREFIX_HEX_DIGITS = 3
# Ranges of hashes within which sampled rows are numbered, each by one task.
NUMBERED_RANGES = 1_024


def seeded_hash(salt: str, seed: int, key: Column | None = None) -> Column:
    """MD5 of ``salt:seed:row_key`` as 32 hex digits."""
    key = F.col(ROW_KEY) if key is None else key
    return F.md5(F.concat_ws(":", F.lit(salt), F.lit(str(seed)), key))


def largest_remainder(total: int, sizes: dict[str, int]) -> dict[str, int]:
    """Share ``total`` over ``sizes`` in proportion, by largest remainder;
    equal remainders go to the smaller key."""
    whole = sum(sizes.values())
    if whole == 0:
        return {k: 0 for k in sizes}
    base = {k: (total * n) // whole for k, n in sizes.items()}
    rest = total - sum(base.values())
    order = sorted(sizes, key=lambda k: (-((total * sizes[k]) % whole), k))
    for k in order[:rest]:
        base[k] += 1
    return base


def split_quotas(sizes: dict[str, int], holdout_tenths: int = 3) -> dict[str, dict[str, int]]:
    """70/15/15 quotas per class.

    ``holdout = (3n + 9) div 10`` rows leave train (the held-out side rounds
    up), half of them (rounded down) go to validation and the rest to test.
    Train is shared over class sizes, then validation over each class's
    remainder; test takes what is left.
    """
    n = sum(sizes.values())
    holdout = (holdout_tenths * n + 9) // 10
    train_total = n - holdout
    val_total = holdout // 2
    train = largest_remainder(train_total, sizes)
    left = {k: sizes[k] - train[k] for k in sizes}
    val = largest_remainder(val_total, left)
    return {
        k: {"train": train[k], "val": val[k], "test": sizes[k] - train[k] - val[k]}
        for k in sizes
    }


def class_sizes(df: DataFrame, label: str, max_classes: int = 10_000) -> dict[str, int]:
    """Rows per class; the class table is small by construction."""
    rows = df.groupBy(label).count().limit(max_classes + 1).collect()
    if len(rows) > max_classes:
        raise ValueError(f"more than {max_classes} classes in {label}")
    return {r[label]: r["count"] for r in rows}


def rank_thresholds(
    spark: SparkSession,
    df: DataFrame,
    group_cols: list[str],
    hash_col: str,
    cuts: Iterable[tuple[tuple, str, int]],
) -> dict[tuple[tuple, str], str]:
    """Hash value of rank ``k`` (1-based, ascending) within each group.

    ``cuts`` holds ``(group_values, cut_name, k)``; a cut with ``k <= 0``
    has no threshold.  Returns ``{(group_values, cut_name): hash}``.
    """
    cuts = [(tuple(g), name, int(k)) for g, name, k in cuts if k > 0]
    if not cuts:
        return {}
    bucket = F.conv(F.substring(F.col(hash_col), 1, PREFIX_HEX_DIGITS), 16, 10).cast("int")
    keyed = df.select(*group_cols, F.col(hash_col), bucket.alias("_bucket"))
    counts = keyed.groupBy(*group_cols, "_bucket").agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_n").over(w))
    cut_schema = ", ".join(f"`{c}` string" for c in group_cols) + ", _cut string, _k bigint"
    cut_df = spark.createDataFrame(
        [tuple(str(v) for v in g) + (name, k) for g, name, k in cuts], cut_schema
    )
    cum_cast = cum.select(*[F.col(c).cast("string").alias(c) for c in group_cols], "_bucket", "_n", "_cum")
    located = (
        cum_cast.join(F.broadcast(cut_df), group_cols)
        .filter((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
        .select(*group_cols, "_cut", "_bucket", (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_need"))
    )
    located_rows = located.collect()
    if not located_rows:
        return {}
    loc_df = spark.createDataFrame(located_rows, located.schema)
    keyed_s = keyed.select(*[F.col(c).cast("string").alias(c) for c in group_cols], hash_col, "_bucket")
    ranked = (
        keyed_s.join(F.broadcast(loc_df), group_cols + ["_bucket"])
        .withColumn(
            "_rn",
            F.row_number().over(Window.partitionBy(*group_cols, "_cut").orderBy(hash_col)),
        )
        .filter(F.col("_rn") == F.col("_need"))
        .select(*group_cols, "_cut", hash_col)
    )
    out = {}
    for r in ranked.collect():
        out[(tuple(r[c] for c in group_cols), r["_cut"])] = r[hash_col]
    return out


def _member(label: str, hash_col: str, thresholds: dict[str, str | None]) -> Column:
    cond = F.lit(False)
    for cls, thr in thresholds.items():
        if thr is not None:
            cond = cond | ((F.col(label).cast("string") == F.lit(str(cls))) & (F.col(hash_col) <= F.lit(thr)))
    return cond


def stratified_split(
    spark: SparkSession,
    df: DataFrame,
    label: str,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Assign every row to ``train``, ``val`` or ``test`` with exact 70/15/15
    class quotas.  ``df`` must carry the row key.  A class of one row is an
    error, since it cannot be split while keeping class shares."""
    sizes = class_sizes(df, label)
    single = sorted(k for k, n in sizes.items() if n < 2)
    if single:
        raise ValueError(f"classes with a single row cannot be split: {', '.join(map(str, single))}")
    quotas = split_quotas(sizes)
    hashed = df.withColumn("_h", seeded_hash("split", seed))
    cuts = []
    for cls, q in quotas.items():
        cuts.append(((cls,), "train", q["train"]))
        cuts.append(((cls,), "val", q["train"] + q["val"]))
    thr = rank_thresholds(spark, hashed, [label], "_h", cuts)
    train_thr = {cls: thr.get(((cls,), "train")) for cls in quotas}
    val_thr = {cls: thr.get(((cls,), "val")) for cls in quotas}
    assigned = hashed.withColumn(
        split_col,
        F.when(_member(label, "_h", train_thr), F.lit("train"))
        .when(_member(label, "_h", val_thr), F.lit("val"))
        .otherwise(F.lit("test")),
    )
    return assigned.drop("_h")


def sample_quotas(sizes: dict[str, int], n: int | None) -> dict[str, int]:
    """Per-class sample sizes: ``n`` shared by largest remainder, or every
    row when ``n`` is unset, 0 or not below the total."""
    total = sum(sizes.values())
    if not n or n >= total:
        return dict(sizes)
    return largest_remainder(n, sizes)


def stratified_sample_flags(
    spark: SparkSession,
    train: DataFrame,
    label: str,
    seeds: list[int],
    n: int | None,
) -> tuple[DataFrame, dict[int, dict[str, int]]]:
    """Mark, for each seed, exactly the quota of rows per class.

    Returns ``(rows, quotas)`` where ``rows`` holds ``seed`` and the row
    columns for every sampled (seed, row) pair.  Rows are numbered once within
    their class, and each seed draws numbers, so the work grows with the rows and
    with the samples but not with their product.
    """
    sizes = class_sizes(train, label)
    quotas = {s: sample_quotas(sizes, n) for s in seeds}
    everything = not n or n >= sum(sizes.values())
    if everything:
        return train.withColumn("seed", F.explode(F.array(*[F.lit(int(s)).cast("bigint") for s in seeds]))), quotas
    classes = sorted(sizes, key=str)
    quota = sample_quotas(sizes, n)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed in batch["seed"]:
                rng = np.random.default_rng([seed, len(classes)])
                for place, cls in enumerate(classes):
                    yield pd.DataFrame({"seed": seed, "_class": place, "_number": rng.choice(sizes[cls], quota[cls], replace=False)})

    tasks = min(len(seeds), spark.sparkContext.defaultParallelism)
    drawn = spark.createDataFrame([(int(s),) for s in seeds], "seed bigint").repartition(tasks).mapInPandas(draw, "seed bigint, _class int, _number bigint")
    place = F.lit(None).cast("int")
    for i, cls in enumerate(classes):
        place = F.when(F.col(label).eqNullSafe(F.lit(cls)), F.lit(i)).otherwise(place)
    numbered = _numbered(spark, train.select(ROW_KEY, place.alias("_class")), len(classes))
    # Each row's seeds are found first, so that only sampled rows are copied with all their columns.
    same = F.col("n._class").eqNullSafe(F.col("d._class")) & F.col("n._number").eqNullSafe(F.col("d._number"))
    own = numbered.alias("n").join(drawn.alias("d"), same).select(F.col(ROW_KEY).alias("_key"), "seed")
    return train.join(own, F.col(ROW_KEY).eqNullSafe(F.col("_key"))).drop("_key"), quotas


def _numbered(spark: SparkSession, keys: DataFrame, n_classes: int) -> DataFrame:
    """Rows with their number within their class, from 0 in the order of a hash of their key.

    Numbers are given within narrow ranges of that hash, to which the count of all lower ranges is added.
    """
    ranged = keys.withColumn("_range", F.pmod(F.xxhash64(ROW_KEY), F.lit(NUMBERED_RANGES)).cast("int"))
    counts = ranged.groupBy("_class", "_range").count().collect()
    found = {(r["_class"], r["_range"]): r["count"] for r in counts}
    starts = [(c, *([0] + list(accumulate(found.get((c, i), 0) for i in range(NUMBERED_RANGES)))[:-1],)) for c in range(n_classes)]
    before = F.lit(None).cast("bigint")
    for c, own in starts:
        before = F.when(F.col("_class") == c, F.get(F.array(*[F.lit(v).cast("bigint") for v in own]), F.col("_range"))).otherwise(before)
    order = Window.partitionBy("_class", "_range").orderBy(ROW_KEY)
    return ranged.select(ROW_KEY, "_class", (before + F.row_number().over(order) - 1).alias("_number"))
