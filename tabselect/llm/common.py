"""Helpers that several operators of this subpackage share."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabselect.session import ship_package, stored


def word_table(characters: str) -> bytes:
    """For ``bytes.translate``: lower-cases A to Z and blanks other ASCII characters than these.

    Bytes from 128 on stay, so characters beyond ASCII do.
    """
    return bytes(b if b >= 128 or chr(b).lower() in characters else 32 for b in bytes(range(256)).lower())


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that what is worked out for each takes little memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def sampled(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the rows, those with the lowest hashes.

    A cut well above the hash that is expected to be the last one leaves few
    rows to sort, however many there are.
    """
    order = F.xxhash64(*rows.columns)
    share = min(1.0, (2 * most + 1000) / max(1, rows.count()))
    cut = min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))
    return rows.where(order <= cut).orderBy(order).limit(most)


def sampled_by(rows: DataFrame, by: str, most: int) -> DataFrame:
    """At most ``most`` rows for each value of ``by``, those with the lowest hashes.

    As in ``sampled``, a cut leaves few rows of each value to sort.
    """
    order = F.xxhash64(*rows.columns)
    share = rows.groupBy(by).agg((F.lit(2.0 * most + 1000) / F.count("*")).alias("share"))
    place = F.row_number().over(Window.partitionBy(by).orderBy("order"))
    near = rows.withColumn("order", order).join(F.broadcast(share), by).where(F.col("order") / 2.0**64 + 0.5 <= F.col("share"))
    return near.withColumn("place", place).where(F.col("place") <= most).select(*rows.columns)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of each node of the links ``a``, ``b``: the smallest
    node that links lead to.

    Alternates between hanging a node's larger neighbours and its smaller ones
    on the smallest, until only stars are left.  The steps grow with the
    logarithm of the longest path, and each one's result is stored.
    """
    edges, before = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")), None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        edges = stored(_hang(_hang(both, larger=True), larger=False), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38)"))).first()
        if now == before:
            roots = edges.select(F.col("root").alias("node"), "root")
            return edges.union(roots).distinct()
        before = now


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    node, other = edges.columns
    smallest = edges.groupBy(node).agg(F.min(other).alias("least"))
    joined = edges.join(smallest.select(node, F.least(node, "least").alias("least")), node)
    moved = joined.where(F.col(other) > F.col(node)) if larger else joined
    hung = moved.select(F.col(other).alias("node"), F.col("least").alias("root"))
    if not larger:
        hung = hung.union(joined.select(node, "least"))
    return hung.where("node <> root").distinct()


def by_length(vectors: DataFrame, search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All that ``search`` finds among the rows whose ``vector`` has the same length, for each length.

    A length that a single row has is left out, as that row has no neighbour.
    """
    length = F.size("vector")
    sizes = vectors.where("vec_id is not null").groupBy(length.alias("length")).count().where("length > 0 and count > 1").collect()
    parts = [vectors.where(length == row["length"]) for row in sizes] or [vectors.where("false")]
    return functools.reduce(DataFrame.union, map(search, parts))


def distinct_vectors(vectors: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The usable rows of ``vec_id`` and ``vector``, and their distinct vectors.

    A row is usable if it has an id and its vector is not empty and has no
    null.  For each distinct vector, ``members`` holds its
    ``most`` smallest ids in order and ``class_id`` the first: no search for
    fewer neighbours than that returns another copy, as ties go to the smaller
    id.
    """
    ship_package(vectors.sparkSession)
    whole = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", F.isnull)
    usable = vectors.where(whole)
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    first = usable.distinct().withColumn("place", place).where(F.col("place") <= most)
    members = F.sort_array(F.collect_list("vec_id"))
    classes = first.groupBy("vector").agg(members.alias("members"))
    return usable, stored(classes.select(F.get("members", F.lit(0)).alias("class_id"), "members", "vector"), "vectors")
