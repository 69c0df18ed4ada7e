"""Exact top-k search by inner product with a vector-approximation file.

Each component is kept as a coarse cell of one byte.  A scan of the cells gives
bounds for every score; exact vectors are read only for the candidates that the
bounds leave, the most promising first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabselect.llm.common import by_length, distinct_vectors, stored

_QUERIES_AT_ONCE = 1024
_VECTORS_AT_ONCE = 8192


def top_k(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The ``k`` rows of highest inner product for each row that ``queries`` holds for.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; other
    columns are ignored.  A row with a null, an empty vector or a null component
    takes no part, and only vectors of the query's length are compared with
    it.  Rows of the query's own id are no candidates, and an id counts once for each vector it has.
    Ties go to the smaller ``vec_id``; with fewer candidates, all are returned.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.  The sum of
    absolute products must fit in 53 bits.
    """
    whole = vectors.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"))
    return by_length(whole, lambda alike: _top_k(alike, queries, k))


def _top_k(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    usable, classes = distinct_vectors(vectors, k + 1)
    wanted = stored(usable.where(queries).select(F.col("vec_id").alias("query_id"), "vector").distinct(), "queries")
    largest, size = classes.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.count("*")).first()
    shift = max(0, int(largest or 0).bit_length() - 7)
    blocks = -(-size // _VECTORS_AT_ONCE) or 1
    cells = stored(
        classes.select(
            F.pmod(F.xxhash64("class_id"), F.lit(blocks)).alias("block"),
            F.struct("class_id", F.transform("vector", lambda x: F.shiftright(x, shift).cast("tinyint")).alias("cells")).alias("row"),
        )
        .groupBy("block")
        .agg(F.collect_list("row").alias("rows")),
        "cells",
    )

    # The query's own vector may be among the best, so one bound more is kept.
    lows = _scan(cells, wanted.withColumn("least", F.lit(None).cast("bigint")), shift, k + 1)
    least = _best(lows, F.desc("bound"), k + 1).groupBy("query_id").agg(F.min("bound").alias("least"), F.count("*").alias("n"))
    least = least.select("query_id", F.when(F.col("n") > k, F.col("least")).otherwise(F.lit(-(1 << 62))).alias("least"))
    ordered = Window.partitionBy("query_id").orderBy(F.desc("bound"), "class_id")
    open_ = _scan(cells, wanted.join(least, "query_id"), shift, 0, k + 1).withColumn("turn", F.row_number().over(ordered))
    open_ = stored(open_, "candidates")

    first = stored(_exact(open_.where(F.col("turn") <= 2 * k), wanted, classes), "scores")
    reached = _best(first, F.desc("score"), k + 1).groupBy("query_id").agg(F.min("score").alias("reached"), F.count("*").alias("n"))
    reached = reached.where(F.col("n") > k).select("query_id", "reached")
    later = open_.where(F.col("turn") > 2 * k).join(reached, "query_id").where("bound >= reached")
    scores = first.union(_exact(later, wanted, classes))
    members = scores.join(classes.select("class_id", "members"), "class_id").select(
        "query_id", F.explode("members").alias("vec_id"), "score"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        members.where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _best(rows: DataFrame, order: Column, n: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(order))
    return rows.withColumn("place", place).where(F.col("place") <= n)


def _exact(candidates: DataFrame, queries: DataFrame, classes: DataFrame) -> DataFrame:
    """``query_id``, ``class_id``, ``score`` from the vectors themselves."""
    pairs = candidates.select("query_id", "class_id").join(classes.select("class_id", "vector"), "class_id")
    pairs = pairs.join(queries.select("query_id", F.col("vector").alias("query")), "query_id")
    products = F.zip_with("query", "vector", lambda a, b: a * b)
    return pairs.select(
        "query_id", "class_id", F.aggregate(products, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("score")
    )


def _scan(cells: DataFrame, queries: DataFrame, shift: int, keep: int, ties: int = 0) -> DataFrame:
    """Bounds of the scores, from the cells: each block's ``keep`` highest lower
    bounds, or if that is 0 the upper bounds that reach the query's ``least``; of
    those known to equal it, the ``ties`` smallest ids.

    Blocks of queries meet blocks of cells, never single rows.
    """
    parts = -(-queries.count() // _QUERIES_AT_ONCE) or 1
    asked = queries.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part")).agg(
        F.collect_list(F.struct("query_id", "vector", "least")).alias("queries")
    )
    every = cells.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, asks = batch.column("rows")[i].values, batch.column("queries")[i].values
                low = _matrix(rows.field("cells")) * (1 << shift)
                high = low + ((1 << shift) - 1)
                ask = _matrix(asks.field("vector"))
                plus, minus = np.maximum(ask, 0), np.minimum(ask, 0)
                if keep:
                    bound = plus @ low.T + minus @ high.T
                    n = min(keep, len(low))
                    column = np.argpartition(-bound, n - 1, axis=1)[:, :n].ravel()
                    row = np.repeat(np.arange(len(ask)), n)
                else:
                    bound = plus @ high.T + minus @ low.T
                    least = asks.field("least").to_numpy()
                    row, column = np.nonzero(bound >= least[:, None])
                    # Where bounds are exact, as for a query of zeros, those at the
                    # limit have equal scores: only the smallest ids can be among the best.
                    exact = np.full(len(ask), shift == 0) | ~ask.any(axis=1)
                    tied = np.flatnonzero(exact[row] & (bound[row, column] == least[row]))
                    tied = tied[np.lexsort((rows.field("class_id").to_numpy()[column[tied]], row[tied]))]
                    turn = np.arange(len(tied)) - np.searchsorted(row[tied], row[tied])
                    row, column = (np.delete(places, tied[turn >= ties]) for places in (row, column))
                yield pa.RecordBatch.from_arrays(
                    [
                        asks.field("query_id").take(pa.array(row)),
                        rows.field("class_id").take(pa.array(column)),
                        pa.array(bound[row, column].astype(np.int64)),
                    ],
                    ["query_id", "class_id", "bound"],
                )

    return every.join(asked, "part").select("rows", "queries").mapInArrow(bounds, "query_id long, class_id long, bound long")


def _matrix(lists: pa.Array) -> np.ndarray:
    """One row for each list, in double precision, which is exact here."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)
