"""Approximate nearest neighbours on a neighbour graph built by NN-descent.

A neighbour of a neighbour is likely a neighbour.  Each round joins every
vector's neighbourhood with itself and keeps what is closer than what was
known.  Queries then walk the finished graph greedily, from their own node and a
few entry points towards the closest vectors they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabselect.llm.common import by_length, distinct_vectors, stored

_ENTRIES = 256
_GROUP = 256


def nearest(vectors: DataFrame, queries: Column, k: int, neighbours: int = 32, rounds: int = 4, beam: int = 100) -> DataFrame:
    """About the ``k`` nearest rows by Euclidean distance for each row that ``queries`` holds for.

    ``vectors`` has ``vec_id`` and ``vector``; other columns are ignored.  A row
    takes no part if its id or vector is null, or if the vector is zero or holds
    a null, NaN or infinity.  Only vectors of the query's length are compared
    with it, and rows of the query's own id are no candidates.  Ties go to the smaller ``vec_id``.

    Copies of a vector are one node of the graph.  Columns: ``query_id``,
    ``rank`` from 1, ``vec_id``, ``score`` (the exact distance).
    """
    vector = F.col("vector").cast("array<double>")
    finite = ~F.exists(vector, lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.select("vec_id", vector.alias("vector")).where(finite & F.exists(vector, lambda x: x != 0))
    return by_length(sound, lambda alike: _nearest(alike, queries, k, neighbours, rounds, beam))


def _nearest(vectors: DataFrame, queries: Column, k: int, neighbours: int, rounds: int, beam: int) -> DataFrame:
    usable, classes = distinct_vectors(vectors, k + 1)
    entries = classes.orderBy(F.xxhash64("class_id")).limit(_ENTRIES).select("class_id", "vector").toArrow()
    if not entries.num_rows:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    graph = build_graph(classes.select("class_id", "vector"), entries, neighbours, rounds)
    asked = usable.where(queries).distinct().join(classes.select(F.col("class_id").alias("home"), "vector"), "vector")
    wanted = stored(asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "home"), "queries")
    found = _walk(wanted, classes, graph, entries, beam)
    rows = found.join(classes.select("class_id", "members"), "class_id").select(
        "query_id", F.explode("members").alias("vec_id"), "score"
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = rows.where("vec_id <> query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def build_graph(nodes: DataFrame, entries: pa.Table, neighbours: int, rounds: int) -> DataFrame:
    """``node``, ``other`` and ``distance``: about the closest ``neighbours`` of each node.

    Starts from the closest within small groups of nodes that share a nearest
    entry point.  Neighbourhoods carry vectors rounded to a byte a component;
    that's close enough to tell neighbours and moves an eighth of the bytes.
    """
    largest = nodes.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0]
    coded = stored(_rounded(nodes, largest / 127), "graph-nodes")
    cells = stored(_near_entries(nodes, entries, 2).select("cell", "class_id"), "graph-cells")
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / _GROUP).alias("parts"))
    part = F.pmod(F.xxhash64("class_id", "cell"), F.col("parts"))
    member = F.struct(F.col("class_id").alias("id"), F.lit(True).alias("new"), F.lit(float("inf")).alias("reach"), "vector")
    groups = cells.join(F.broadcast(sizes), "cell").join(coded, "class_id").groupBy("cell", part).agg(F.collect_list(member).alias("members"))
    edges = _closest(_join_members(groups, neighbours).withColumn("new", F.lit(True)), neighbours)

    for _ in range(rounds):
        edges = stored(edges, "graph")
        # A node that very many are close to joins the nearest of them only.
        place = F.row_number().over(Window.partitionBy("other").orderBy("distance", "node"))
        back = edges.withColumn("place", place).where(F.col("place") <= neighbours)
        around = edges.select("node", "other", "new").union(back.select("other", "node", "new"))
        around = around.groupBy("node", "other").agg(F.max("new").alias("new"))
        reach = edges.groupBy(F.col("node").alias("other")).agg(
            F.when(F.count("*") == neighbours, F.max("distance")).otherwise(float("inf")).alias("reach")
        )
        points = coded.select(F.col("class_id").alias("other"), "vector").join(reach, "other", "left").fillna(float("inf"), "reach")
        member = F.struct(F.col("other").alias("id"), "new", "reach", "vector")
        hoods = around.join(points, "other").groupBy("node").agg(F.collect_list(member).alias("members"))
        found = _join_members(hoods, 4).withColumn("new", F.lit(True))
        edges = _closest(edges.withColumn("new", F.lit(False)).union(found), neighbours)
    return stored(edges, "graph")


def _closest(edges: DataFrame, n: int) -> DataFrame:
    once = edges.groupBy("node", "other").agg(F.min("distance").alias("distance"), F.min("new").alias("new"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("distance", "other"))
    return once.withColumn("place", place).where(F.col("place") <= n).drop("place")


def _join_members(groups: DataFrame, most: int) -> DataFrame:
    """For each member of a group the ``most`` closest others that are within
    its reach, of pairs with a new member."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for members in batch.column("members"):
                rows = members.values
                ids, new = rows.field("id").to_numpy(), rows.field("new").to_numpy(zero_copy_only=False)
                apart = _distances(points := _bytes(rows.field("vector")), points)
                apart[~(new[:, None] | new)] = np.inf
                np.fill_diagonal(apart, np.inf)
                n = min(most, len(ids))
                column = np.argpartition(apart, n - 1, axis=1)[:, :n]
                near = np.take_along_axis(apart, column, 1)
                row, place = np.nonzero(near < rows.field("reach").to_numpy()[:, None])
                parts.append((ids[row], ids[column[row, place]], near[row, place]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)], ["node", "other", "distance"]
            )

    return groups.select("members").mapInArrow(joined, "node long, other long, distance float")


def _rounded(nodes: DataFrame, step: float) -> DataFrame:
    """``nodes`` with each vector as signed bytes, counted in ``step``."""

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [row.tobytes() for row in np.rint(_matrix(batch.column(1)) / step).astype(np.int8)] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], ["class_id", "vector"])

    return nodes.select("class_id", "vector").mapInArrow(rounded, "class_id long, vector binary")


def _bytes(codes: pa.BinaryArray) -> np.ndarray:
    ends = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset : codes.offset + len(codes) + 1]
    values = np.frombuffer(codes.buffers()[2], np.int8)[ends[0] : ends[-1]]
    return values.reshape(len(codes), -1).astype(np.float32)


def _near_entries(points: DataFrame, entries: pa.Table, n: int) -> DataFrame:
    """``points`` once for each of its ``n`` nearest entry points, as ``cell``."""
    ids, centres = entries["class_id"].to_numpy(), _matrix(entries["vector"].combine_chunks())
    n = min(n, len(ids))
    id_name, vector_name = points.columns

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = np.argpartition(_distances(_matrix(batch.column(1)), centres), n - 1, axis=1)[:, :n]
            times = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), n)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[cell.ravel()]), *times.columns], ["cell", id_name, vector_name])

    return points.mapInArrow(assigned, f"cell long, {id_name} long, {vector_name} array<double>")


def _walk(queries: DataFrame, classes: DataFrame, graph: DataFrame, entries: pa.Table, beam: int) -> DataFrame:
    """The ``beam`` closest nodes that a greedy walk from the query's own node and
    the nearest entry points meets.

    Edges seldom lead from one cluster to another, and a cluster may hold no
    entry point; the query's own node is always in the right one.
    Each step follows the edges of the nodes that are new in the beam, both
    ways; the walk ends when none is.
    """
    ways = graph.select("node", "other").union(graph.select("other", "node")).distinct()
    points = classes.select("class_id", "vector")
    squares = F.zip_with("query", "vector", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b))
    order = Window.partitionBy("query_id").orderBy("score", "class_id")

    def measured(pairs: DataFrame) -> DataFrame:
        return pairs.join(points, "class_id").join(queries, "query_id").select("query_id", "class_id", distance.alias("score"))

    near = _near_entries(queries.select("query_id", "query"), entries, 4).select("query_id", F.col("cell").alias("class_id"))
    starts = near.union(queries.select("query_id", "home")).distinct()
    best = measured(starts).withColumn("open", F.lit(True))
    while True:
        best = stored(best, "beam")
        opened = best.where("open")
        if opened.isEmpty():
            return best.select("query_id", "class_id", "score")
        met = opened.select("query_id", F.col("class_id").alias("node")).join(ways, "node")
        met = met.select("query_id", F.col("other").alias("class_id")).distinct().join(best, ["query_id", "class_id"], "left_anti")
        every = best.withColumn("open", F.lit(False)).union(measured(met).withColumn("open", F.lit(True)))
        best = every.withColumn("place", F.row_number().over(order)).where(F.col("place") <= beam).drop("place")


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
