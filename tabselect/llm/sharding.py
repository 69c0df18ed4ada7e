"""Sharding on a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of hash positions.  A row belongs
to the next node clockwise of its key; once that node's shard is full, the row
goes on clockwise to the next shard with room.  The bound is an even share, so
shards differ by one row at most, and only the rows that make arcs uneven move.

Everything is DataFrame operations.  Rows are counted by node, and one fold
around the ring, whose number of nodes is fixed, settles how many rows stay and
where the others go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabselect.llm.common import stored

_POSITIONS = 1 << 17


def shard(docs: DataFrame, shards: int, key: str = "doc_id", virtual_nodes: int = 512) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Rows with equal keys, null ones too, belong to the same node; however many
    they are, no shard gets more than its share.  Input columns named ``shard``
    or ``slot`` are replaced.  The rows are stored before they are numbered, so
    select the columns that you need first.
    """
    row = F.struct(F.lit(0).alias(" "), *[docs[c] for c in docs.columns if c not in ("shard", "slot")])
    position = F.pmod(F.xxhash64(docs[key]), F.lit(_POSITIONS)).alias("position")
    ring = F.broadcast(_ring(docs.sparkSession, shards, virtual_nodes))
    # A row's number within its node counts by the task that read it, so no
    # task ever sorts a whole node.
    rows = docs.select(
        row.alias("row"), position, F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at")
    )
    rows = stored(rows.join(ring, "position").drop("position"), "ring-rows")
    tasks = rows.groupBy("node", "owner", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("node").orderBy("task")
    starts = tasks.select("node", "task", (F.sum("n").over(earlier) - F.col("n")).alias("start"))
    within = Window.partitionBy("node", "task").orderBy("at")
    numbered = rows.withColumn("number", F.row_number().over(within) - 1).join(starts, ["node", "task"])

    counts = ring.select("node", "owner").distinct().join(tasks.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
    plan = F.broadcast(_plan(counts.fillna(0, "n"), shards))
    number = F.col("start") + F.col("number")
    over = F.col("first") + number - F.col("stay")
    place = F.when(
        number < F.col("stay"), F.struct(F.col("owner").alias("shard"), (F.col("before") + number).alias("slot"))
    ).otherwise(
        F.get(
            F.transform(
                F.filter("moves", lambda m: (m["start"] <= over) & (over < m["start"] + m["n"])),
                lambda m: F.struct(m["shard"].alias("shard"), (m["slot"] + over - m["start"]).alias("slot")),
            ),
            F.lit(0),
        )
    )
    return numbered.drop("owner").join(plan, "node").select("row.*", place.alias("place")).select("*", "place.*").drop(" ", "place")


def _ring(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """For each position the next node clockwise, named by its own position, and its owner."""
    nodes = spark.range(shards * virtual_nodes).select(
        F.pmod(F.xxhash64(F.lit("node"), F.col("id") % shards, F.floor(F.col("id") / shards)), F.lit(_POSITIONS)).alias("id"),
        (F.col("id") % shards).cast("int").alias("owner"),
    )
    nodes = nodes.groupBy("id").agg(F.min("owner").alias("owner"))
    node = F.when(F.col("owner").isNotNull(), F.struct(F.col("id").alias("node"), "owner"))
    down = Window.orderBy(F.desc("id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.last(node, True).over(down), F.first(node, True).over(whole))
    return spark.range(_POSITIONS).join(nodes, "id", "left").select(F.col("id").alias("position"), following.alias("next")).select(
        "position", "next.*"
    )


def _plan(nodes: DataFrame, shards: int) -> DataFrame:
    """For each node: how many rows ``stay``, their first slot (``before``), the
    ``first`` number among all rows that go on, and the ``moves`` of its own."""
    total = F.sum("n").over(Window.partitionBy())
    share = F.floor(total / shards) + F.when(F.col("owner") < total % shards, 1).otherwise(0)
    kept = nodes.withColumn("share", share)
    kept = kept.withColumn("before", F.sum("n").over(Window.partitionBy("owner").orderBy("node")) - F.col("n"))
    kept = kept.withColumn("stay", F.greatest(F.lit(0), F.least("n", F.col("share") - F.col("before"))))
    kept = kept.withColumn("over", F.col("n") - F.col("stay"))
    kept = kept.withColumn("first", F.sum("over").over(Window.orderBy("node")) - F.col("over"))
    kept = kept.withColumn("taken", F.sum("stay").over(Window.partitionBy("owner")))
    one = kept.agg(
        F.sort_array(F.collect_list(F.struct("node", "owner", "before", "stay", "over", "first"))).alias("ring"),
        F.sort_array(F.collect_set(F.struct("owner", "taken", "share"))).alias("shards"),
    )
    one = one.select("ring", _moves(F.col("ring"), F.col("shards")).alias("moves"))
    end = F.col("at.first") + F.col("at.over")
    own = F.filter("moves", lambda m: (m["start"] < end) & (m["start"] + m["n"] > F.col("at.first")))
    return one.select(F.explode("ring").alias("at"), "moves").select(
        "at.node", "at.owner", "at.before", "at.stay", "at.first", own.alias("moves")
    )


def _moves(ring: Column, shards: Column) -> Column:
    """Where the rows of full shards go: clockwise, twice around at most, the
    first to set out the first to find room."""

    def step(state: Column, node: Column) -> Column:
        taken = F.get(state["taken"], node["owner"])
        waiting = state["waiting"] + node["over"]
        fit = F.least(waiting, F.get(shards, node["owner"])["share"] - taken)
        move = F.struct(state["moved"].alias("start"), fit.alias("n"), node["owner"].alias("shard"), taken.alias("slot"))
        return F.struct(
            (waiting - fit).alias("waiting"),
            (state["moved"] + fit).alias("moved"),
            F.transform(state["taken"], lambda t, i: F.when(i == node["owner"], t + fit).otherwise(t)).alias("taken"),
            F.when(fit > 0, F.concat(state["moves"], F.array(move))).otherwise(state["moves"]).alias("moves"),
        )

    start = F.struct(
        F.lit(0).cast("bigint").alias("waiting"),
        F.lit(0).cast("bigint").alias("moved"),
        F.transform(shards, lambda s: s["taken"]).alias("taken"),
        F.array().cast("array<struct<start:bigint,n:bigint,shard:int,slot:bigint>>").alias("moves"),
    )
    again = F.transform(ring, lambda node: node.withField("over", F.lit(0).cast("bigint")))
    return F.aggregate(F.concat(ring, again), start, step, lambda state: state["moves"])
