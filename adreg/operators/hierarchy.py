"""Walking the child-to-parent trees of the register.

Trees are edge tables `(region, objectid, parentobjid)`; `parentobjid = 0` is the
root. Every walk stays inside one region, so every join key starts with
`region` and is never `region` alone: regions differ greatly in size, and
`(region, objectid)` spreads a large region over many tasks.

Walks are loops of joins, one shuffle round per tree level, and end on trees of any
depth and on cycles: beyond PLAIN_ROUNDS a round carries on only what earlier rounds
have not reached or what improves on them. Each round is checkpointed to the shared folder so that lineage stays short and a lost
executor only costs the current round.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreg.operators.lookup import sized_broadcast
from adreg.operators.skew import hot_keys, spread_join
from adreg.session import work_dir

KEYS = ["region", "objectid"]
PLAIN_ROUNDS = 10  # register trees are shallower; comparing with earlier rounds pays only beyond


class CycleError(RuntimeError):
    """A path that must be listed whole meets an object twice."""


def active_edges(edges: DataFrame) -> DataFrame:
    """Distinct `(region, objectid, parentobjid)` of active edge rows; repeats count once.

    The distinct runs map-side before its shuffle, so many copies of one edge row
    collapse in their own tasks instead of all meeting in one.
    """
    return edges.where(F.col("isactive") == 1).select("region", "objectid", "parentobjid").distinct()


def walkable_nodes(edges: DataFrame, objects: DataFrame, min_level: int | None = None) -> DataFrame:
    """Objects a walk may enter: an active edge row and an active object version.

    With `min_level`, the active version must also have `level > min_level`.
    """
    obj = objects.where(F.col("isactive") == 1)
    if min_level is not None:
        obj = obj.where(F.col("level") > min_level)
    # Both sides are made distinct on the join key itself: the reduction runs map-side
    # and its shuffle is the one the join needs, so copies never pile up in one task.
    has_edge = edges.where(F.col("isactive") == 1).select(*KEYS).distinct()
    return obj.select(*KEYS).distinct().join(has_edge, KEYS, "left_semi")


def cut_lineage(df: DataFrame, keys: list[str]) -> DataFrame:
    """Materialise `df` hash-partitioned on `keys` in the shared checkpoint folder.

    For a table that every round of a walk joins on `keys`: the checkpoint keeps its
    hash partitioning, so later joins read it in place and shuffle only their other
    side. The table is first written as Parquet (one job), so the checkpointed plan
    starts at plain files and its partitioning names the same columns it outputs.
    Adaptive execution would hide that partitioning from the checkpoint, so this one
    plan is made without it; the joins that follow are adaptive again.
    """
    spark = df.sparkSession
    staged = write_round(df, "reused").repartition(*keys)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return staged.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def write_round(df: DataFrame, name: str = "round") -> DataFrame:
    """Write one round of a walk to a Parquet folder under the shared folder and read it back.

    One job, no recomputation; the read-back plan starts at the written files, so
    lineage does not grow with the number of rounds and a lost executor costs at
    most the round in progress.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def propagate_min_up(seeds: DataFrame, edges: DataFrame, nodes: DataFrame, value: str | list[str] = "value") -> DataFrame:
    """Carry every seed value to all its ancestors and keep the smallest per ancestor.

    `seeds` holds `(region, objectid, value)` for leaves; `edges` are active edges;
    `nodes` the objects a walk may enter. A seed takes part through each of its own
    edges. A parent is reached when it is in `nodes`; the walk then continues from
    every edge of it, and a chain ends at parent 0 or at the first parent not in
    `nodes`. Returns `(region, objectid, value)` for every reached node, with the
    smallest carried value (nulls ignored; null when all are null).

    `value` may name several columns; each is carried and reduced on its own, so one
    walk serves several roll-ups of the same tree (two dates, for instance).

    `min` is associative and ignores duplicates, so each round aggregates by parent
    before moving up: after the first round the work scales with tree nodes rather
    than leaves, and a parent with many children is reduced map-side.
    """
    values = [value] if isinstance(value, str) else list(value)
    node_edges = cut_lineage(edges.join(nodes, KEYS, "left_semi"), KEYS)

    def step_up(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("parentobjid") != 0)
                .groupBy("region", F.col("parentobjid").alias("objectid"))
                .agg(*[F.min(v).alias(v) for v in values]))

    def improved(rows: DataFrame) -> DataFrame:
        best = smallest(reached).select(*KEYS, *[F.col(v).alias(f"_{v}") for v in values], F.lit(True).alias("_seen"))
        lower = F.col("_seen").isNull()
        for v in values:
            lower = lower | (F.col(v) < F.col(f"_{v}")) | (F.col(v).isNotNull() & F.col(f"_{v}").isNull())
        return rows.join(best, KEYS, "left").where(lower).select(*rows.columns)

    def smallest(rounds: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, rounds).groupBy(*KEYS).agg(*[F.min(v).alias(v) for v in values])

    frontier = step_up(seeds.join(edges, KEYS))
    reached = []
    for depth in count(1):
        if depth > PLAIN_ROUNDS:
            reached = [write_round(smallest(reached), "reached")]
            frontier = improved(frontier)
        rows = write_round(frontier.join(node_edges, KEYS), "rollup")
        if rows.isEmpty():
            break
        reached.append(rows.select(*KEYS, *values))
        frontier = step_up(rows)
    if not reached:
        return seeds.sparkSession.createDataFrame([], seeds.select(*KEYS, *values).schema)
    return smallest(reached)


def all_above(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """`(region, objectid)` of `starts` and of everything above them, once each; parent 0 is nothing."""
    e = cut_lineage(edges.where(F.col("parentobjid") != 0).select(*KEYS, "parentobjid").distinct(), KEYS)
    found = [write_round(starts.select(*KEYS).distinct(), "above")]
    while not found[-1].isEmpty():
        up = found[-1].join(e, KEYS).select("region", F.col("parentobjid").alias("objectid")).distinct()
        found.append(write_round(up.join(reduce(DataFrame.unionByName, found), KEYS, "left_anti"), "above"))
    return reduce(DataFrame.unionByName, found)


def ancestor_pairs(edges: DataFrame) -> DataFrame:
    """Transitive closure of active edges: `(region, objectid, ancestor_objectid, depth)`.

    The direct parent has depth 1. A parent without an edge of its own is still an
    ancestor but ends that chain; parent 0 is never an ancestor. An object with two
    parents may meet one ancestor at two depths; the smallest is kept. On a cycle an
    object is its own ancestor. Without edges there are no rows.

    Most objects are houses, which have nothing below them. The tree is walked for the
    others alone; houses then take over the ancestors of their parents in one join, in
    which parents of very many houses are split.
    """
    e = write_round(edges.where(F.col("parentobjid") != 0).select(*KEYS, "parentobjid").distinct(), "edges")
    parents = write_round(e.select("region", F.col("parentobjid").alias("objectid")).distinct(), "parents")
    upper = write_round(_closure(e.join(parents, KEYS, "left_semi")), "upper")

    leaves = write_round(e.join(parents, KEYS, "left_anti"), "leaves")
    itself = parents.select(*KEYS, F.col("objectid").alias("ancestor_objectid"), F.lit(0).cast("bigint").alias("depth"))
    above = upper.where("objectid != ancestor_objectid").unionByName(itself).withColumnRenamed("objectid", "parentobjid")
    pairs = spread_join(leaves, above, ["region", "parentobjid"], ["objectid"], hot_keys(leaves, ["region", "parentobjid"]))
    pairs = pairs.select(*KEYS, "ancestor_objectid", (F.col("depth") + 1).alias("depth"))
    # Only a leaf with several parents can meet an ancestor twice.
    several = sized_broadcast(write_round(leaves.groupBy(*KEYS).count().where("count > 1").select(*KEYS), "several"))
    merged = pairs.join(several, KEYS, "left_semi").groupBy(*KEYS, "ancestor_objectid").agg(F.min("depth").alias("depth"))
    return upper.unionByName(pairs.join(several, KEYS, "left_anti")).unionByName(merged)


def reach_through(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """What a walk reaches through each parent: `(region, parentobjid, ancestor_objectid, depth)`.

    The parent itself has depth 1. The walk enters `nodes` only. The table grows with the
    address objects, not with the houses below them.
    """
    upper = edges.join(nodes.withColumnRenamed("objectid", "parentobjid"), ["region", "parentobjid"], "left_semi")
    above = ancestor_pairs(upper.join(nodes, KEYS, "left_semi")).where("objectid != ancestor_objectid")
    itself = nodes.select(*KEYS, F.col("objectid").alias("ancestor_objectid"), F.lit(0).cast("bigint").alias("depth"))
    return (above.unionByName(itself).withColumnRenamed("objectid", "parentobjid")
            .withColumn("depth", F.col("depth") + 1))


def parent_sets(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """`(region, objectid, parents)`: the parents in `nodes` of each object that has one, in order.

    Houses with the same parents reach the same objects, so they can be counted together
    before the tree comes in.
    """
    enterable = nodes.withColumnRenamed("objectid", "parentobjid")
    return (edges.join(enterable, ["region", "parentobjid"], "left_semi")
            .groupBy(*KEYS).agg(F.array_sort(F.collect_set("parentobjid")).alias("parents")))


def totals_above(leaves: DataFrame, reach: DataFrame, by: list[str], totals: list[str]) -> DataFrame:
    """Sums of the columns `totals` of all leaves below each object, for each value of `by`.

    `leaves` hold `(region, objectid, parents)` and those columns, one row a leaf; `reach` comes
    from `reach_through`. A leaf counts once for an object, however many chains lead there.
    `leaf` is the smallest objectid among those counted.
    """
    groups = leaves.groupBy("region", "parents", *by).agg(*[F.sum(t).alias(t) for t in totals], F.min("objectid").alias("leaf"))
    reached = (groups.withColumn("parentobjid", F.explode("parents")).join(reach.drop("depth"), ["region", "parentobjid"])
               .drop("parentobjid").distinct())
    return (reached.groupBy("region", F.col("ancestor_objectid").alias("objectid"), *by)
            .agg(*[F.sum(t).alias(t) for t in totals], F.min("leaf").alias("leaf")))


def _closure(edges: DataFrame) -> DataFrame:
    """`ancestor_pairs` of distinct edges, by walking up from every object, one level a round."""
    e = cut_lineage(edges, KEYS)
    level = e.select("region", "objectid", F.col("parentobjid").alias("ancestor_objectid"))
    found = []
    for depth in count(1):
        level = level.distinct()
        if depth > PLAIN_ROUNDS:
            level = level.join(reduce(DataFrame.unionByName, found).drop("depth"), level.columns, "left_anti")
        level = write_round(level, "closure")
        if level.isEmpty() and found:
            break
        found.append(level.withColumn("depth", F.lit(depth).cast("bigint")))
        level = (level.join(e.select("region", F.col("objectid").alias("ancestor_objectid"),
                                     F.col("parentobjid").alias("_next")), ["region", "ancestor_objectid"])
                 .select("region", "objectid", F.col("_next").alias("ancestor_objectid")))
    return reduce(DataFrame.unionByName, found).groupBy("region", "objectid", "ancestor_objectid").agg(F.min("depth").alias("depth"))


def chain_up(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every edge row on the way up from `seeds`, as a multiset, with a depth counter.

    `seeds` are edge rows at depth 1. Each step takes every edge row of the same
    region whose objectid is the previous row's parent; repeated rows multiply as in
    a recursive union-all. The walk ends at parent 0 or a parent without rows. Without
    seeds there are no rows. A chain that meets an object twice has no end: CycleError
    names the object.
    """
    columns = [*seeds.columns, "depth"]
    rows = seeds.withColumns({"depth": F.lit(1).cast("bigint"), "_path": F.array("objectid")})
    out = []
    for depth in count(2):
        rows = write_round(rows, "chain")
        if rows.isEmpty() and out:
            break
        refuse_cycles(rows)
        out.append(rows.select(*columns))
        parents = rows.where(F.col("parentobjid") != 0).select("region", F.col("parentobjid").alias("objectid"), "_path")
        rows = (parents.join(edges, KEYS).withColumns({"depth": F.lit(depth).cast("bigint"), "_path": F.array_append("_path", F.col("objectid"))})
                .select(*columns, "_path"))
    return reduce(DataFrame.unionByName, out)


def refuse_cycles(rows: DataFrame) -> None:
    """Raise CycleError if a `_path` of object ids names one twice."""
    again = rows.where(F.size(F.array_distinct("_path")) < F.size("_path")).select("region", F.element_at("_path", -1)).first()
    if again:
        raise CycleError(f"object {again[1]} of region {again[0]} is its own ancestor")


def nearest_ancestor(edges: DataFrame, seeds: DataFrame, targets: DataFrame) -> DataFrame:
    """For each seed, its closest ancestors in `targets`: `(region, objectid, ancestor_objectid, depth)`.

    `seeds` and `targets` hold `(region, objectid)`; `edges` are the edges a walk may
    follow. The walk goes up every edge of a node; a chain stops at its first target,
    at parent 0, or at a parent without edges. Where chains reach targets at different
    depths the smallest wins; several targets at that depth give one row each. Each
    round keeps one row per (seed, node), so two paths to one node never multiply, and
    is written to the shared folder like the other walks.
    """
    e = cut_lineage(edges.where(F.col("parentobjid") != 0).select(*KEYS, "parentobjid"), KEYS)
    hits = targets.select(*KEYS).distinct().withColumn("_target", F.lit(True))
    frontier = seeds.select("region", F.col("objectid").alias("_seed"), "objectid").distinct()
    found, passed = [], []
    for depth in count(1):
        step = (frontier.join(e, KEYS).select("region", "_seed", F.col("parentobjid").alias("objectid"))
                .distinct().join(hits, KEYS, "left"))
        if depth > PLAIN_ROUNDS:
            step = step.join(reduce(DataFrame.unionByName, passed), ["region", "_seed", "objectid"], "left_anti")
        rows = write_round(step, "nearest")
        if rows.isEmpty():
            break
        found.append(rows.where(F.col("_target")).select(
            "region", F.col("_seed").alias("objectid"), F.col("objectid").alias("ancestor_objectid"),
            F.lit(depth).cast("bigint").alias("depth")))
        frontier = rows.where(F.col("_target").isNull()).select("region", "_seed", "objectid")
        passed.append(frontier)
    if not found:
        schema = "region bigint, objectid bigint, ancestor_objectid bigint, depth bigint"
        return seeds.sparkSession.createDataFrame([], schema)
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    closest = out.groupBy(*KEYS).agg(F.min("depth").alias("depth"))
    return out.join(closest, [*KEYS, "depth"], "left_semi").select(*KEYS, "ancestor_objectid", "depth")
