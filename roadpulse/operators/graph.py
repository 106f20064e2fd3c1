"""Graphs as tables of links: connected components, shortest paths and ranks of nodes.

All work in rounds of joins and aggregates over the links. Each round is written to
the shared folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)``: the smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Every round ties
    each node's larger neighbours, then its smaller ones, to the smallest node
    in sight, until one star per component is left. Roots themselves and nodes
    without a link to another node aren't returned. Minima are aggregated before
    they are shuffled, and each round is written to the shared folder.
    """
    spark = links.sparkSession
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    down, before = materialize(spark, down.distinct(), "links"), None
    while True:
        after = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
        up = down.select(F.col("b").alias("a"), F.col("a").alias("b"))
        least = down.union(up).groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        down = up.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        tied = down.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        down = materialize(spark, tied.where("a <> b").distinct(), "links")


def shuffled(table: DataFrame) -> DataFrame:
    """``table`` for joins that move rows between tasks only, even when it is small.

    A broadcast passes through the driver. Repeated every round, that adds up to many
    times the graph.
    """
    return table.hint("merge")


#: Neighbouring node numbers that share a block of links.
BLOCK_NODES = 1 << 12


def in_blocks(links: DataFrame, size: int = BLOCK_NODES) -> DataFrame:
    """``links`` (``a`` to ``b``) with ``block``, so that neighbouring links mostly share one.

    A link goes with its end that has fewer links, so those of a busy node are spread
    over the blocks of its neighbours.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n"))
    known = links.join(shuffled(ends.select(F.col("node").alias("a"), F.col("n").alias("n_a"))), "a")
    known = known.join(shuffled(ends.select(F.col("node").alias("b"), F.col("n").alias("n_b"))), "b")
    end = F.when(F.col("n_a") < F.col("n_b"), F.col("a")).otherwise(F.col("b"))
    return known.select(*links.columns, F.floor(end / size).cast("long").alias("block"))


def _relax(links: pa.Table, reached: pa.Table, costs: list[str]) -> pa.Table:
    """Least costs of all nodes that the block's links lead to from those ``reached``."""
    ends = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy(), reached["node"].to_numpy()])
    nodes, at = np.unique(ends, return_inverse=True)
    a, b, seeds = np.split(at, [len(links), 2 * len(links)])
    found = []
    for cost in costs:
        best = np.full(len(nodes), np.inf)
        np.minimum.at(best, seeds, reached[cost].to_numpy())
        step = links[cost].to_numpy()
        while True:
            before = best.copy()
            np.minimum.at(best, b, before[a] + step)
            if (best == before).all():
                break
        found.append(best)
    some = np.isfinite(found).any(axis=0)
    return pa.table([nodes[some], *(best[some] for best in found)], names=["node", *costs])


def least_costs(links: DataFrame, start: int, costs: list[str], size: int = BLOCK_NODES) -> DataFrame:
    """Rows ``(node, *costs)``: the least total of each cost from ``start`` to every node it reaches.

    ``links`` lead from ``a`` to ``b`` (long) and have one column (double, not negative)
    for each of ``costs``, which are minimized separately. In a round, each block of links
    that has a newly improved node follows its own links as far as they lead; the improved
    nodes are then handed to the other blocks that have links from them. So the number of
    rounds is that of borders which the best paths cross, not that of their links. It ends
    when nothing improves.
    """
    spark = links.sparkSession
    links = materialize(spark, in_blocks(links.select("a", "b", *costs), size), "network-links")
    places = materialize(spark, links.select(F.col("a").alias("node"), "block").distinct(), "network-places")
    schema = "node long, " + ", ".join(f"{c} double" for c in costs)
    state = spark.createDataFrame([(start, *[0.0] * len(costs))], schema).withColumn("improved", F.lit(True))
    while True:
        seeds = state.where("improved").join(shuffled(places), "node").select("block", "node", *costs)
        active = links.join(shuffled(seeds.select("block").distinct()), "block", "left_semi")
        pairs = active.groupBy("block").cogroup(seeds.groupBy("block"))
        found = pairs.applyInArrow(lambda links, reached: _relax(links, reached, costs), schema)
        both = state.select("node", *costs, F.lit(True).alias("old")).union(found.select("*", F.lit(False)))
        before = [F.min(F.when(F.col("old"), F.col(c))).alias(f"_{c}") for c in costs]
        merged = both.groupBy("node").agg(*[F.min(c).alias(c) for c in costs], *before)
        better = [F.col(c) < F.coalesce(f"_{c}", F.lit(float("inf"))) for c in costs]
        improved = better[0]
        for more in better[1:]:
            improved = improved | more
        state = materialize(spark, merged.select("node", *costs, improved.alias("improved")), "network-costs")
        if state.where("improved").isEmpty():
            return state.drop("improved")


def detours(links: DataFrame, start: int) -> DataFrame:
    """What the loss of each owner's links does to the best ways from ``start``.

    ``links`` lead from ``a`` to ``b`` (long) at a ``cost`` (double, not negative); ``owner``
    names those that go together, and is null for links that always stay. Rows
    ``(owner, node, before, after)``: the least cost of ``node`` with all links, and without
    those of ``owner``, null if no way is left. A node that isn't returned for an owner
    keeps its cost.

    One best way to each node is kept, as a tree. Only nodes whose way uses an owner's link
    are searched again, for all owners at once: from the nodes around them, which keep
    their costs. So the work grows with what the owners' links carry, not with owners
    times nodes.
    """
    spark = links.sparkSession
    links = materialize(spark, links.select("a", "b", "cost", "owner"), "owned-links")
    best = least_costs(links, start, ["cost"]).withColumnRenamed("cost", "best")

    def at(end: str, table: DataFrame, value: str) -> DataFrame:
        return shuffled(table.select(F.col("node").alias(end), F.col(value).alias(f"{value}_{end}")))

    on_best = links.join(at("a", best, "best"), "a").join(at("b", best, "best"), "b")
    on_best = materialize(spark, on_best.where(F.col("best_a") + F.col("cost") == F.col("best_b")), "best-links")
    # Links without cost can form circles; counting steps from the start leaves none.
    steps = least_costs(on_best.select("a", "b", F.lit(1.0).alias("steps")), start, ["steps"])
    onward = on_best.join(at("a", steps, "steps"), "a").join(at("b", steps, "steps"), "b")
    onward = onward.where(F.col("steps_a") + 1 == F.col("steps_b"))
    last = F.min(F.struct(F.col("owner").isNotNull().alias("owned"), "a", "owner"))
    tree = materialize(spark, onward.groupBy(F.col("b").alias("node")).agg(last.alias("last")), "best-ways")

    # Each round doubles the length of way that is known to the nodes.
    used = tree.where("last.owned").select("node", "last.owner")
    up = tree.where(F.col("last.a") != start).select("node", F.col("last.a").alias("up"))
    while not up.isEmpty():
        before = used.select(F.col("node").alias("up"), "owner")
        used = materialize(spark, used.union(up.join(shuffled(before), "up").select("node", "owner")).distinct(), "used-owners")
        further = up.select(F.col("node").alias("up"), F.col("up").alias("further"))
        up = materialize(spark, up.join(shuffled(further), "up").select("node", F.col("further").alias("up")), "ways-up")

    # Neighbouring numbers for neighbouring nodes, apart for each owner.
    hurt = used.repartitionByRange("owner", "node").sortWithinPartitions("owner", "node")
    hurt = materialize(spark, hurt.withColumn("id", F.monotonically_increasing_id()), "hurt-nodes")
    lost = hurt.select(F.col("owner").alias("lost"), F.col("node").alias("b"), "id")
    into = links.join(shuffled(lost), "b").where(~F.col("owner").eqNullSafe(F.col("lost"))).join(at("a", best, "best"), "a")
    also = hurt.select(F.col("owner").alias("lost"), F.col("node").alias("a"), F.col("id").alias("from"))
    into = into.join(shuffled(also), ["lost", "a"], "left")
    outside = -1  # stands for all nodes that keep their costs
    cost = F.col("cost") + F.when(F.col("from").isNull(), F.col("best_a")).otherwise(0.0)
    ways = into.select(F.coalesce("from", F.lit(outside)).alias("a"), F.col("id").alias("b"), cost.alias("after"))
    after = least_costs(ways, outside, ["after"]).withColumnRenamed("node", "id")
    return hurt.join(shuffled(best), "node").join(shuffled(after), "id", "left").select("owner", "node", F.col("best").alias("before"), "after")


def rank_nodes(links: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """Rows ``(node, rank)``: how often a traveller is at each node; the ranks add up to 1.

    From a node the traveller follows a link from ``a`` to ``b``, likelier one of greater
    ``weight`` (above 0), or with a chance of ``1 - damping`` starts anew at any node; also
    where no link leads on. Ranks are those after ``rounds`` steps from an even start.
    """
    spark = links.sparkSession
    ways = links.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
    total = ways.groupBy("a").agg(F.sum("weight").alias("total"))
    ways = ways.join(shuffled(total), "a").select("a", "b", (F.col("weight") / F.col("total")).alias("share"))
    ways = materialize(spark, ways, "node-ways")
    nodes = ways.select(F.col("a").alias("node"), F.lit(True).alias("leads_on"))
    nodes = nodes.union(ways.select("b", F.lit(False))).groupBy("node").agg(F.bool_or("leads_on").alias("leads_on"))
    nodes = materialize(spark, nodes, "nodes")
    n = nodes.count()
    state = nodes.withColumn("rank", F.lit(1 / max(n, 1)))
    for _ in range(rounds if n else 0):
        stuck = state.where(~F.col("leads_on")).agg(F.sum("rank")).first()[0] or 0.0
        moved = state.join(shuffled(ways), F.col("node") == F.col("a")).groupBy(F.col("b").alias("node"))
        moved = moved.agg(F.sum(F.col("rank") * F.col("share")).alias("moved"))
        rank = damping * (F.coalesce("moved", F.lit(0.0)) + stuck / n) + (1 - damping) / n
        state = materialize(spark, nodes.join(shuffled(moved), "node", "left").select("node", "leads_on", rank.alias("rank")), "node-ranks")
    return state.select("node", "rank")
