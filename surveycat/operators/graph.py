"""Iterative graph steps on DataFrames: connected components and pointer chains.

Both loops run joins until nothing changes.  The number of rounds grows with
the logarithm of the longest chain, not with the number of rows, and every
round is checkpointed into the session's checkpoint folder, so the plan stays
shallow and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycat.session import checkpointed as _cut


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has ``node``; ``edges`` has ``src, dst`` (undirected).  Each
    round links a node's larger neighbours to its smallest neighbour (large
    star), then its smaller neighbours and itself (small star).  When the links
    stop changing, each component is a star around its smallest node.  Long
    chains halve each round, and no round has more links than the one before.
    """
    links = _cut(edges.filter("src != dst").select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct())
    seen = None
    while (state := _state(links)) != seen:
        seen = state
        links = _cut(_small_star(_large_star(links)))
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return (nodes.select("node").distinct().join(stars, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low").cast("long"))).first()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    return (links.withColumnRenamed("low", "node").join(smallest, "node", "left")
            .select("high", F.coalesce("least", "node").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(smallest.withColumnRenamed("least", "low")).distinct()


def follow_pointers(df: DataFrame, id_col: str, ptr_col: str, val_col: str) -> DataFrame:
    """Resolve chains: the value of a row is the value at the end of its pointer chain.

    Rows with a null pointer are chain ends and keep their own value; a
    pointer to a missing id also ends the chain there.  Pointer doubling
    resolves a chain of length n in about log2(n) rounds.  Returns
    ``id_col, val_col``.
    """
    state = _cut(df.select(F.col(id_col).alias("id"), F.col(ptr_col).alias("ptr"), F.col(val_col).alias("val")))
    still_open, rounds = state.filter("ptr IS NOT NULL").count(), 0
    most_rounds = still_open.bit_length() + 1
    while still_open:
        if rounds > most_rounds:
            raise ValueError("the pointers form a cycle")
        s, t = state.alias("s"), state.alias("t")
        step = s.join(t, F.col("s.ptr") == F.col("t.id"), "left").select(
            F.col("s.id").alias("id"),
            F.when(F.col("s.ptr").isNull() | F.col("t.id").isNull(), F.lit(None)).otherwise(F.col("t.ptr")).alias("ptr"),
            F.when(F.col("s.ptr").isNull() | F.col("t.id").isNull(), F.col("s.val")).otherwise(F.col("t.val")).alias("val"))
        state = _cut(step)
        still_open, rounds = state.filter("ptr IS NOT NULL").count(), rounds + 1
    return state.select(F.col("id").alias(id_col), F.col("val").alias(val_col))


def _without_ends(edges: DataFrame) -> DataFrame:
    """Drop edges from nodes that nothing leads to, and to nodes that lead nowhere, until none is left."""
    size = None
    while (now := edges.count()) != size:
        size = now
        reached, leading = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        edges = _cut(edges.join(reached, "src", "left_semi").join(leading, "dst", "left_semi"))
    return edges


def _smallest_reaching(edges: DataFrame) -> DataFrame:
    """For each node, the smallest node that leads to it, itself included: ``node, mark``."""
    marks = _cut(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("mark", F.col("node")))
    seen = None
    while (state := marks.agg(F.sum(F.hash("node", "mark").cast("long"))).first()) != seen:
        seen = state
        passed = edges.join(marks.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "mark")
        marks = _cut(marks.unionByName(passed).groupBy("node").agg(F.min("mark").alias("mark")))
    return marks


def loops(edges: DataFrame) -> DataFrame:
    """Nodes that lead to each other, directly or through others: ``node, loop`` (its smallest node).

    ``edges`` has ``src, dst``.  Each round marks every node with the smallest one that leads to it.
    Nodes that lead back to their mark are in a loop with it; the search goes on among the others of each mark.
    Rounds follow the length of paths, not the number of nodes.
    """
    left = _cut(edges.filter("src != dst").select("src", "dst").distinct())
    found = left.select(F.col("src").alias("node"), F.col("src").alias("loop")).limit(0)
    while not (left := _without_ends(left)).isEmpty():
        marks = _smallest_reaching(left)
        inside = _cut(left.join(marks.select(F.col("node").alias("src"), "mark"), "src")
                      .join(marks.select(F.col("node").alias("dst"), F.col("mark").alias("same")), "dst").filter("mark = same").drop("same"))
        members, size = _cut(marks.filter("node = mark").select("node")), None
        while (now := members.count()) != size:
            size = now
            leading = inside.join(members.withColumnRenamed("node", "dst"), "dst", "left_semi").select(F.col("src").alias("node"))
            members = _cut(members.unionByName(leading).distinct())
        looped = members.join(marks, "node").select("node", F.col("mark").alias("loop"))
        real = looped.groupBy("loop").agg(F.count("*").alias("n")).filter("n > 1").select("loop")
        found = _cut(found.unionByName(looped.join(real, "loop", "left_semi").select("node", "loop")))
        left = _cut(inside.join(members.withColumnRenamed("node", "src"), "src", "left_anti")
                    .join(members.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst"))
    return found


def longest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each node, the most edges on any path that ends at it: ``node, depth``.

    The edges must not form loops.  There is one round for each level.
    """
    depths, seen = _cut(nodes.select("node").distinct().withColumn("depth", F.lit(0))), None
    while (state := depths.agg(F.sum("depth")).first()) != seen:
        seen = state
        deeper = edges.join(depths.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), (F.col("depth") + 1).alias("depth"))
        depths = _cut(depths.unionByName(deeper).groupBy("node").agg(F.max("depth").alias("depth")))
    return depths
