"""Iterative graph operators built from joins: transitive closure and connected components.

Each round is a few shuffle joins; lineage is cut every round with ``checkpoint()``
(written to the shared checkpoint folder), so a lost executor recomputes at most one round.
The loops run until nothing changes; their only driver-side work is one small test per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.session import ensure_checkpoint_dir


def transitive_closure(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every (node, ancestor, depth) reachable by following ``src -> dst`` edges.

    Breadth-first: round k extends the pairs first found at depth k-1 by one edge, so the
    first time a pair is found is its smallest depth. A node never lists itself, which stops
    cycles. Nodes that appear only as ``dst`` are reached but have no outgoing edges.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("_from"), F.col(dst).alias("_to")).distinct()
    found = e.filter(F.col("_from") != F.col("_to")).select(
        F.col("_from").alias("node"), F.col("_to").alias("ancestor"), F.lit(1).alias("depth"))
    found = found.checkpoint(eager=True)
    frontier = found
    depth = 1
    while True:
        depth += 1
        step = (frontier.join(e, frontier["ancestor"] == e["_from"])
                .select("node", F.col("_to").alias("ancestor"))
                .filter(F.col("node") != F.col("ancestor")).distinct())
        new = step.join(found.select("node", "ancestor"), ["node", "ancestor"], "left_anti") \
            .withColumn("depth", F.lit(depth)).checkpoint(eager=True)
        if new.isEmpty():
            break
        found = found.unionByName(new).checkpoint(eager=True)
        frontier = new
    return found


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    Every edge points from a node ``u`` to a smaller node ``v``. A round first links the larger
    neighbours of each node to its smallest neighbour, then the smaller ones and the node itself.
    Paths shorten by about half each round, so a chain of n links takes some log2(n) rounds.
    Edges with a NULL end are ignored; a node that is linked only with itself keeps its own label.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    down = given.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    down = down.checkpoint(eager=True)
    while not _all_stars(down):
        both = down.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = small.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct().checkpoint(eager=True)
    roots = down.select("v").unionByName(given.filter("u = v").select("v").join(
        down.select(F.col("u").alias("v")), "v", "left_anti")).distinct()
    return down.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(
        roots.select(F.col("v").alias("node"), F.col("v").alias("label")))


def _all_stars(down: DataFrame) -> bool:
    """Whether every node points to one other node at most, and none that is pointed to points on."""
    ends = down.select(F.inline(F.array(
        F.struct("u", F.lit(1).alias("out"), F.lit(0).alias("in")),
        F.struct(F.col("v").alias("u"), F.lit(0).alias("out"), F.lit(1).alias("in")))))
    nodes = ends.groupBy("u").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return nodes.filter("out + in > 1").isEmpty()
