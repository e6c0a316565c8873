"""Connected components as iterated DataFrame joins.

The edge table is rewritten in alternating star steps until it no longer
changes:

* large star: every neighbour of a node that is larger than the node is linked
  to the smallest member of the node's neighbourhood;
* small star: every smaller neighbour, and the node itself, is linked to the
  smallest of them.

Both steps keep what is connected, and together they end with one star for each
component, whose centre is the component's smallest node.  The number of rounds
grows with the logarithm of the number of nodes, however a chain is numbered.
Each round is partial aggregates and equi-joins; its edge table is checkpointed
to the shared checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import checkpoint_root


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (node > other)."""
    both = edges.unionAll(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = _smallest_neighbour(both).select("node", F.least("node", "least").alias("least"))
    large = (both.join(least, "node").where((F.col("other") > F.col("node")) & (F.col("other") > F.col("least")))
             .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
    least = _smallest_neighbour(large)
    small = (large.join(least, "node").where(F.col("other") > F.col("least"))
             .select(F.col("other").alias("node"), F.col("least").alias("other")))
    return small.unionAll(least.select("node", F.col("least").alias("other"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, label) for every node of an edge; label is the component's smallest node.

    ``left`` and ``right`` hold ids of one type.  Directions, repeated edges and
    edges from a node to itself make no difference; edges with a null are void.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("label"))
    linked = (edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
              .distinct().checkpoint())
    before, now = None, _fingerprint(linked)
    while now != before:
        linked = _star_round(linked).checkpoint()
        before, now = now, _fingerprint(linked)
    stars = linked.select("node", F.col("other").alias("label"))
    centres = linked.select(F.col("other").alias("node"), F.col("other").alias("label"))
    return stars.unionAll(centres).unionAll(alone).groupBy("node").agg(F.min("label").alias("label"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, label) where left nodes are linked by shared right-hand values.

    Each left node is linked to the smallest left node of each of its values, so
    a value shared by many nodes adds one edge per node.  Label is the
    smallest left node of the component.
    """
    pairs = edges.select(left, right).distinct()
    centres = pairs.groupBy(right).agg(F.min(left).alias("_centre"))
    links = pairs.join(centres, right).select(left, "_centre")
    return connected_components(links, left, "_centre").withColumnRenamed("node", left)
