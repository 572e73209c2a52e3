"""Connected components of a graph, in a number of rounds that grows with its logarithm.

Alternating stars: every node points its larger neighbours to the smallest node it knows,
then points its smaller neighbours there as well.  Paths shorten by a constant factor each
round, so a chain of thousands of links ends as quickly as a small group.  Links are
checkpointed every round: lineage stays short and a lost executor only recomputes the
current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.operators.joins import join_with_small_side, materialize


def _redirected(pairs: DataFrame, larger: bool) -> DataFrame:
    """Links from the neighbours ``b`` of each node ``a`` to the smallest of them and ``a``."""
    # Stored first: both sides of the join are then shuffled anew, so Spark can split the
    # rows of a node with very many neighbours.
    least = materialize(pairs.groupBy("a").agg(F.min("b").alias("least"))
                        .withColumn("least", F.least("a", "least")))
    joined = pairs.join(least, "a")
    if larger:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))


def link_components(links: DataFrame) -> DataFrame:
    """Components of the graph whose links are the pairs in ``links`` (columns ``a`` and ``b``).

    Returns ``id`` and ``component``, the smallest id reachable, for every node that is
    linked to a smaller one; the others are their own component.
    """
    links = materialize(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = seen
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = materialize(_redirected(both, larger=True).filter("a <> b").distinct())
        links = materialize(_redirected(outward, larger=False).filter("a <> b").distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Components of nodes that are linked where they share a hub.

    ``nodes``: column ``id`` (bigint).  ``edges``: columns ``id`` and ``hub`` (any
    hashable key linking ids).  Returns ``id`` and ``component``, the smallest id
    reachable through hubs.  A hub shared by n nodes adds n links, not n^2.
    """
    edges = materialize(edges.select("id", "hub").distinct())
    first = edges.groupBy("hub").agg(F.min("id").alias("b"))
    links = join_with_small_side(edges, first, ["hub"]).select(F.col("id").alias("a"), "b")
    return (nodes.select("id").join(link_components(links), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
