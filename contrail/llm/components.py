"""Connected components of an undirected graph, as a few shuffles per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.corpus import stored


def _fingerprint(edges: DataFrame) -> tuple:
    """Size and order-free checksum of the edge set, to see when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))"),
                           F.expr("sum(xxhash64(root, node) % 1000003)")).first())


def _towards_least(pairs: DataFrame) -> DataFrame:
    """Join every ``far`` end of a node's pairs to the node's least neighbour, itself included."""
    least = pairs.groupBy("near").agg(F.least(F.min("far"), F.col("near")).alias("least"))
    return pairs.join(least, "near")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge to another, root the least node it can reach.

    ``edges`` has two columns of one orderable type. Rounds alternate between
    linking each node's larger neighbours, then its smaller ones, to its least
    neighbour, until nothing changes: the graph becomes a star per component in
    a number of rounds that grows with the logarithm of its size. Hubs are
    aggregated map-side and joined, so no task holds all edges of one node.
    Edges with a null end and loops say nothing and are left out.
    """
    a, b = edges.columns
    stars = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    stars = stored(stars, "edges")
    before, now = None, _fingerprint(stars)
    while now != before:
        both_ways = stars.select(F.col("node").alias("near"), F.col("root").alias("far")).union(
            stars.select(F.col("root").alias("near"), F.col("node").alias("far")))
        larger = (_towards_least(both_ways).where("far > near")
                  .select(F.col("far").alias("near"), F.col("least").alias("far")).distinct())
        linked = _towards_least(larger)
        smaller = (linked.where("far != least").select(F.col("far").alias("node"), F.col("least").alias("root"))
                   .union(linked.select(F.col("near").alias("node"), F.col("least").alias("root"))))
        stars = stored(smaller.where("node != root").distinct(), "edges")
        before, now = now, _fingerprint(stars)
    return stars
