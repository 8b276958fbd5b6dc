"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import written


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every node to the smallest of them (the node counts as its own neighbour).

    With ``larger`` the node looks at all neighbours and moves the larger ones, otherwise it
    looks at the smaller ones and moves them all and itself.
    """
    if larger:
        pairs = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = pairs.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to"))
    moved = pairs.join(smallest, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("to").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("to").alias("b")).union(
            smallest.select("a", F.col("to").alias("b")))
    return moved.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node (``root``) of every node of ``edges`` (``a``, ``b``: bigint) that is not itself one.

    Edges are rewired towards the smallest node of their neighbourhood until they form stars, in
    about log(n) rounds.  Only edges move; a node with very many of them is reduced before the
    shuffle and its joins can be split.  Self-links and nulls are ignored.
    """
    edges = written(edges.select("a", "b").filter("a <> b"), "links")
    before = None
    while True:
        edges = written(_to_smallest(_to_smallest(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
