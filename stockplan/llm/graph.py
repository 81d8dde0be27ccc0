"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node id that it can reach.

    `links` has the long columns `a` and `b`.  The result has `node` and
    `component`, one row for each node whose component is not itself.  Each
    round hangs a node's neighbours under the smallest one among them, first
    over the larger neighbours and then over the smaller ones, which turns every
    component into a star in a number of rounds that grows with the logarithm
    of its size.  A node with very many links is only ever summed up or split
    over tasks, never gathered.  No links give an empty table.
    """
    edges = stored(_ordered(links.select("a", "b")), "links")
    state = _summary(edges)
    while state[0]:
        edges = stored(_hang_smaller(_hang_larger(edges)), "links")
        before, state = state, _summary(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return _ordered(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _ordered(moved.union(lowest.select("a", "low")))


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
