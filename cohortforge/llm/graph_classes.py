"""Classes of linked items: connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours of every item to its least neighbour instead of the item itself.

    ``edges`` holds (a, b) with a > b.  With ``larger_only`` an item's larger neighbours are
    tied, else its smaller ones and the item itself.
    """
    if larger_only:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        tied = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        tied = (edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .unionByName(least.select("a", F.col("least").alias("b"))))
    return tied.where("a <> b").distinct()


def connected_classes(edges: DataFrame) -> DataFrame:
    """(item, class): the least item reachable from each item of an (a, b) edge table of longs.

    Alternates tying larger and smaller neighbours to the least one until the edges form
    stars; the number of passes grows with the logarithm of the longest chain.  Each pass
    is cut off from its lineage on shared storage.  Items without an edge to another item
    are absent.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("class")).unionByName(
                edges.select(F.col("b").alias("item"), F.col("b").alias("class")).distinct())
        before = state
        edges = _hook(_hook(edges, True), False).checkpoint()
