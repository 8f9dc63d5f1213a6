"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featline.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links (a, b)``.

    Returns ``(node, component)`` for every node that reaches a smaller one; all others
    are the smallest of their component.
    Each pass points every node at the smallest node near it (large-star, then
    small-star), so long chains shrink in a logarithmic number of passes.  A pass
    moves at most the links it was given, and its result is written to the shared
    folder.
    """
    edges = stored(_directed(links.select("a", "b")), "links")
    mark = _state(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        last, mark = mark, _state(edges)
        if mark == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _directed(links: DataFrame) -> DataFrame:
    """Every link once, from its larger to its smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return _directed(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _directed(moved.unionByName(low.select("a", F.col("low").alias("b"))))


def _state(edges: DataFrame) -> tuple:
    """A summary that stays the same only when a pass changed no link."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
