"""Connected components of a graph too large for one machine.

Edges are rewritten in turn by two steps until they no longer change: every
node links its larger neighbours to its smallest one, then its smaller
neighbours.  Each step keeps the components and shortens the paths, and
they end as stars around the smallest node of each component.  A step is a
grouped minimum joined back to the edges, so a node with very many
neighbours is pre-aggregated and its rows can be split between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.text import stored


def _hooked(edges: DataFrame) -> DataFrame:
    """Each (node, neighbour) with the least of the node and its neighbours."""
    least = edges.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    return (edges.join(least, F.col("a") == F.col("n"))
            .select("a", "b", F.least("a", "m").alias("m")))


def _larger_to_least(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_hooked(both).where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    hooked = _hooked(edges)
    return (hooked.select("a", F.col("m").alias("b"))
            .unionByName(hooked.where(F.col("b") != F.col("m"))
                         .select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(edges: DataFrame, folder: str) -> DataFrame:
    """Rows (node, root) for every node of an edge (a, b) that is not a root itself.

    Node ids are numbers; the root is the smallest id of the component.
    """
    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where(F.col("a") != F.col("b")).distinct(), folder, "edges-0")
    seen, step = _fingerprint(current), 0
    while seen[0]:
        step += 1
        current = stored(_smaller_to_least(_larger_to_least(current)), folder, f"edges-{step}")
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
