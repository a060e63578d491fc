"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps: each replaces links by links to
the smallest neighbour, until every node points straight at the smallest node of
its component. Links are only joined and aggregated, never gathered, and a node
with very many neighbours is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.shared import fixed


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def _print(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    The component is its smallest node. Links to oneself and repeated links
    change nothing; an empty table gives an empty result.
    """
    x, y = F.col(a), F.col(b)
    state = fixed(links.where(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v"))
                  .distinct())
    seen = _print(state)
    while seen[0]:
        state = fixed(_small_star(_large_star(state)))
        now = _print(state)
        if now == seen:
            break
        seen = now
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
