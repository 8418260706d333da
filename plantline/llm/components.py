"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.tables import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours the smallest node it knows."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = both.filter("b > a")
    return larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours join the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").filter("b > least")
    return others.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
        least.select("a", F.col("least").alias("b"))
    )


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, component`` for every node that has a link; component: its smallest node.

    ``links`` has two ``bigint`` columns ``a, b``; direction, repeats and
    self-links do not matter, links holding null are ignored. Alternating
    star contractions shorten every path to its end in a logarithmic number
    of rounds, each an aggregation and a join, so a node with very many
    neighbours is never held by one task. Each round is stored.
    """
    sound = links.filter("a is not null and b is not null and a <> b")
    pairs = sound.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = scratch.store(pairs.distinct())
    mark = _fingerprint(state)
    while mark[0]:
        after = scratch.store(_small_star(_large_star(state).distinct()).distinct())
        now = _fingerprint(after)
        scratch.drop(state)
        state = after
        if now == mark:
            break
        mark = now
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Row count and an order-free hash, to see whether a round changed anything."""
    mixed = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    row = links.agg(F.count(F.lit(1)), mixed).first()
    return row[0], int(row[1] or 0)
