"""Connected components of a link table by alternating stars.

Each round points every node's larger neighbours, then its smaller ones, at the
smallest node it knows, until nothing changes.  Minima are partial aggregates
and are joined back, so a node with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.llm.common import store


def _star(links: DataFrame) -> DataFrame:
    """Links as (node, low) with node > low, each once."""
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    return pairs.distinct()


def _large(links: DataFrame) -> DataFrame:
    both = links.select("node", F.col("low").alias("other")).union(links.select("low", "node"))
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    ahead = links.select(F.col("low").alias("node"), F.col("node").alias("other"))
    return _star(ahead.join(lowest, "node").select(F.col("other").alias("a"), F.col("least").alias("b")))


def _small(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(lowest, "node").select(F.col("low").alias("a"), F.col("least").alias("b"))
    return _star(moved.union(lowest.select("node", "least")))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node with a link, from columns ``a`` and ``b``."""
    stars, before = store(_star(links.select("a", "b")), "links"), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before or not state[0]:
            break
        before = state
        stars = store(_small(_large(stars)), "links")
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select("node", F.col("low").alias("component")).union(roots)
