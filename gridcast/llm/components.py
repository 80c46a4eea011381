"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import merged
from gridcast.sources.sinks import cut_lineage


def _to_least(links: DataFrame) -> DataFrame:
    """Replace each node's links to others by links of these to the least of them."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return merged(links, least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node, component`` (its smallest node).

    ``links`` has ids ``a`` and ``b``; links of a node to itself or to null and repeated links
    change nothing. Each round points larger, then smaller neighbours to the
    least neighbour, until every component is a star. Rounds grow with the
    logarithm of the longest chain; each is written to the shared folder.
    """
    stars = links.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    before = None
    while True:
        stars = cut_lineage(stars)
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select("node", F.col("other").alias("component")).union(
                stars.select("other", "other").distinct())
        before = state
        both = stars.union(stars.select("other", "node"))
        large = _to_least(both).filter("other > node").select(
            F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct()
        small = _to_least(large)
        stars = small.select("node", F.col("least").alias("other")).union(
            small.filter("other <> least").select("other", "least")).distinct()
