"""Connected components of a link table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: every value in columns ``a`` and ``b`` of ``links`` with the smallest value
    that links lead to from it. An empty table gives an empty result.

    Two steps alternate until nothing changes: every node points its larger neighbours to its smallest one, then
    every node points its smaller neighbours (and itself) there. Each keeps the components and at most the number of links,
    and path lengths shrink by halves. Hot nodes are aggregated before the shuffle and joined by skew-splitting
    joins. Every step is checkpointed.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    seen = None
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("node", "near")
        low = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.join(low, "node").where("near > node").select(F.col("near").alias("hi"), F.col("low").alias("lo"))
        edges = larger.distinct()
        low = edges.groupBy("hi").agg(F.min("lo").alias("low"))
        smaller = edges.join(low, "hi").where("lo > low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        edges = cut_lineage(smaller.union(low.toDF("hi", "lo")).distinct())
        # Equal counts and checksums of two steps in a row: the links have settled as stars.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(roots)
