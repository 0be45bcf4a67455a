"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``, root being its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until every node
    hangs directly on its root, which takes a number of rounds logarithmic
    in the size of a component.  Every step is an aggregate and a join on
    the node, so a node with very many links is split like any skewed join
    key.  Links of a node to itself are ignored; without links, no rows.
    """
    stars = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .distinct())
    before = None
    while (now := state(stars)) != before and now[0]:
        before = now
        both = stars.union(stars.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        least = large.groupBy("node").agg(F.min("near").alias("low"))
        small = large.join(least, "node").where("near != low").select(F.col("near").alias("node"), "low").union(least)
        stars = cut_lineage(small.toDF("node", "root").distinct())
    return stars.union(stars.select("root", "root").distinct())


def state(stars: DataFrame) -> tuple:
    """Row count and order-free checksum, equal for equal sets of links."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
