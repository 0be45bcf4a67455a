"""Communities: groups of a weighted graph's nodes that are linked more than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.session import stored

#: Times that the nodes of a level may move before its communities are merged.
ROUNDS = 5
#: Merging stops once a level raises the modularity by less than this.
LEAST_GAIN = 0.001


def communities(links: DataFrame) -> DataFrame:
    """``(node, community)`` for every node of ``links(a, b, weight)``, named by the community's smallest node.

    ``links`` holds each unordered pair once, with a positive whole weight.
    Follows Blondel et al., "Fast unfolding of communities in large networks"
    (2008): nodes move to the neighbouring community that raises the
    modularity most, then each community becomes one node of a smaller graph,
    until that gains nothing.  All nodes decide at once, but only half of them
    in a round, so that two neighbours seldom swap places forever.  Nodes join
    only communities they have a link to, so no community spans two components.
    """
    links = stored(links.select("a", "b", "weight"))
    total = links.agg(F.sum("weight")).first()[0]
    members = node_weights(links).select("node", F.col("node").alias("community"))
    if not total:
        return members
    quality = modularity(links, total)
    while True:
        moved = settled(links, total)
        merged = stored(merge(links, moved))
        gain = modularity(merged, total) - quality
        if gain > 0:
            members = stored(members.withColumnRenamed("community", "inner")
                                  .join(moved.select(F.col("node").alias("inner"), "community"), "inner")
                                  .select("node", "community"))
        if gain < LEAST_GAIN:
            break
        links, quality = merged, quality + gain
    names = members.groupBy("community").agg(F.min("node").alias("name"))
    return members.join(names, "community").select("node", F.col("name").alias("community"))


def node_weights(links: DataFrame) -> DataFrame:
    """``(node, weight)``: the weight of all ends of links at a node, both ends of those to itself."""
    ends = links.select("weight", F.explode(F.array("a", "b")).alias("node"))
    return ends.groupBy("node").agg(F.sum("weight").alias("weight"))


def modularity(links: DataFrame, total: int) -> float:
    """Modularity of a graph whose every node is a community; its inner links are those of a node to itself."""
    inside = links.where("a = b").agg(F.sum("weight")).first()[0] or 0
    by_chance = node_weights(links).agg(F.sum((F.col("weight") / (2 * total)) ** 2)).first()[0]
    return inside / total - by_chance


def settled(links: DataFrame, total: int) -> DataFrame:
    """``(node, weight, community)`` after the nodes have moved ``ROUNDS`` times."""
    nodes = stored(node_weights(links).withColumn("community", F.col("node")))
    outer = links.where("a != b")
    near = stored(outer.union(outer.select("b", "a", "weight")).toDF("node", "near", "shared"))
    for turn in range(ROUNDS):
        nodes = stored(after_move(near, nodes, total, turn))
    return nodes


def after_move(near: DataFrame, nodes: DataFrame, total: int, turn: int) -> DataFrame:
    """``nodes`` after half of them have joined the community where they add most."""
    sizes = nodes.groupBy("community").agg(F.sum("weight").alias("size"))
    movers = nodes.where(F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0)
    shared = (near.where(F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0)
              .join(nodes.select(F.col("node").alias("near"), "community"), "near")
              .groupBy("node", "community").agg(F.sum("shared").alias("shared")))
    # What a node adds to a community: links to it, less those that chance would give.
    weight = F.col("weight") / (2.0 * total)
    own = movers.join(sizes, "community").select(
        "node", "weight", F.col("community").alias("own"), (weight * (F.col("size") - F.col("weight"))).alias("own_chance"))
    options = shared.join(sizes, "community").join(own, "node")
    best = (options.groupBy("node", "own_chance").agg(
        F.max(F.when(F.col("community") != F.col("own"),
                     F.struct((F.col("shared") - weight * F.col("size")).alias("adds"), "community"))).alias("best"),
        F.coalesce(F.max(F.when(F.col("community") == F.col("own"), F.col("shared"))), F.lit(0)).alias("own_shared"))
        .where("best.adds > own_shared - own_chance + 1e-9").select("node", F.col("best.community").alias("next")))
    return nodes.join(best, "node", "left").select("node", "weight", F.coalesce("next", "community").alias("community"))


def merge(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """The graph whose nodes are the communities of ``nodes``."""
    a, b = (nodes.select(F.col("node").alias(end), F.col("community").alias(f"{end}_community")) for end in "ab")
    return (links.join(a, "a").join(b, "b")
            .groupBy(F.least("a_community", "b_community").alias("a"), F.greatest("a_community", "b_community").alias("b"))
            .agg(F.sum("weight").alias("weight")))
