"""Accounts that keep reposting the same posts, which can push a hashtag into the rankings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.functions import json as J
from trendstream.operators.components import connected_components
from trendstream.session import cut_lineage
from trendstream.sources import intake
from trendstream.sources.tables import STATUS_WIRE, read_table

#: Two accounts are linked if they share so many originals,
MIN_SHARED = 2
#: and these are at least this part of all originals of the two.
MIN_SHARE = 1 / 3
#: Sets with so many originals that other sets hold too are compared by all parts of them, larger ones pair by pair.
MOST_COMMON = 10
#: ``ONCE[t - 1][n - 1]`` weighs a common part of ``n`` originals: over all parts of a set of at least ``t``, the weights add up to 1.
ONCE = [[(-1) ** (n - t) * math.comb(n - 1, t - 1) if n >= t else 0 for n in range(1, MOST_COMMON + 1)] for t in range(1, MOST_COMMON + 1)]


def reposted_originals(raw: DataFrame) -> DataFrame:
    """Each ``(account, original)`` once, from all reposts with a text."""
    doc = F.col(intake.DOC)
    return (intake.decode_records(raw, []).where("is_object").where(J.json_string(doc, "$.text").isNotNull())
            .select(J.json_string(doc, "$.user.screen_name").alias("account"),
                    J.json_integer(doc, "$.retweeted_status.id").alias("original"))
            .where("account is not null and original is not null").distinct())


def least_shared(a: Column, b: Column, min_shared: int, min_share: float) -> Column:
    """How many originals sets of ``a`` and ``b`` originals must share to be linked."""
    near = F.floor((a + b) * min_share / (1 + min_share))
    return F.greatest(F.lit(min_shared).cast("long"), F.when(near >= min_share * (a + b - near), near).otherwise(near + 1))


def common_originals(items: DataFrame, min_shared: int, min_share: float) -> DataFrame:
    """``items(name, size, members, original)`` that more than one set holds.

    ``common`` is how many of them the set has, ``needed`` how many it shares
    with any linked set, and ``place`` counts the set's originals, rarest first.
    """
    uses = items.groupBy("original").agg(F.count("*").alias("uses"))
    by_name = Window.partitionBy("name")
    return (items.join(uses, "original")
            .withColumn("place", F.row_number().over(by_name.orderBy("uses", "original")))
            .withColumn("common", F.count(F.when(F.col("uses") > 1, 1)).over(by_name))
            .withColumn("needed", least_shared(F.col("size"), F.ceil(F.col("size") * min_share - 1e-9), min_shared, min_share))
            .where("uses > 1 and common >= needed").drop("uses"))


def links_by_parts(common: DataFrame, min_shared: int, min_share: float) -> DataFrame:
    """Links among the sets with at most ``MOST_COMMON`` common originals, without listing the pairs.

    Every set meets, for each part of its originals, the number of sets of each
    size that hold this part too.  Such a set holds several parts in common with
    it, and ``ONCE`` weighs them so that it counts once.  Returns ``name, others,
    near``: the sum of ``others`` is the number of accounts in other sets
    linked to ``name``; ``near`` is one linked set of each size and part, which
    is enough to connect whatever is linked.
    """
    sets = (common.where(F.col("common") <= MOST_COMMON).groupBy("name", "size", "members", "needed")
            .agg(F.sort_array(F.collect_list("original")).alias("originals")))
    parts = cut_lineage(
        sets.withColumn("mask", F.explode(F.expr("sequence(1, shiftleft(1, size(originals)) - 1)")))
        .where(F.bit_count("mask") >= F.col("needed"))
        .select("name", "size", "members", F.expr("filter(originals, (o, i) -> getbit(mask, i) = 1)").alias("part")))
    held = parts.groupBy("part", F.col("size").alias("near_size")).agg(F.sum("members").alias("accounts"), F.min("name").alias("near"))
    least, length = least_shared(F.col("size"), F.col("near_size"), min_shared, min_share), F.size("part")
    own = F.when(F.col("size") == F.col("near_size"), F.col("members")).otherwise(0)
    return (parts.join(held, "part").where(least <= length)
            .select("name", (F.lit(ONCE)[(least - 1).cast("int")][length - 1] * (F.col("accounts") - own)).alias("others"), "near"))


def links_of_large_sets(common: DataFrame, min_shared: int, min_share: float) -> DataFrame:
    """``(a, b)`` for all linked pairs in which a set has more than ``MOST_COMMON`` common originals.

    Two linked sets always share one of their rarest originals: a set of ``n``
    that must share ``m`` is only looked up by its ``n - m + 1`` rarest.  So an
    original that very many accounts repost hardly ever brings them together.
    """
    items = common.select("name", "original")
    looked_up = (common.where(F.col("place") <= F.col("size") - F.col("needed") + 1)
                 .select("name", "size", (F.col("common") > MOST_COMMON).alias("large"), "original"))
    a, b = (looked_up.toDF(side, f"{side}_size", f"{side}_large", "original") for side in "ab")
    sizes = F.least("a_size", "b_size") >= min_share * F.greatest("a_size", "b_size") - 1e-9
    pairs = (a.where("a_large").join(b, "original").where("a < b or (a != b and not b_large)").where(sizes)
             .select("a", "b", "a_size", "b_size").distinct())
    # The smaller set's originals are looked for in the larger one.
    a_first = F.col("a_size") <= F.col("b_size")
    shared = (pairs.withColumn("small", F.when(a_first, F.col("a")).otherwise(F.col("b")))
              .withColumn("large", F.when(a_first, F.col("b")).otherwise(F.col("a")))
              .join(items.withColumnRenamed("name", "small"), "small")
              .join(items.withColumnRenamed("name", "large"), ["large", "original"])
              .groupBy("a", "b", "a_size", "b_size").agg(F.count("*").alias("shared")))
    return shared.where(F.col("shared") >= least_shared(F.col("a_size"), F.col("b_size"), min_shared, min_share)).select("a", "b")


def coordinated(reposts: DataFrame, min_shared: int = MIN_SHARED, min_share: float = MIN_SHARE) -> DataFrame:
    """``account, group_name, links, originals`` for every linked account of ``reposts(account, original)``.

    Rows of ``reposts`` must differ.  Accounts with the same originals are
    compared once, under the name of the first of them, and told apart by two
    64-bit hashes of their sets.
    """
    reposts = cut_lineage(reposts)
    accounts = cut_lineage(reposts.groupBy("account").agg(
        F.count("*").alias("originals"), F.bit_xor(F.xxhash64("original")).alias("key"),
        F.bit_xor(F.xxhash64(F.lit("second"), "original")).alias("key2")).where(F.col("originals") >= min_shared))
    keys = ["originals", "key", "key2"]
    sets = cut_lineage(accounts.groupBy(*keys).agg(F.min("account").alias("name"), F.count("*").alias("members")))
    items = reposts.join(sets.select(F.col("name").alias("account"), F.col("originals").alias("size"), "members"), "account")
    common = cut_lineage(common_originals(items.withColumnRenamed("account", "name"), min_shared, min_share))
    by_parts = cut_lineage(links_by_parts(common, min_shared, min_share))
    pairs = cut_lineage(links_of_large_sets(common, min_shared, min_share))
    members = sets.select(F.col("name").alias("b"), F.col("members").alias("others"))
    links = (pairs.union(pairs.select("b", "a")).join(members, "b").select(F.col("a").alias("name"), "others")
             .union(by_parts.select("name", "others")).groupBy("name").agg(F.sum("others").alias("others")))
    groups = connected_components(by_parts.select(F.col("name").alias("a"), F.col("near").alias("b")).union(pairs)).toDF("name", "root")
    named = cut_lineage(sets.join(links, "name", "left").join(groups, "name", "left").select(
        *keys, F.coalesce("root", "name").alias("group_name"),
        (F.coalesce("others", F.lit(0)) + F.col("members") - 1).alias("links")).where("links > 0"))
    return accounts.join(named, keys).select("account", "group_name", "links", "originals")


def coordinated_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts that share at least two originals and a third of all they reposted."""
    return coordinated(reposted_originals(read_table(spark, tables_dir, STATUS_WIRE)))
