"""How statuses spread by reposts, and whose reposts carry weight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.functions import json as J
from trendstream.functions.text import HASHTAG
from trendstream.operators.tokens import token_array
from trendstream.plans.sql_common import OWN_ID, STATUSES
from trendstream.plans.trends import TOP_LEVEL_MIN_LENGTH
from trendstream.session import cut_lineage
from trendstream.sources import intake
from trendstream.sources.tables import STATUS_WIRE, read_table

#: Share of an account's influence that it passes on to the accounts it reposts.
DAMPING = 0.85
#: Influence is settled once no account's value changes by a greater share in a
#: round.  What later rounds add is at most about six times the last change.
SETTLED = 5e-5


def repost_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reposts, reposting accounts and time span of every reposted status.

    A repost delivered again does not count again.  Spark counts the
    different ids and accounts in two steps, so a status that is reposted
    very often is reduced in many tasks before its counts meet.
    """
    doc = F.col(intake.DOC)
    original = J.json_integer(doc, "$.retweeted_status.id")
    reposts = (intake.decode_records(read_table(spark, tables_dir, STATUS_WIRE), ["wire_offset", "arrived_at"])
               .where("is_object").where(J.json_string(doc, "$.text").isNotNull())
               .select("wire_offset", "arrived_at", original.alias("original_id"),
                       intake.FIELD_EXPRS["own_id"](doc).alias("own_id"),
                       J.json_string(doc, "$.user.screen_name").alias("reposter"),
                       J.json_string(doc, "$.retweeted_status.user.screen_name").alias("author"))
               .where("original_id is not null and own_id is not null"))
    return reposts.groupBy("original_id").agg(
        F.min_by("author", "wire_offset").alias("author"),
        F.count_distinct("own_id").alias("reposts"), F.count_distinct("reposter").alias("reposters"),
        F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"))


def top_posts_per_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hashtag, the ten most reposted posts that use it and have not been withdrawn.

    Author and text come from a post's first repost.  Reposts are counted by
    id in two steps, so a widely shared post is reduced in many tasks.
    """
    doc = F.col(intake.DOC)
    original = "$.retweeted_status"
    text = F.when(J.is_object_at(doc, f"{original}.extended_tweet"), J.json_string(doc, f"{original}.extended_tweet.full_text")
                  ).otherwise(J.json_string(doc, f"{original}.text"))
    is_status = J.json_string(doc, "$.text").isNotNull()
    records = cut_lineage(
        intake.decode_records(read_table(spark, tables_dir, STATUS_WIRE), ["wire_offset"]).where("is_object").select(
            "wire_offset", F.when(is_status, J.json_integer(doc, f"{original}.id")).alias("original_id"),
            intake.FIELD_EXPRS["own_id"](doc).alias("own_id"),
            J.json_string(doc, f"{original}.user.screen_name").alias("author"), text.alias("text"),
            F.when(~is_status, J.json_integer(doc, "$.delete.status.id")).alias("deleted_id"))
        .where("deleted_id is not null or (original_id is not null and own_id is not null)"))
    gone = records.where("deleted_id is not null").select(F.col("deleted_id").alias("original_id"))
    posts = (records.where("original_id is not null").groupBy("original_id", "own_id")
             .agg(F.min(F.struct("wire_offset", "author", "text")).alias("first"))
             .groupBy("original_id").agg(F.min("first").alias("first"), F.count("*").alias("reposts"))
             .join(gone, "original_id", "left_anti").where("first.text is not null")
             .select("original_id", "first.author", "first.text", "reposts"))
    tokens = F.array_distinct(token_array(F.col("text"), (HASHTAG,), TOP_LEVEL_MIN_LENGTH))
    best = Window.partitionBy("token").orderBy(F.desc("reposts"), "original_id")
    return (posts.withColumn("token", F.explode(tokens)).withColumn("rank", F.row_number().over(best).cast("bigint"))
            .where("rank <= 10").select("token", "rank", "original_id", "author", "text", "reposts"))


def repost_links(raw: DataFrame) -> DataFrame:
    """Each different link ``(reposter, author)`` between two accounts once."""
    doc = F.col(intake.DOC)
    return (intake.decode_records(raw, []).where("is_object")
            .select(J.json_string(doc, "$.user.screen_name").alias("reposter"),
                    J.json_string(doc, "$.retweeted_status.user.screen_name").alias("author"))
            .where("reposter != author").distinct())


def influence(links: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """``account, influence, reposted_by`` for every account of ``links(reposter, author)``.

    An account's influence is an equal base share plus what its reposters
    pass on, each in equal parts to all it reposts; accounts that repost
    nobody pass theirs on to everyone.  That last part only scales all values
    alike, so the rounds leave it out and the result is divided by its sum.

    Accounts that nobody reposts keep the value 1, so only the others are
    carried from round to round, each with its latest ``change``.
    """
    degree = links.groupBy("reposter").agg((F.lit(damping) / F.count("*")).alias("part"))
    links = cut_lineage(links.join(degree, "reposter"))
    values = None
    while values is None or values.where(F.col("change") > settled * F.col("value")).limit(1).count():
        if values is None:
            passed = links.withColumns({"value": F.lit(1.0), "change": F.lit(1.0)})
        else:
            passed = links.join(values.withColumnRenamed("account", "reposter"), "reposter", "left")
        # Influence is linear, so changes are passed on just as values are.
        values = cut_lineage(passed.groupBy(F.col("author").alias("account")).agg(
            (F.sum(F.col("part") * F.coalesce("value", F.lit(1.0))) + 1).alias("value"),
            F.sum(F.col("part") * F.coalesce("change", F.lit(0.0))).alias("change")))
    ends = links.select(F.inline(F.array(F.struct(F.col("reposter").alias("account"), F.lit(0).alias("reposted")),
                                         F.struct(F.col("author").alias("account"), F.lit(1).alias("reposted")))))
    accounts = cut_lineage(ends.groupBy("account").agg(F.sum("reposted").alias("reposted_by"))
                           .join(values, "account", "left")
                           .select("account", F.coalesce("value", F.lit(1.0)).alias("value"), "reposted_by"))
    total = accounts.agg(F.sum("value").alias("total")).select("total").scalar()
    return accounts.select("account", (F.col("value") / total).alias("influence"), "reposted_by")


def account_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's influence in the repost network."""
    return influence(repost_links(read_table(spark, tables_dir, STATUS_WIRE)))


# Cross-check SQL (DuckDB).
REPOST_REACH_SQL = "WITH " + STATUSES + f""",
reposts AS (
  SELECT wire_offset, arrived_at, TRY_CAST(json_extract(s, '$.retweeted_status.id') AS BIGINT) AS original_id,
    {OWN_ID} AS own_id,
    CASE WHEN json_type(s, '$.user.screen_name') = 'VARCHAR' THEN json_extract_string(s, '$.user.screen_name') END AS reposter,
    CASE WHEN json_type(s, '$.retweeted_status.user.screen_name') = 'VARCHAR'
         THEN json_extract_string(s, '$.retweeted_status.user.screen_name') END AS author
  FROM statuses WHERE json_type(s, '$.retweeted_status.id') IN ('BIGINT', 'UBIGINT'))
SELECT original_id, arg_min({{'name': author}}, wire_offset).name AS author, count(DISTINCT own_id) AS reposts,
  count(DISTINCT reposter) AS reposters, min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM reposts WHERE original_id IS NOT NULL AND own_id IS NOT NULL GROUP BY original_id"""

TOP_POSTS_PER_HASHTAG_SQL = "WITH " + STATUSES + f""",
reposts AS (
  SELECT wire_offset, TRY_CAST(json_extract(s, '$.retweeted_status.id') AS BIGINT) AS original_id, {OWN_ID} AS own_id,
    json_extract(s, '$.retweeted_status') AS r
  FROM statuses WHERE json_type(s, '$.retweeted_status.id') IN ('BIGINT', 'UBIGINT')),
posts AS (SELECT original_id, count(DISTINCT own_id) AS reposts, arg_min(r, wire_offset) AS r
          FROM reposts WHERE original_id IS NOT NULL AND own_id IS NOT NULL GROUP BY original_id),
gone AS (SELECT TRY_CAST(json_extract(s, '$.delete.status.id') AS BIGINT) AS id FROM objects
         WHERE coalesce(json_type(s, '$.text'), '') <> 'VARCHAR' AND json_type(s, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')),
texts AS (
  SELECT original_id, reposts,
    CASE WHEN json_type(r, '$.user.screen_name') = 'VARCHAR' THEN json_extract_string(r, '$.user.screen_name') END AS author,
    CASE WHEN json_type(r, '$.extended_tweet') = 'OBJECT'
         THEN CASE WHEN json_type(r, '$.extended_tweet.full_text') = 'VARCHAR' THEN json_extract_string(r, '$.extended_tweet.full_text') END
         WHEN json_type(r, '$.text') = 'VARCHAR' THEN json_extract_string(r, '$.text') END AS text
  FROM posts WHERE original_id NOT IN (SELECT id FROM gone WHERE id IS NOT NULL)),
tokens AS (SELECT *, unnest(list_distinct(string_split(text, ' '))) AS token FROM texts WHERE text IS NOT NULL)
SELECT token, CAST(rank AS BIGINT) AS rank, original_id, author, text, reposts FROM (
  SELECT *, row_number() OVER (PARTITION BY token ORDER BY reposts DESC, original_id) AS rank
  FROM tokens WHERE starts_with(token, '#') AND length(token) >= 3)
WHERE rank <= 10"""
