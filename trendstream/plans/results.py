"""Reading published rankings back from the result topic.

``ranked_tags`` messages are JSON objects token -> count in rank order (one
kind per snapshot); ``ranked_pairs`` messages carry a token as key and its
count as decimal text.  Objects are parsed into an ordered map so that the
written order of entries (the rank) is kept, with each value's JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions import json as J
from trendstream.functions.text import HASHTAG, MENTION, kind_of_token
from trendstream.operators.ranking import top_k
from trendstream.operators.tokens import token_totals
from trendstream.plans.trends import top_level_tokens
from trendstream.sources import intake
from trendstream.sources.tables import RESULT_WIRE, STATUS_WIRE, read_table

RANKED_TAGS = "ranked_tags"
RANKED_PAIRS = "ranked_pairs"


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RESULT_WIRE)


def _is_integer(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("BIGINT")


def snapshot_objects(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``ranked_tags`` records holding a JSON object, with its ordered ``entries``."""
    keep = keep or ["result_offset", "published_at"]
    tags = raw.where(F.col("topic") == RANKED_TAGS)
    decoded = intake.decode_records(tags, list(dict.fromkeys(keep + ["value"])))
    objects = decoded.where(F.col("is_object"))
    return objects.select(*keep, F.col("value").cast("string").alias("snapshot"),
                          J.ordered_entries(F.col("value").cast("string")).alias("entries"))


def valid_snapshots(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Non-empty objects whose values are all integers, with their ``kind``."""
    objs = snapshot_objects(raw, keep)
    valid = (F.size("entries") > 0) & F.forall(F.map_values("entries"), _is_integer)
    first_key = F.element_at(F.map_keys("entries"), 1)
    return objs.where(valid).withColumn("kind", kind_of_token(first_key))


def unpack_entries(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per integer entry, with its 1-based position among those entries."""
    ints = F.map_filter("entries", lambda k, v: _is_integer(v))
    rows = df.select(*keep, F.posexplode(ints).alias("pos", "token", "value"))
    return rows.select(*keep, (F.col("pos") + 1).cast("bigint").alias("rank"), "token",
                       F.variant_get("value", "$", "bigint").alias("frequency"))


def unpack_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published snapshot as ordered rows of token and count."""
    keep = ["result_offset", "published_at"]
    rows = unpack_entries(snapshot_objects(_results(spark, tables_dir), keep), keep)
    return rows.withColumn("kind", kind_of_token(F.col("token")))


def latest_valid_snapshots(raw: DataFrame) -> DataFrame:
    """The valid snapshot with the greatest offset, per kind.

    ``max_by`` aggregates partially on the map side, so each partition sends
    one candidate per kind to the final step.
    """
    valid = valid_snapshots(raw, ["result_offset", "published_at"])
    latest = valid.groupBy("kind").agg(
        F.max_by(F.struct("result_offset", "published_at", "snapshot", "entries"),
                 F.col("result_offset")).alias("s"))
    return latest.select("kind", "s.*")


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid snapshot of each kind, as the dashboard shows it."""
    return latest_valid_snapshots(_results(spark, tables_dir)).select(
        "kind", "result_offset", "published_at", "snapshot")


def dashboard_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows of the newest hashtag snapshot and the newest mention snapshot."""
    latest = latest_valid_snapshots(_results(spark, tables_dir))
    return unpack_entries(latest, ["kind"]).select("kind", "rank", "token", "frequency")


def latest_pair_per_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published count of every token on the key/value ranking topic."""
    raw = _results(spark, tables_dir)
    pairs = raw.where((F.col("topic") == RANKED_PAIRS) & F.col("msg_key").isNotNull()).select(
        "result_offset", "published_at", F.col("msg_key").cast("string").alias("token"),
        F.col("value").cast("string").alias("count_text"))
    pairs = pairs.where(F.col("count_text").rlike(r"\A[0-9]+\z"))
    latest = pairs.groupBy("token").agg(
        F.max_by(F.struct("count_text", "result_offset", "published_at"), F.col("result_offset")).alias("p"))
    return latest.select("token", F.col("p.count_text").try_cast("bigint").alias("frequency"),
                         F.col("p.result_offset").alias("result_offset"),
                         F.col("p.published_at").alias("published_at"))


def classify_snapshot_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key of the published snapshots, as a hashtag or a mention."""
    objs = snapshot_objects(_results(spark, tables_dir), [])
    keys = objs.select(F.explode(F.array_distinct(F.map_keys("entries"))).alias("token"))
    return (keys.groupBy("token").agg(F.count(F.lit(1)).alias("snapshots"))
            .select("token", kind_of_token(F.col("token")).alias("kind"), "snapshots"))


def pack_rankings(ranked: DataFrame, group: list[str]) -> DataFrame:
    """Fold ranked rows into one JSON object token -> count per group, in rank order."""
    packed = ranked.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct("rank", "token", "frequency"))).alias("rows"))
    entries = F.transform("rows", lambda r: F.struct(r["token"], r["frequency"]))
    return packed.select(*group, F.to_json(F.map_from_entries(entries)).alias("snapshot"))


def pack_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kind's current top ten as the JSON object the first design publishes."""
    raw = read_table(spark, tables_dir, STATUS_WIRE)
    ranked = top_k(token_totals(top_level_tokens(raw, (HASHTAG, MENTION))), group=["kind"])
    return pack_rankings(ranked, ["kind"])


# Cross-check SQL (DuckDB).  DuckDB keeps JSON object keys in written order.
_SNAPSHOTS = """
decoded AS (SELECT result_offset, published_at, TRY(decode(value)) AS s FROM result_wire WHERE topic = 'ranked_tags'),
objs AS (SELECT * FROM decoded WHERE (CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) END) = 'OBJECT'),
entries AS (SELECT o.result_offset, o.published_at, o.s, j.key AS token, j.type AS vtype, j.atom, j.id
            FROM objs o, json_each(o.s) j),
per AS (SELECT result_offset, count(*) AS n, bool_and(vtype IN ('BIGINT', 'UBIGINT')) AS all_int,
               arg_min(token, id) AS first_key FROM entries GROUP BY result_offset),
valid AS (SELECT o.result_offset, o.published_at, o.s AS snapshot,
                 CASE WHEN starts_with(first_key, '@') THEN 'mention' ELSE 'hashtag' END AS kind
          FROM objs o JOIN per USING (result_offset) WHERE n > 0 AND all_int),
latest AS (SELECT v.* FROM valid v JOIN (SELECT kind, max(result_offset) AS result_offset FROM valid GROUP BY kind)
           USING (kind, result_offset))"""

UNPACK_SNAPSHOTS_SQL = "WITH " + _SNAPSHOTS + """
SELECT result_offset, published_at,
  CAST(row_number() OVER (PARTITION BY result_offset ORDER BY id) AS BIGINT) AS rank,
  token, CAST(atom AS BIGINT) AS frequency,
  CASE WHEN starts_with(token, '@') THEN 'mention' ELSE 'hashtag' END AS kind
FROM entries WHERE vtype IN ('BIGINT', 'UBIGINT')"""

LATEST_SNAPSHOT_SQL = "WITH " + _SNAPSHOTS + """
SELECT kind, result_offset, published_at, snapshot FROM latest"""

DASHBOARD_SERIES_SQL = "WITH " + _SNAPSHOTS + """
SELECT l.kind, CAST(row_number() OVER (PARTITION BY e.result_offset ORDER BY e.id) AS BIGINT) AS rank,
  e.token, CAST(e.atom AS BIGINT) AS frequency
FROM latest l JOIN entries e USING (result_offset)"""

CLASSIFY_SNAPSHOT_TOKENS_SQL = "WITH " + _SNAPSHOTS + """
SELECT token, CASE WHEN starts_with(token, '@') THEN 'mention' ELSE 'hashtag' END AS kind,
  count(DISTINCT result_offset) AS snapshots
FROM entries GROUP BY token"""

LATEST_PAIR_PER_TOKEN_SQL = """
WITH p AS (
  SELECT result_offset, published_at, decode(msg_key) AS token, decode(value) AS v FROM result_wire
  WHERE topic = 'ranked_pairs' AND msg_key IS NOT NULL AND value IS NOT NULL AND regexp_full_match(TRY(decode(value)), '[0-9]+')
)
SELECT token, arg_max(CAST(v AS BIGINT), result_offset) AS frequency, max(result_offset) AS result_offset,
  arg_max(published_at, result_offset) AS published_at
FROM p GROUP BY token"""
