"""The ingest side: typing, quarantining, routing and cleaning intake records.

The first design's ingest stage routes each status's text to a ``hashtag``
and/or ``mention`` relay topic as ``{"text": ...}``; the second resolves the
full text, cleans it to ASCII on one line and publishes it as a bare JSON
string.  Records the jobs cannot use are kept aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.functions import json as J
from trendstream.functions.json import lossy_utf8
from trendstream.functions.text import HASHTAG, MENTION
from trendstream.functions.time import utc_day
from trendstream.plans.sql_common import DECODED_STATUS_WIRE, FULL_TEXT, OWN_ID, STATUSES
from trendstream.operators.ranking import top_k
from trendstream.operators.tokens import token_array
from trendstream.plans.trends import TOP_LEVEL_MIN_LENGTH, cleaned_full_text
from trendstream.sources import intake
from trendstream.sources.tables import STATUS_WIRE, read_table

TYPED_FIELDS = ["status_id", "lang", "text", "screen_name", "lon", "lat",
                "full_text", "rt_text", "rt_full_text"]

# Records that parse but lack an author or a resolvable full text.
NO_AUTHOR_OR_TEXT = "no_author_or_text"


def _wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STATUS_WIRE)


def typed_statuses(raw: DataFrame) -> DataFrame:
    """Every record holding a JSON object, with the typed fields the jobs use."""
    decoded = intake.decode_records(raw, ["wire_offset", "arrived_at"])
    typed = intake.with_fields(decoded, TYPED_FIELDS)
    return typed.where(F.col("is_object")).select("wire_offset", "arrived_at", *TYPED_FIELDS)


def parse_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed status table: one row per record that is a JSON object."""
    return typed_statuses(_wire(spark, tables_dir))


def classified_records(raw: DataFrame) -> DataFrame:
    """Every record with its ``reason`` (null for a usable status)."""
    return decode_intake(raw).select("wire_offset", "arrived_at", "value", "reason")


def decode_intake(raw: DataFrame, full_text: bool = False) -> DataFrame:
    """Every record decoded once: ``text`` and ``reason``, and with ``full_text``
    also ``author`` and the resolved ``full_text``.

    Jobs that need several outputs from the same records (kept rows,
    quarantine, counts) derive them all from this one decode.
    """
    decoded = intake.decode_records(raw, ["wire_offset", "arrived_at", "value"])
    doc = F.col(intake.DOC)
    text = intake.FIELD_EXPRS["text"](doc)
    cols = ["wire_offset", "arrived_at", "value", text.alias("text"),
            intake.record_reason(F.col("value"), text).alias("reason")]
    if full_text:
        author = J.json_string(doc, "$.user.screen_name")
        source = intake.full_text_source(doc)
        cols += [author.alias("author"),
                 F.when(author.isNotNull(), intake.resolved_text(source, doc)).alias("full_text")]
    return decoded.select(*cols)


def route(statuses: DataFrame) -> DataFrame:
    """Route statuses (``wire_offset``, ``text``) to the hashtag and/or mention topic."""
    topics = F.filter(F.array(F.when(F.col("text").contains(HASHTAG), F.lit("hashtag")),
                              F.when(F.col("text").contains(MENTION), F.lit("mention"))),
                      lambda t: t.isNotNull())
    return statuses.select("wire_offset", F.explode(topics).alias("topic"), "text")


def quarantine_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the trend jobs cannot use, with the reason and the raw text."""
    rejected = classified_records(_wire(spark, tables_dir)).where(F.col("reason").isNotNull())
    return rejected.select("wire_offset", "arrived_at", "reason",
                           lossy_utf8(F.col("value")).alias("raw"))


def without_full_text(decoded: DataFrame) -> DataFrame:
    """Records of ``decode_intake`` that lack an author or a full text, with the reason."""
    return decoded.where(F.col("full_text").isNull()).select(
        "wire_offset", "arrived_at", F.coalesce(F.col("reason"), F.lit(NO_AUTHOR_OR_TEXT)).alias("reason"))


def quarantine_uncleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records without a cleaned full text, with the reason."""
    return without_full_text(decode_intake(_wire(spark, tables_dir), full_text=True))


def malformed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of unusable records by reason, and their share of the day.

    One aggregation per (day, reason), usable records included, so the
    day's total comes from the same pass.
    """
    rows = classified_records(_wire(spark, tables_dir)).select(
        utc_day(F.col("arrived_at")).alias("day"), "reason")
    counts = rows.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("records"))
    day_total = F.sum("records").over(Window.partitionBy("day"))
    return (counts.withColumn("share", (F.col("records") / day_total).cast("double"))
            .where(F.col("reason").isNotNull()).select("day", "reason", "records", "share"))


def routed_statuses(raw: DataFrame) -> DataFrame:
    """Statuses routed to the hashtag and/or mention relay topic."""
    return route(intake.statuses(raw, [], keep=["wire_offset"]))


def ingest_route_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status's text routed to the hashtag and/or mention topic."""
    return routed_statuses(_wire(spark, tables_dir))


def text_object_message(text: Column) -> Column:
    """The relay message for a text: the JSON object ``{"text": ...}``."""
    return F.to_json(F.struct(text.alias("text")))


def json_string_message(text: Column) -> Column:
    """The full-text message for a text: the text as a bare JSON string."""
    return F.to_json(text.cast("variant"))


def relay_object_messages(routed: DataFrame) -> DataFrame:
    """Relay messages as published: topic and the JSON object ``{"text": ...}``."""
    return routed.select("topic", text_object_message(F.col("text")).alias("value"))


def ingest_clean_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authored statuses with resolved full text, cleaned to ASCII on one line."""
    return cleaned_full_text(_wire(spark, tables_dir), keep=["wire_offset"]).select(
        "wire_offset", "author", "text")


def fulltext_messages(cleaned: DataFrame) -> DataFrame:
    """Full-text relay messages: each text as a bare JSON string."""
    return cleaned.select(F.lit("fulltext").alias("topic"), json_string_message(F.col("text")).alias("value"))


def _status_ids(raw: DataFrame) -> DataFrame:
    """Statuses that have an id."""
    st = intake.statuses(raw, ["own_id"], keep=["wire_offset", "arrived_at", "value"])
    return st.withColumnRenamed("own_id", "status_id").where(F.col("status_id").isNotNull())


def dedupe_redelivered_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per status: its first delivery and how often it was delivered.

    Two aggregation steps, both with map-side partial aggregation: first per
    (status, value digest), then per status, so a status delivered very often
    never gathers its copies in one task.
    """
    st = _status_ids(_wire(spark, tables_dir)).withColumn("digest", F.sha2(F.col("value"), 256))
    per_value = st.groupBy("status_id", "digest").agg(
        F.min("wire_offset").alias("first_offset"), F.min_by("arrived_at", "wire_offset").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("n"))
    per_status = per_value.groupBy("status_id").agg(
        F.min_by("first_arrived_at", "first_offset").alias("first_arrived_at"), F.min("first_offset").alias("first_offset"),
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_values"))
    return per_status.select("status_id", "first_offset", "first_arrived_at", "deliveries", "distinct_values")


def first_delivery_tokens(raw: DataFrame, markers=(HASHTAG,), min_length: int = 3) -> DataFrame:
    """For each status id, the counted tokens of its first delivery (smallest offset).

    Only the token arrays travel through the shuffle, and ``min_by``
    aggregates partially, so the copies of a status delivered many times
    are reduced in each task before they meet.
    """
    st = _status_ids(raw).select("status_id", "wire_offset",
                                 token_array(F.col("text"), tuple(markers), min_length).alias("tokens"))
    return st.groupBy("status_id").agg(F.min_by(F.col("tokens"), F.col("wire_offset")).alias("tokens"))


def trending_hashtags_once_per_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags counting each status once, however often it was delivered."""
    firsts = first_delivery_tokens(_wire(spark, tables_dir), (HASHTAG,), TOP_LEVEL_MIN_LENGTH)
    tokens = firsts.select(F.explode("tokens").alias("token"))
    totals = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("frequency"))
    return top_k(totals).select("rank", "token", "frequency")


# Cross-check SQL (DuckDB).
PARSE_STATUS_SQL = "WITH " + DECODED_STATUS_WIRE + """
SELECT wire_offset, arrived_at,
  CASE WHEN json_type(s, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, '$.id') AS BIGINT) END AS status_id,
  CASE WHEN json_type(s, '$.lang') = 'VARCHAR' THEN json_extract_string(s, '$.lang') END AS lang,
  CASE WHEN json_type(s, '$.text') = 'VARCHAR' THEN json_extract_string(s, '$.text') END AS text,
  CASE WHEN json_type(s, '$.user.screen_name') = 'VARCHAR' THEN json_extract_string(s, '$.user.screen_name') END AS screen_name,
  CASE WHEN json_type(s, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(s, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(s, '$.coordinates.coordinates[0]') AS DOUBLE) END AS lon,
  CASE WHEN json_type(s, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(s, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(s, '$.coordinates.coordinates[1]') AS DOUBLE) END AS lat,
  CASE WHEN json_type(s, '$.extended_tweet.full_text') = 'VARCHAR' THEN json_extract_string(s, '$.extended_tweet.full_text') END AS full_text,
  CASE WHEN json_type(s, '$.retweeted_status.text') = 'VARCHAR' THEN json_extract_string(s, '$.retweeted_status.text') END AS rt_text,
  CASE WHEN json_type(s, '$.retweeted_status.extended_tweet.full_text') = 'VARCHAR'
       THEN json_extract_string(s, '$.retweeted_status.extended_tweet.full_text') END AS rt_full_text
FROM typed WHERE doc_type = 'OBJECT'"""

_REASONS = "WITH " + DECODED_STATUS_WIRE + """,
reasons AS (
  SELECT wire_offset, arrived_at, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN s IS NULL THEN 'invalid_utf8'
    WHEN doc_type IS NULL THEN 'invalid_json'
    WHEN doc_type <> 'OBJECT' THEN 'not_object'
    WHEN coalesce(json_type(s, '$.text'), '') <> 'VARCHAR'
         AND (json_exists(s, '$.limit') OR json_exists(s, '$.delete')) THEN 'notice'
    WHEN coalesce(json_type(s, '$.text'), '') <> 'VARCHAR' THEN 'no_text'
  END AS reason FROM typed
)"""

MALFORMED_REPORT_SQL = _REASONS + """,
days AS (SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, reason FROM reasons)
SELECT day, reason, count(*) AS records,
  CAST(count(*) AS DOUBLE) / any_value(day_total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY day) AS day_total FROM days)
WHERE reason IS NOT NULL GROUP BY day, reason"""

INGEST_ROUTE_STATUSES_SQL = "WITH " + STATUSES + """
SELECT wire_offset, 'hashtag' AS topic, text FROM statuses WHERE contains(text, '#')
UNION ALL
SELECT wire_offset, 'mention' AS topic, text FROM statuses WHERE contains(text, '@')"""

_STATUS_IDS = "WITH " + STATUSES + """,
ids AS (
  SELECT wire_offset, arrived_at, text, value, """ + OWN_ID + """ AS status_id
  FROM statuses JOIN decoded USING (wire_offset, arrived_at, s)
)"""

DEDUPE_REDELIVERED_STATUSES_SQL = _STATUS_IDS + """
SELECT status_id, min(wire_offset) AS first_offset, arg_min(arrived_at, wire_offset) AS first_arrived_at,
  count(*) AS deliveries, count(DISTINCT value) AS distinct_values
FROM ids WHERE status_id IS NOT NULL GROUP BY status_id"""

TRENDING_HASHTAGS_ONCE_PER_STATUS_SQL = _STATUS_IDS + """,
firsts AS (SELECT status_id, arg_min(text, wire_offset) AS text FROM ids WHERE status_id IS NOT NULL GROUP BY status_id),
tokens AS (SELECT unnest(string_split(text, ' ')) AS token FROM firsts),
t AS (SELECT token, count(*) AS frequency FROM tokens WHERE starts_with(token, '#') AND length(token) >= 3 GROUP BY token)
SELECT CAST(rank AS BIGINT) AS rank, token, frequency FROM (
  SELECT *, row_number() OVER (ORDER BY frequency DESC, token DESC) AS rank FROM t) WHERE rank <= 10"""

INGEST_CLEAN_STATUSES_SQL = "WITH " + FULL_TEXT + """
SELECT wire_offset, author, text FROM cleaned"""
