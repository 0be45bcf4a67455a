"""The analysis stage over the relay topics.

The first design reads ``hashtag`` and ``mention`` messages, each a JSON
object ``{"text": ...}``, and ranks ``#`` tokens of the hashtag topic and
``@`` tokens of the mention topic separately (tokens of at least three code
points).  The second reads the ``fulltext`` topic, where each message is a
bare JSON string, and ranks ``#`` tokens of any length.  A consumer that
casts the message bytes to text without decoding the JSON sees quotes and
escapes inside its tokens; that ranking is kept as its own job, to compare
with rankings published that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions import json as J
from trendstream.functions.json import lossy_utf8
from trendstream.functions.text import HASHTAG, MENTION
from trendstream.operators.ranking import top_k
from trendstream.operators.tokens import explode_tokens, token_totals
from trendstream.plans.sql_common import ranked
from trendstream.sources import intake
from trendstream.sources.tables import TEXT_RELAY, read_table

OBJECT_TOPICS = {"hashtag": HASHTAG, "mention": MENTION}
FULLTEXT_TOPIC = "fulltext"
WRONG_SHAPE = "wrong_shape"
RELAY_MIN_LENGTH = 3


def _relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TEXT_RELAY)


def decoded_relay(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Relay messages with their usable ``text`` (null when unusable)."""
    decoded = intake.decode_records(raw, list(dict.fromkeys(keep + ["topic", "value"])))
    doc = F.col(intake.DOC)
    text = (F.when(F.col("topic") == FULLTEXT_TOPIC,
                   F.when(F.col("is_string"), F.variant_get(doc, "$", "string")))
            .otherwise(F.when(F.col("is_object"), J.json_string(doc, "$.text"))))
    return decoded.withColumn("text", text)


def object_topic_tokens(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Tokens of the hashtag and mention topics, each topic with its own marker."""
    keep = keep or []
    msgs = (decoded_relay(raw.where(F.col("topic").isin(*OBJECT_TOPICS)), keep)
            .where(F.col("text").isNotNull()))
    words = F.split(F.col("text"), " ", -1)
    marker = F.when(F.col("topic") == "hashtag", F.lit(HASHTAG)).otherwise(F.lit(MENTION))
    kept = F.filter(words, lambda t: t.startswith(marker) & (F.char_length(t) >= RELAY_MIN_LENGTH))
    return msgs.select(*keep, F.col("topic").alias("kind"), F.explode(kept).alias("token"))


def analyze_relay_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags of the hashtag topic and mentions of the mention topic."""
    totals = token_totals(object_topic_tokens(_relay(spark, tables_dir)))
    return top_k(totals, group=["kind"]).select("kind", "rank", "token", "frequency")


def fulltext_topic_texts(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    msgs = decoded_relay(raw.where(F.col("topic") == FULLTEXT_TOPIC), keep)
    return msgs.where(F.col("text").isNotNull()).select(*keep, "text")


def analyze_fulltext_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags on the full-text topic, each message decoded first."""
    tokens = explode_tokens(fulltext_topic_texts(_relay(spark, tables_dir)), "text", (HASHTAG,), 1)
    return top_k(token_totals(tokens)).select("rank", "token", "frequency")


def wire_texts(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Full-text messages as text, undecoded: quotes and escapes stay."""
    keep = keep or []
    return (raw.where((F.col("topic") == FULLTEXT_TOPIC) & F.col("value").isNotNull())
            .select(*keep, lossy_utf8(F.col("value")).alias("text")))


def analyze_fulltext_topic_wire_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full-text ranking over undecoded message text: bytes cast to text, quotes kept."""
    tokens = explode_tokens(wire_texts(_relay(spark, tables_dir)), "text", (HASHTAG,), 1)
    return top_k(token_totals(tokens)).select("rank", "token", "frequency")


def relay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay messages the analysis stage cannot use, with the reason."""
    msgs = decoded_relay(_relay(spark, tables_dir), ["relay_offset"])
    reason = (F.when(F.col("value").isNull(), F.lit(intake.NULL_VALUE))
              .when(~F.col("utf8_ok"), F.lit(intake.INVALID_UTF8))
              .when(F.col(intake.DOC).isNull(), F.lit(intake.INVALID_JSON))
              .when(F.col("text").isNull(), F.lit(WRONG_SHAPE)))
    return (msgs.select("relay_offset", "topic", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# Cross-check SQL (DuckDB).
_RELAY_DECODED = """
decoded AS (SELECT relay_offset, topic, value, TRY(decode(value)) AS s FROM text_relay),
typed AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) END AS doc_type FROM decoded),
usable AS (
  SELECT *, CASE
    WHEN topic = 'fulltext' AND doc_type = 'VARCHAR' THEN s ->> '$'
    WHEN topic <> 'fulltext' AND doc_type = 'OBJECT' AND json_type(s, '$.text') = 'VARCHAR'
      THEN json_extract_string(s, '$.text') END AS text
  FROM typed
)"""

ANALYZE_RELAY_TOPICS_SQL = "WITH " + _RELAY_DECODED + """,
tokens AS (SELECT topic AS kind, unnest(string_split(text, ' ')) AS token FROM usable
           WHERE topic IN ('hashtag', 'mention') AND text IS NOT NULL),
t AS (SELECT kind, token, count(*) AS frequency FROM tokens
      WHERE starts_with(token, CASE kind WHEN 'hashtag' THEN '#' ELSE '@' END) AND length(token) >= 3
      GROUP BY kind, token)""" + ranked("t", partition="kind")

ANALYZE_FULLTEXT_TOPIC_SQL = "WITH " + _RELAY_DECODED + """,
tokens AS (SELECT unnest(string_split(text, ' ')) AS token FROM usable WHERE topic = 'fulltext' AND text IS NOT NULL),
t AS (SELECT token, count(*) AS frequency FROM tokens WHERE starts_with(token, '#') GROUP BY token)""" + ranked("t")

RELAY_QUARANTINE_SQL = "WITH " + _RELAY_DECODED + """
SELECT relay_offset, topic, CASE
  WHEN value IS NULL THEN 'null_value'
  WHEN s IS NULL THEN 'invalid_utf8'
  WHEN doc_type IS NULL THEN 'invalid_json'
  ELSE 'wrong_shape' END AS reason
FROM usable WHERE text IS NULL"""
