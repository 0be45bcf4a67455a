"""Hashtag and mention rankings over the intake log.

Two text rules exist.  The top-level rule counts each status's own ``text``
as delivered, with tokens of at least three code points, for hashtags
(``#``) and mentions (``@``).  The full-text rule resolves the status's
whole text (own extended text, else the reposted status's extended text,
else its text, else own text), deletes non-ASCII code points, turns LF into
a space and counts ``#`` tokens of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.text import HASHTAG, MENTION, clean_to_ascii_line, json_escape_ascii, \
    kind_of_token, normalize_language, split_on_space
from trendstream.operators.ranking import top_k
from trendstream.operators.tokens import explode_tokens, marker_prefilter, token_array, token_totals
from trendstream.plans.sql_common import FULL_TEXT, STATUSES, ranked
from trendstream.sources.intake import authored, full_text_statuses, statuses
from trendstream.sources.tables import STATUS_WIRE, read_table

TOP_LEVEL_MIN_LENGTH = 3


def _wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STATUS_WIRE)


def top_level_tokens(raw: DataFrame, markers=(HASHTAG, MENTION), keep=None, fields=None) -> DataFrame:
    """Token occurrences of the top-level rule, one row each, with ``kind``."""
    keep = keep or []
    st = statuses(raw, fields or [], keep=keep)
    return explode_tokens(st, "text", tuple(markers), TOP_LEVEL_MIN_LENGTH,
                          keep=[c for c in st.columns if c != "text"])


def cleaned_full_text(raw: DataFrame, keep=None) -> DataFrame:
    """Authored statuses with their resolved, cleaned full text as ``text``."""
    keep = keep if keep is not None else ["wire_offset"]
    st = full_text_statuses(raw, keep=keep)
    return st.select(*keep, "author", clean_to_ascii_line(F.col("full_text")).alias("text"))


def full_text_tokens(raw: DataFrame, keep=None) -> DataFrame:
    keep = keep or []
    return explode_tokens(cleaned_full_text(raw, keep=keep), "text", (HASHTAG,), 1, keep=keep)


def _ranking(tokens: DataFrame) -> DataFrame:
    return top_k(token_totals(tokens)).select("rank", "token", "frequency")


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent hashtags over the top-level text of all statuses."""
    return _ranking(top_level_tokens(_wire(spark, tables_dir), (HASHTAG,)))


def trending_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent mentions (``@name:`` of a repost prefix included)."""
    return _ranking(top_level_tokens(_wire(spark, tables_dir), (MENTION,)))


def token_totals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time totals of every hashtag and mention, and how many statuses hold it.

    Each status's tokens are counted inside the row first (distinct token ->
    occurrences), so one partially aggregated shuffle on the token gives
    both the occurrences and the number of statuses.
    """
    st = statuses(_wire(spark, tables_dir), [], keep=[])
    toks = token_array(F.col("text"), (HASHTAG, MENTION), TOP_LEVEL_MIN_LENGTH)
    per_status = F.transform(F.array_distinct(toks), lambda t: F.struct(
        t.alias("token"), F.size(F.filter(toks, lambda x: x == t)).alias("n")))
    rows = st.where(marker_prefilter(F.col("text"), (HASHTAG, MENTION))).select(
        F.inline(per_status))
    rows = rows.withColumn("kind", kind_of_token(F.col("token")))
    return (rows.groupBy("kind", "token")
            .agg(F.sum("n").cast("bigint").alias("frequency"), F.count(F.lit(1)).alias("statuses")))


def top_k_per_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags and top ten mentions in one pass over the log."""
    totals = token_totals(top_level_tokens(_wire(spark, tables_dir)))
    return top_k(totals, group=["kind"]).select("kind", "rank", "token", "frequency")


def hashtag_totals_full_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of every hashtag in resolved, cleaned full text."""
    return token_totals(full_text_tokens(_wire(spark, tables_dir))).select("token", "frequency")


def trending_hashtags_full_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent hashtags in resolved, cleaned full text."""
    return _ranking(full_text_tokens(_wire(spark, tables_dir)))


def ranking_key_value_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full-text ranking as published rows: token as key, count as decimal text."""
    ranking = trending_hashtags_full_text(spark, tables_dir)
    return ranking.select(F.col("token").alias("key"), F.col("frequency").cast("string").alias("value"))


def wire_quoted_totals(text_col: str, df: DataFrame, keep=None) -> DataFrame:
    """How often each hashtag occurs, as seen in the JSON-encoded form of a text.

    Encoding wraps the text in quotes and escapes some characters but never
    adds or removes a space, so the encoded tokens are the plain tokens
    escaped, the first with a leading quote (so it never starts with ``#``)
    and the last with a trailing quote.  Words are counted before they are
    escaped; different words stay different.
    """
    keep = keep or []
    words = split_on_space(F.col(text_col))
    exploded = df.where(F.col(text_col).contains(HASHTAG)).select(
        *keep, F.size(words).alias("n_words"), F.posexplode(words).alias("pos", "word"))
    kept = exploded.where((F.col("pos") > 0) & F.col("word").startswith(HASHTAG))
    counted = (kept.groupBy(*keep, "word", (F.col("pos") == F.col("n_words") - 1).alias("is_last"))
               .agg(F.count("*").alias("frequency")))
    token = F.concat(json_escape_ascii(F.col("word")), F.when(F.col("is_last"), '"').otherwise(""))
    return counted.select(*keep, token.alias("token"), "frequency")


def trending_hashtags_wire_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-text ranking with tokens taken from the JSON-encoded wire form."""
    cleaned = cleaned_full_text(_wire(spark, tables_dir), keep=[])
    return top_k(wire_quoted_totals("text", cleaned)).select("rank", "token", "frequency")


def trending_hashtags_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags per normalised language; a missing language is its own group."""
    st = statuses(_wire(spark, tables_dir), ["lang"], keep=[])
    st = st.withColumn("lang", normalize_language(F.col("lang")))
    tokens = explode_tokens(st, "text", (HASHTAG,), TOP_LEVEL_MIN_LENGTH, keep=["lang"])
    return top_k(token_totals(tokens, group=["lang"]), group=["lang"]).select(
        "lang", "rank", "token", "frequency")


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses accepted per relay topic and the progress reports (every 100th)."""
    st = statuses(_wire(spark, tables_dir), [], keep=[])
    counts = st.agg(F.count_if(F.col("text").contains(HASHTAG)).alias("hashtag"),
                    F.count_if(F.col("text").contains(MENTION)).alias("mention"))
    rows = counts.select(F.inline(F.array(
        F.struct(F.lit("hashtag").alias("topic"), F.col("hashtag").alias("accepted")),
        F.struct(F.lit("mention").alias("topic"), F.col("mention").alias("accepted")))))
    return (rows.where(F.col("accepted") > 0)
            .withColumn("milestones", F.floor(F.col("accepted") / 100).cast("bigint")))


def top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten authors with most statuses accepted by the full-text ingest."""
    st = full_text_statuses(_wire(spark, tables_dir), keep=[])
    counts = st.groupBy("author").agg(F.count(F.lit(1)).alias("statuses"))
    return top_k(counts, count_col="statuses", key_col="author").select("rank", "author", "statuses")


def full_text_source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each full-text source is chosen, and how often it is missing."""
    st = authored(_wire(spark, tables_dir), keep=[])
    return (st.groupBy("source", F.col("full_text").isNull().alias("dropped"))
            .agg(F.count(F.lit(1)).alias("records")))


# Cross-check SQL (DuckDB), one per query above.
_TOP_LEVEL_TOKENS = STATUSES + """,
tokens AS (SELECT wire_offset, unnest(string_split(text, ' ')) AS token FROM statuses),
counted AS (
  SELECT wire_offset, CASE WHEN starts_with(token, '#') THEN 'hashtag' ELSE 'mention' END AS kind, token
  FROM tokens WHERE (starts_with(token, '#') OR starts_with(token, '@')) AND length(token) >= 3
),
totals AS (SELECT kind, token, count(*) AS frequency, count(DISTINCT wire_offset) AS statuses
           FROM counted GROUP BY kind, token)"""

TRENDING_HASHTAGS_SQL = ("WITH " + _TOP_LEVEL_TOKENS + ", t AS (SELECT token, frequency FROM totals WHERE kind = 'hashtag')"
                         + ranked("t"))
TRENDING_MENTIONS_SQL = ("WITH " + _TOP_LEVEL_TOKENS + ", t AS (SELECT token, frequency FROM totals WHERE kind = 'mention')"
                         + ranked("t"))
TOKEN_TOTALS_SQL = "WITH " + _TOP_LEVEL_TOKENS + " SELECT kind, token, frequency, statuses FROM totals"
TOP_K_PER_KIND_SQL = "WITH " + _TOP_LEVEL_TOKENS + ", t AS (SELECT kind, token, frequency FROM totals)" + ranked("t", partition="kind")

_FULL_TEXT_TOTALS = FULL_TEXT + """,
ft_tokens AS (SELECT unnest(string_split(text, ' ')) AS token FROM cleaned),
ft_totals AS (SELECT token, count(*) AS frequency FROM ft_tokens WHERE starts_with(token, '#') GROUP BY token)"""
HASHTAG_TOTALS_FULL_TEXT_SQL = "WITH " + _FULL_TEXT_TOTALS + " SELECT token, frequency FROM ft_totals"
TRENDING_HASHTAGS_FULL_TEXT_SQL = "WITH " + _FULL_TEXT_TOTALS + ranked("ft_totals")
RANKING_KEY_VALUE_ROWS_SQL = ("WITH " + _FULL_TEXT_TOTALS + ", r AS (" + ranked("ft_totals") +
                              ") SELECT token AS key, CAST(frequency AS VARCHAR) AS value FROM r")

TRENDING_HASHTAGS_PER_LANGUAGE_SQL = "WITH " + STATUSES + """,
st AS (SELECT text, CASE WHEN json_type(s, '$.lang') = 'VARCHAR'
                         THEN lower(trim(json_extract_string(s, '$.lang'))) END AS lang FROM statuses),
tokens AS (SELECT lang, unnest(string_split(text, ' ')) AS token FROM st),
t AS (SELECT lang, token, count(*) AS frequency FROM tokens
      WHERE starts_with(token, '#') AND length(token) >= 3 GROUP BY lang, token)""" + ranked("t", partition="lang")

INGEST_COUNTS_SQL = "WITH " + STATUSES + """,
c AS (SELECT 'hashtag' AS topic, count(*) FILTER (WHERE contains(text, '#')) AS accepted FROM statuses
      UNION ALL
      SELECT 'mention', count(*) FILTER (WHERE contains(text, '@')) FROM statuses)
SELECT topic, accepted, CAST(floor(accepted / 100) AS BIGINT) AS milestones FROM c WHERE accepted > 0"""

TOP_AUTHORS_SQL = "WITH " + FULL_TEXT + """,
a AS (SELECT author, count(*) AS statuses FROM cleaned GROUP BY author)
SELECT CAST(rank AS BIGINT) AS rank, author, statuses FROM (
  SELECT *, row_number() OVER (ORDER BY statuses DESC, author DESC) AS rank FROM a) WHERE rank <= 10"""

FULL_TEXT_SOURCE_COUNTS_SQL = "WITH " + FULL_TEXT + """
SELECT source, full_text IS NULL AS dropped, count(*) AS records FROM resolved GROUP BY ALL"""


def _json_string_sql(col: str) -> str:
    """DuckDB expression: an ASCII text encoded as a JSON string literal."""
    expr = f"replace(replace({col}, '\\', '\\\\'), '\"', '\\\"')"
    short = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}
    for code in list(range(0x20)) + [0x7F]:
        escaped = short.get(code, "\\u%04x" % code)
        expr = f"replace({expr}, chr({code}), '{escaped}')"
    return "'\"' || " + expr + " || '\"'"


TRENDING_HASHTAGS_WIRE_QUOTES_SQL = "WITH " + FULL_TEXT + f""",
wire AS (SELECT {_json_string_sql("text")} AS wire FROM cleaned),
w_tokens AS (SELECT unnest(string_split(wire, ' ')) AS token FROM wire),
w_totals AS (SELECT token, count(*) AS frequency FROM w_tokens WHERE starts_with(token, '#') GROUP BY token)""" + ranked("w_totals")
