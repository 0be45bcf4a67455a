"""Finding new and neighbouring topics behind the all-time leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.functions.text import HASHTAG
from trendstream.functions.time import utc_day
from trendstream.operators.communities import communities
from trendstream.operators.ranking import top_k
from trendstream.operators.tokens import marker_prefilter, token_array
from trendstream.plans.sql_common import STATUSES
from trendstream.plans.trends import TOP_LEVEL_MIN_LENGTH, top_level_tokens
from trendstream.sources.intake import statuses
from trendstream.sources.tables import STATUS_WIRE, read_table


def rising_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hashtags of each UTC day that gained most on the day before.

    Records without an arrival time belong to no day.  A token has one row a
    day before the window, so no task holds more of a token than its days.
    """
    wire = read_table(spark, tables_dir, STATUS_WIRE).where(F.col("arrived_at").isNotNull())
    daily = (top_level_tokens(wire, (HASHTAG,), keep=["arrived_at"])
             .groupBy("token", utc_day(F.col("arrived_at")).alias("day")).agg(F.count("*").alias("frequency")))
    days = Window.partitionBy("token").orderBy("day")
    before = F.when(F.lag("day").over(days) == F.date_sub("day", 1), F.lag("frequency").over(days)).otherwise(0)
    gains = daily.withColumn("gain", F.col("frequency") - before).where("gain > 0")
    return top_k(gains, count_col="gain", group=["day"]).select("day", "rank", "token", "frequency", "gain")


def hashtag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(a, b, statuses)``: how many statuses use two hashtags together, each unordered pair once.

    A pair's partners are generated token by token, so a very long status
    never has all its pairs in memory.
    """
    st = statuses(read_table(spark, tables_dir, STATUS_WIRE), [], keep=[])
    tokens = F.array_sort(F.array_distinct(token_array(F.col("text"), (HASHTAG,), TOP_LEVEL_MIN_LENGTH)))
    sets = st.where(marker_prefilter(F.col("text"), (HASHTAG,))).select(tokens.alias("tokens")).where(F.size("tokens") > 1)
    return (sets.select("tokens", F.posexplode("tokens").alias("i", "a"))
            .select("a", F.explode(F.slice("tokens", F.col("i") + 2, F.size("tokens"))).alias("b"))
            .groupBy("a", "b").agg(F.count("*").alias("statuses")))


def related_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hashtag, the ten others that most statuses use together with it.

    Pairs are mirrored only after they are counted.
    """
    pairs = hashtag_pairs(spark, tables_dir)
    both = pairs.select("statuses", F.inline(F.array(
        F.struct(F.col("a").alias("token"), F.col("b").alias("related")),
        F.struct(F.col("b").alias("token"), F.col("a").alias("related")))))
    return top_k(both, count_col="statuses", key_col="related", group=["token"]).select(
        "token", "rank", "related", "statuses")


def hashtag_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags sorted into topics by which ones are used together, so that a trend shows as one subject.

    A topic is named by its first hashtag in code-point order.  Hashtags that
    are always used alone have no topic and no row.
    """
    pairs = hashtag_pairs(spark, tables_dir).withColumnRenamed("statuses", "weight")
    return communities(pairs).toDF("token", "topic")


# Cross-check SQL (DuckDB).
RISING_HASHTAGS_SQL = "WITH " + STATUSES + """,
tokens AS (SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, unnest(string_split(text, ' ')) AS token
           FROM statuses WHERE arrived_at IS NOT NULL),
daily AS (SELECT day, token, count(*) AS frequency FROM tokens
          WHERE starts_with(token, '#') AND length(token) >= 3 GROUP BY day, token),
gains AS (SELECT d.day, d.token, d.frequency, d.frequency - coalesce(p.frequency, 0) AS gain
          FROM daily d LEFT JOIN daily p ON p.token = d.token AND p.day = d.day - 1)
SELECT day, CAST(rank AS BIGINT) AS rank, token, frequency, gain FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY gain DESC, token DESC) AS rank FROM gains WHERE gain > 0
) WHERE rank <= 10"""

RELATED_HASHTAGS_SQL = "WITH " + STATUSES + """,
numbered AS (SELECT row_number() OVER () AS n, text FROM statuses),
tokens AS (SELECT DISTINCT n, token FROM (SELECT n, unnest(string_split(text, ' ')) AS token FROM numbered)
           WHERE starts_with(token, '#') AND length(token) >= 3),
pairs AS (SELECT a.token, b.token AS related, count(*) AS statuses
          FROM tokens a JOIN tokens b ON a.n = b.n AND a.token <> b.token GROUP BY ALL)
SELECT token, CAST(rank AS BIGINT) AS rank, related, statuses FROM (
  SELECT *, row_number() OVER (PARTITION BY token ORDER BY statuses DESC, related DESC) AS rank FROM pairs
) WHERE rank <= 10"""
