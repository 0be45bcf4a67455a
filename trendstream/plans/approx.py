"""Approximate answers from compact summaries.

All jobs count the top-level hashtags of the raw statuses (tokens starting
with ``#`` of at least three code points), except the author count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.text import HASHTAG
from trendstream.functions.time import utc_day
from trendstream.operators import sketches
from trendstream.plans.trends import top_level_tokens
from trendstream.session import cut_lineage
from trendstream.sources import intake
from trendstream.sources.tables import STATUS_WIRE, read_table

HEAVY_HITTER_SHARE = 0.01


def _hashtags(spark: SparkSession, tables_dir: str, keep=None) -> DataFrame:
    return top_level_tokens(read_table(spark, tables_dir, STATUS_WIRE), (HASHTAG,), keep=keep)


def approx_distinct_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct hashtags (HyperLogLog++, 1% deviation)."""
    return sketches.approx_distinct(_hashtags(spark, tables_dir), "token", name="distinct_hashtags")


def approx_distinct_hashtags_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct hashtags per UTC day of arrival."""
    tokens = _hashtags(spark, tables_dir, keep=["arrived_at"]).withColumn("day", utc_day(F.col("arrived_at")))
    return sketches.approx_distinct(tokens, "token", group=["day"], name="distinct_hashtags")


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct ``user.screen_name`` values."""
    raw = read_table(spark, tables_dir, STATUS_WIRE)
    decoded = intake.with_fields(intake.decode_records(raw, []), ["screen_name"])
    authors = decoded.where(F.col("is_object") & F.col("screen_name").isNotNull())
    return sketches.approx_distinct(authors, "screen_name", name="distinct_authors")


def approx_hashtag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag with its count-min estimate (never below the true count).

    One pass over the log: tokens are counted per token (partially on the
    map side), the sketch is built from those counts, and every token is
    then looked up in the sketch.
    """
    per_token = cut_lineage(_hashtags(spark, tables_dir).groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    sketch = sketches.count_min_sketch(per_token, weight="n")
    return sketches.sketch_estimates(sketch, per_token.select("token"))


def approx_heavy_hitter_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags making up at least one percent of all occurrences, with upper estimates."""
    return sketches.heavy_hitters(_hashtags(spark, tables_dir), HEAVY_HITTER_SHARE)
