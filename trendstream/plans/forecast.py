"""Forecasting how often each hashtag will be used in the hours of the coming day.

A forecast mixes simple expectations: a token's use in the same hour a day
earlier and on all earlier days, and its average use of late and of all time,
both spread over the day as all hashtags are.  How much each one counts is
fitted by least squares to the latest days, each forecast from those before it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.text import HASHTAG
from trendstream.functions.time import MICROS_PER_DAY
from trendstream.operators.tokens import explode_tokens
from trendstream.plans.trends import TOP_LEVEL_MIN_LENGTH
from trendstream.session import cut_lineage
from trendstream.sources.intake import statuses
from trendstream.sources.tables import STATUS_WIRE, read_table

HOURS = 24
#: Latest days that the mix is fitted to.
FITTED_DAYS = 3
EXPECTATIONS = ["same_hour", "hour_average", "average", "recent_by_hour", "average_by_hour"]


def hourly_counts(raw: DataFrame) -> tuple[DataFrame, int | None]:
    """``(token, day, hour, n)`` of all hashtags, days since the epoch, and the latest day with a status."""
    hour = F.floor(F.unix_micros("arrived_at") / (MICROS_PER_DAY // HOURS))
    posts = (statuses(raw.where("arrived_at is not null"), [], keep=["arrived_at"])
             .select(F.floor(hour / HOURS).alias("day"), F.pmod(hour, F.lit(HOURS)).alias("hour"), "text"))
    tokens = explode_tokens(posts, "text", (HASHTAG,), TOP_LEVEL_MIN_LENGTH, keep=["day", "hour"])
    return cut_lineage(tokens.groupBy("token", "day", "hour").agg(F.count("*").alias("n"))), posts.agg(F.max("day")).first()[0]


def expectations(counts: DataFrame, day: int) -> DataFrame:
    """For every token used before ``day`` and every hour: the ``EXPECTATIONS`` for that day and the ``actual`` count."""
    on = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    by_hour = counts.where(F.col("day") <= day).groupBy("token", "hour").agg(
        on(F.col("day") < day).alias("earlier"), on(F.col("day") == day - 1).alias("yesterday"), on(F.col("day") == day).alias("actual"))
    used = {row.hour: row.n for row in by_hour.groupBy("hour").agg(F.sum("earlier").alias("n")).collect()}
    total = sum(used.values()) or 1
    profile = F.array(*[F.lit(HOURS * used.get(hour, 0) / total) for hour in range(HOURS)])
    first = counts.agg(F.min("day")).first()[0]
    days = max(1, day - (day if first is None else first))

    tokens = by_hour.groupBy("token").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("earlier", "yesterday", "actual")))).alias("hours"),
        (F.sum("earlier") / (HOURS * days)).alias("average"), (F.sum("yesterday") / HOURS).alias("recent")).where("average > 0")
    rows = tokens.select("*", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("hour"))
    own = F.try_element_at("hours", F.col("hour").cast("bigint"))
    usual = F.get(profile, F.col("hour"))
    value = lambda name: F.coalesce(own[name], F.lit(0)).cast("double")
    return rows.select("token", "hour", value("yesterday").alias("same_hour"), (value("earlier") / days).alias("hour_average"), "average",
                       (F.col("recent") * usual).alias("recent_by_hour"), (F.col("average") * usual).alias("average_by_hour"),
                       value("actual").alias("actual"))


def fitted_mix(counts: DataFrame, day: int) -> np.ndarray:
    """How much each expectation counts, from forecasts of the days before ``day``."""
    past = reduce(DataFrame.unionAll, [expectations(counts, day - i) for i in range(1, FITTED_DAYS + 1)])
    columns = [*EXPECTATIONS, "actual"]
    sums = past.agg(*[F.sum(F.col(a) * F.col(b)) for i, a in enumerate(columns) for b in columns[i:]]).first()
    products = np.zeros((len(columns), len(columns)))
    products[np.triu_indices(len(columns))] = [s or 0.0 for s in sums]
    products += np.triu(products, 1).T
    x, y = products[:-1, :-1], products[:-1, -1]
    if not y.any():
        return np.array([0.0, 0.0, 0.0, 0.0, 1.0])  # too short a past to compare
    return np.linalg.solve(x + 1e-3 * np.trace(x) / len(x) * np.eye(len(x)), y)


def forecast(counts: DataFrame, day: int) -> DataFrame:
    """``token, hour, expected`` for every token used before ``day`` (days since the epoch) and each of its hours."""
    mix = fitted_mix(counts, day)
    expected = reduce(lambda a, b: a + b, [F.col(name) * float(part) for name, part in zip(EXPECTATIONS, mix)])
    start = F.timestamp_seconds((F.lit(day * HOURS) + F.col("hour")) * 3600)
    return expectations(counts, day).select("token", start.alias("hour"), F.greatest(expected, F.lit(0.0)).alias("expected"))


def forecast_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected uses of every hashtag in each hour of the day after the latest one."""
    counts, latest = hourly_counts(read_table(spark, tables_dir, STATUS_WIRE))
    if latest is None:
        return spark.createDataFrame([], "token string, hour timestamp, expected double")
    return forecast(counts, latest + 1)
