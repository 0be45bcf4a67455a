"""Bounded-memory summaries of token streams.

- Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``),
  whose registers merge by maximum, so the estimate does not depend on row
  order or on how the input is split.
- Frequencies use a count-min sketch: ``depth`` rows of ``width`` counters,
  built as an aggregate over (row, bucket), whose size is fixed by its
  parameters and never by the data.  An estimate is the minimum of a
  token's counters, never below the true count.
- Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), which
  keeps a fixed number of counters per task and merges them, so one pass and
  one small shuffle find them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count estimates (1%).
DISTINCT_RSD = 0.01


def approx_distinct(df: DataFrame, col: str, group: list[str] | None = None,
                    name: str = "distinct", rsd: float = DISTINCT_RSD) -> DataFrame:
    est = F.approx_count_distinct(col, rsd).cast("bigint").alias(name)
    return df.groupBy(*(group or [])).agg(est)


# Count-min sketch shape: error at most N / WIDTH * e per token with
# probability 1 - exp(-DEPTH).
CMS_DEPTH = 7
CMS_WIDTH = 4096


def _bucket(row: F.Column, token: F.Column, width: int) -> F.Column:
    return F.pmod(F.xxhash64(row, token), F.lit(width)).cast("int")


def count_min_sketch(tokens: DataFrame, depth: int = CMS_DEPTH, width: int = CMS_WIDTH,
                     weight: str | None = None) -> DataFrame:
    """The sketch as a table (row, bucket, count) of at most depth x width rows.

    The aggregate is partial on the map side, so each task sends at most
    depth x width counters to the shuffle, however hot a token is.  With
    ``weight`` each row adds that many occurrences (the sketch is linear,
    so pre-aggregated counts give the same sketch as the occurrences).
    """
    n = F.col(weight) if weight else F.lit(1)
    rows = tokens.select(F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"), "token",
                         n.alias("n"))
    return (rows.select("row", _bucket(F.col("row"), F.col("token"), width).alias("bucket"), "n")
            .groupBy("row", "bucket").agg(F.sum("n").cast("bigint").alias("count")))


def sketch_estimates(sketch: DataFrame, keys: DataFrame, depth: int = CMS_DEPTH,
                     width: int = CMS_WIDTH) -> DataFrame:
    """Look up every token of ``keys`` in the sketch: (token, est).

    The sketch has a fixed size (depth x width rows), so it is broadcast.
    """
    probes = keys.select("token", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    probes = probes.withColumn("bucket", _bucket(F.col("row"), F.col("token"), width))
    joined = probes.join(F.broadcast(sketch), ["row", "bucket"], "left")
    return joined.groupBy("token").agg(F.min(F.coalesce("count", F.lit(0))).cast("bigint").alias("est"))


# A heavy hitter's estimate exceeds the truth by at most N / this.
HITTER_PRECISION = 1000


def heavy_hitters(tokens: DataFrame, share: float, precision: int = HITTER_PRECISION) -> DataFrame:
    """Tokens whose estimated count reaches ``share`` of all occurrences: (token, est).

    ``est`` is at least the true count and at most the true count plus
    N / ``precision``.
    """
    # The sketch's error is 3.5 N / its table size, which is at least 4/3 of the tracked items.
    tracked = 4 * precision
    found = tokens.agg(F.count("token").alias("n"), F.expr(f"approx_top_k(token, {tracked}, {tracked})").alias("top"))
    return (found.select("n", F.inline("top").alias("token", "est"))
            .where(F.col("est") >= F.lit(share) * F.col("n")).select("token", "est"))
