"""What the message log lost before it was read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.sources.tables import PARTITION_LOG, read_table

#: Offsets that one task puts in order at a time.
CHUNK_OFFSETS = 100_000


def missing_offsets(log: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Each unbroken run of offsets that were never delivered, per log partition.

    A log partition can hold most of the log, so its offsets are put in
    order in chunks.  Only the first and last record of each chunk are then
    put in order over the whole partition, to find the runs between chunks.
    """
    place = ["topic", "partition_id"]
    records = (log.where("partition_offset is not null").groupBy(*place, F.col("partition_offset").alias("at"))
               .agg(F.min_by("logged_at", "delivery_id").alias("logged_at"))
               .withColumn("chunk", F.floor(F.col("at") / chunk_offsets)))
    in_chunk = Window.partitionBy(*place, "chunk").orderBy("at")
    steps = (records.select("*", F.lead("at").over(in_chunk).alias("next_at"),
                            F.lead("logged_at").over(in_chunk).alias("next_logged_at"),
                            F.lag("at").over(in_chunk).isNull().alias("is_first"))
             .where("is_first or next_at is null or next_at > at + 1"))
    edge = F.col("is_first") | F.col("next_at").isNull()
    # Runs inside a chunk stay with their chunk; edges meet per log partition.
    across = Window.partitionBy(*place, F.when(~edge, F.col("chunk"))).orderBy("at")
    is_last = F.col("next_at").isNull()
    runs = steps.select(*place, "at", "logged_at",
                        F.when(is_last, F.lead("at").over(across)).otherwise(F.col("next_at")).alias("next_at"),
                        F.when(is_last, F.lead("logged_at").over(across)).otherwise(F.col("next_logged_at")).alias("first_after"))
    return runs.where("next_at > at + 1").select(
        *place, (F.col("at") + 1).alias("first_missing"), (F.col("next_at") - 1).alias("last_missing"),
        (F.col("next_at") - F.col("at") - 1).alias("missing"), F.col("logged_at").alias("last_before"), "first_after")


def lost_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of log records that never arrived, with the times on either side."""
    return missing_offsets(read_table(spark, tables_dir, PARTITION_LOG, spread=False))


# Cross-check SQL (DuckDB).
LOST_LOG_RECORDS_SQL = """
WITH records AS (
  SELECT topic, partition_id, partition_offset AS pos, arg_min({'t': logged_at}, delivery_id).t AS logged_at
  FROM partition_log WHERE partition_offset IS NOT NULL GROUP BY ALL),
steps AS (SELECT *, lead(pos) OVER w AS next_at, lead(logged_at) OVER w AS first_after FROM records
          WINDOW w AS (PARTITION BY topic, partition_id ORDER BY pos))
SELECT topic, partition_id, pos + 1 AS first_missing, next_at - 1 AS last_missing, next_at - pos - 1 AS missing,
  logged_at AS last_before, first_after
FROM steps WHERE next_at > pos + 1"""
