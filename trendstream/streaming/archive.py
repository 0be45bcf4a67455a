"""Archiving the message log before its records expire.

A consumer that restarts receives some records again.  A record is known by
its topic, partition and offset, and its first delivery is what the archive
keeps.  Which records have been delivered is remembered as ranges of offsets,
so archived records are never read again.  The archive is stored by topic, and
``archived_table`` hands a topic back in the shape that the other jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.session import fresh_checkpoint_path
from trendstream.sources.tables import PARTITION_LOG, read_stream_table_in
from trendstream.sources.topics import as_log_table
from trendstream.sources.layers import LayeredState
from trendstream.streaming.runner import BatchState, StreamSettings, run_until_caught_up, start_foreach_batch

RECORD = ["topic", "partition_id", "partition_offset"]
ARCHIVE_SCHEMA = ("topic STRING, partition_id BIGINT, partition_offset BIGINT, logged_at TIMESTAMP, "
                  "msg_key BINARY, value BINARY")

# Ranges are cut where a section of this many offsets ends, so that a section is one unit of work.
SECTION_OFFSETS = 1 << 16
SECTION = ["topic", "partition_id", "section"]
RANGES_SCHEMA = "topic STRING, partition_id BIGINT, section BIGINT, low BIGINT, high BIGINT"


def first_deliveries(log: DataFrame) -> DataFrame:
    """Each record once, as it was delivered first."""
    content = F.struct("logged_at", "msg_key", "value")
    return log.groupBy(*RECORD).agg(F.min_by(content, "delivery_id").alias("first")).select(*RECORD, "first.*")


def with_section(records: DataFrame) -> DataFrame:
    return records.withColumn("section", F.floor(F.col("partition_offset") / SECTION_OFFSETS))


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible, section by section."""
    in_order = Window.partitionBy(*SECTION).orderBy("low", "high")
    reach = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("low") <= reach + 1, 0).otherwise(1)
    return (ranges.withColumn("starts", starts).withColumn("number", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*SECTION, "number").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("number"))


def offset_ranges(records: DataFrame) -> DataFrame:
    """The records' offsets as ranges without gaps."""
    offset = F.col("partition_offset")
    return joined_ranges(with_section(records).select(*SECTION, offset.alias("low"), offset.alias("high")))


def not_delivered(records: DataFrame, delivered: DataFrame) -> DataFrame:
    """Records outside the ranges ``delivered``."""
    known = delivered.select(*[F.col(c).alias(f"known_{c}") for c in SECTION], "low", "high")
    same = [F.col(c) == F.col(f"known_{c}") for c in SECTION]
    inside = F.col("partition_offset").between(F.col("low"), F.col("high"))
    return with_section(records).join(known, [*same, inside], "left_anti").drop("section")


def start_archive(log: DataFrame, settings: StreamSettings, name: str = "archive"):
    """Store every record of the log once; returns (query, archive)."""
    archive = BatchState(settings.path("archive"), partition_by=["topic"])
    delivered = LayeredState(settings.path("delivered"), RANGES_SCHEMA, joined_ranges)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = delivered.before(batch.sparkSession, batch_id)
        new = archive.write(not_delivered(first_deliveries(batch), before), batch_id)
        delivered.write(offset_ranges(new), batch_id)

    return start_foreach_batch(log, settings, name, "append", handle, keep=False), archive


def read_archive(spark: SparkSession, archive: BatchState) -> DataFrame:
    """All archived records."""
    records = archive.read_all(spark, schema=ARCHIVE_SCHEMA)
    return spark.createDataFrame([], ARCHIVE_SCHEMA) if records is None else records.drop("batch_id")


def archived_table(records: DataFrame, topics: list[str], table: str) -> DataFrame:
    """Archived topics as the log table ``table``, for the intake, relay and dashboard jobs."""
    return as_log_table(records.where(F.col("topic").isin(topics)).select(
        "topic", F.col("partition_id").alias("partition"), F.col("partition_offset").alias("offset"),
        F.col("logged_at").alias("timestamp"), F.col("msg_key").alias("key"), "value"), table)


def stream_archive_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the message log once, however often it was delivered."""
    settings = StreamSettings(fresh_checkpoint_path(spark, "stream-archive-log"))
    query, archive = start_archive(read_stream_table_in(spark, tables_dir, PARTITION_LOG), settings)
    run_until_caught_up(query)
    return read_archive(spark, archive).select(*[c.split()[0] for c in ARCHIVE_SCHEMA.split(", ")])


# Cross-check SQL (DuckDB).
ARCHIVE_LOG_SQL = """
SELECT topic, partition_id, partition_offset, logged_at, msg_key, value FROM partition_log
QUALIFY row_number() OVER (PARTITION BY topic, partition_id, partition_offset ORDER BY delivery_id) = 1"""
