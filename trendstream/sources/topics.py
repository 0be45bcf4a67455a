"""Topics: reading a message log and publishing records to it.

Record encoding is kept apart from transport.  Jobs produce DataFrames with
``topic``, an optional ``key`` and a ``value`` column; a sink delivers them
to Kafka (when the Kafka connector is on the classpath), to Parquet folders
keyed by batch (one folder per topic), or to the log.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.sources import versioned
from trendstream.sources.tables import SCHEMAS, STATUS_WIRE

LOG = logging.getLogger("trendstream.topics")


def read_kafka_log(spark: SparkSession, servers: str, topics: list[str],
                   starting_offsets: str = "earliest", fail_on_data_loss: bool = True,
                   extra_options: dict[str, str] | None = None, table: str = STATUS_WIRE) -> DataFrame:
    """A Kafka subscription as a stream in the shape of the log table ``table``.

    Kafka offsets count per partition, so ``wire_offset`` combines both:
    the partition number in the high bits and the offset in the low
    ``OFFSET_BITS`` bits.  It is unique across partitions and keeps each
    partition's order.  Records that expired before they were read stop the
    job, or are skipped without ``fail_on_data_loss``.
    """
    reader = (spark.readStream.format("kafka")
              .options(**kafka_source_options(servers, topics, starting_offsets, fail_on_data_loss))
              .options(**(extra_options or {})))
    return as_log_table(reader.load(), table)


def as_log_table(records: DataFrame, table: str = STATUS_WIRE) -> DataFrame:
    """Records in Kafka's shape as one of the log tables.

    ``records`` has ``topic``, ``partition``, ``offset``, ``timestamp``,
    ``key`` and ``value``, as Spark's Kafka source gives them.
    """
    renamed = {"partition_id": F.col("partition"), "msg_key": F.col("key"),
               "arrived_at": F.col("timestamp"), "published_at": F.col("timestamp")}
    offset = record_id(F.col("partition"), F.col("offset"))
    columns = [c.split()[0] for c in SCHEMAS[table].split(", ")]
    return records.select(offset.alias(columns[0]), *[renamed.get(c, F.col(c)).alias(c) for c in columns[1:]])


# Bits of a record id that hold the per-partition offset.
OFFSET_BITS = 48


def record_id(partition: F.Column, offset: F.Column) -> F.Column:
    """A log-wide record id from a partition number and its offset."""
    return F.shiftleft(partition.cast("bigint"), OFFSET_BITS) + offset


def kafka_source_options(servers: str, topics: list[str], starting_offsets: str,
                         fail_on_data_loss: bool) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics),
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "true" if fail_on_data_loss else "false"}


@dataclass
class TopicSink:
    """Where published records go.

    ``kind`` is ``kafka`` (``servers`` needed), ``files`` (``path`` needed:
    one versioned Parquet folder per batch, partitioned by topic; a replayed
    batch writes a newer version that replaces the earlier one for readers,
    so a replay never duplicates) or ``log``.  ``on_error`` is
    ``raise`` or ``skip``: with ``skip`` a failed publish is logged and the
    job carries on.  ``names`` renames topics: jobs publish to ``hashtag`` or
    ``ranked_tags``, which a deployment may call otherwise.
    """

    kind: str = "files"
    path: str | None = None
    servers: str | None = None
    on_error: str = "raise"
    options: dict[str, str] = field(default_factory=dict)
    names: dict[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame, batch_id: int) -> None:
        if self.names:
            records = records.replace(self.names, subset=["topic"])
        try:
            self._publish(records, batch_id)
        except Exception:
            if self.on_error != "skip":
                raise
            LOG.exception("publishing batch %s failed; continuing", batch_id)

    def _publish(self, records: DataFrame, batch_id: int) -> None:
        if self.kind == "kafka":
            cols = [c for c in ("topic", "key", "value") if c in records.columns]
            (records.select(*[F.col(c).cast("binary") if c != "topic" else F.col(c) for c in cols])
             .write.format("kafka").option("kafka.bootstrap.servers", self.servers)
             .options(**self.options).save())
        elif self.kind == "files":
            versioned.write_version(records, f"{self.path.rstrip('/')}/batch_id={batch_id}",
                                    partition_by=["topic"])
        elif self.kind == "log":
            for row in records.toLocalIterator():
                LOG.info("%s", row.asDict())
        else:
            raise ValueError(f"unknown sink kind {self.kind!r}")


def read_published(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame | None:
    """Records a ``files`` sink wrote (newest version of each batch), optionally of one topic."""
    root = path.rstrip("/")
    paths = [versioned.latest_version(spark, f"{root}/{name}")
             for name in versioned.list_dirs(spark, root, "batch_id=")]
    paths = [p for p in paths if p is not None]
    if not paths:
        return None
    df = versioned.read_paths(spark, root, paths)
    return df.where(F.col("topic") == topic) if topic else df
