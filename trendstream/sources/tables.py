"""Access to the feed's log tables stored as Parquet.

Each table is one Parquet dataset below a folder given by the caller.  Only
the columns a job selects are read (Parquet column pruning), and filters on
plain columns such as ``topic`` reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATUS_WIRE = "status_wire"
TEXT_RELAY = "text_relay"
RESULT_WIRE = "result_wire"
SUBSCRIPTIONS = "subscriptions"
PARTITION_LOG = "partition_log"

# Schemas of the log tables, used when a table is read as a stream.
STATUS_WIRE_SCHEMA = ("wire_offset BIGINT, partition_id INT, arrived_at TIMESTAMP, "
                      "topic STRING, msg_key BINARY, value BINARY")
TEXT_RELAY_SCHEMA = "relay_offset BIGINT, arrived_at TIMESTAMP, topic STRING, value BINARY"
RESULT_WIRE_SCHEMA = ("result_offset BIGINT, published_at TIMESTAMP, topic STRING, "
                      "msg_key BINARY, value BINARY")
PARTITION_LOG_SCHEMA = ("delivery_id BIGINT, topic STRING, partition_id BIGINT, partition_offset BIGINT, "
                        "logged_at TIMESTAMP, msg_key BINARY, value BINARY")
SCHEMAS = {STATUS_WIRE: STATUS_WIRE_SCHEMA, TEXT_RELAY: TEXT_RELAY_SCHEMA,
           RESULT_WIRE: RESULT_WIRE_SCHEMA, PARTITION_LOG: PARTITION_LOG_SCHEMA}

# Most input that one micro-batch takes when a stream catches up on a table.
MAX_BATCH_BYTES = 64 << 30


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    """A log table; see ``spread_narrow_scan`` for ``spread``.

    The log tables are read with their declared schema, so no file footer
    is read on the driver to infer it.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(table_path(tables_dir, name))
    return spread_narrow_scan(df) if spread else df


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A log table stored as one large row group is read by a single task,
    which would then decode every record alone.  Such a scan is spread over
    the cluster's default parallelism before decoding, by a hash of its
    first column (the unique record offset), which spreads evenly and needs
    no sort to stay deterministic when a task is retried.  A large table
    already yields at least that many splits and is left as it is, so no
    extra shuffle of raw records happens at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, df.columns[0])
    return df


def read_stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                      ignore_missing: bool = False, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A log table as a file stream: every new Parquet file in ``folder`` is new records.

    Files are taken in order of modification time.  A file that goes while
    its batch is being read (expired, moved away) stops the job, or is
    skipped with ``ignore_missing``.  Spark itself passes over files that
    are gone before their batch starts.  A micro-batch takes at most
    ``max_files_per_trigger`` files or ``max_bytes_per_trigger`` bytes, but
    at least one file.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("ignoreMissingFiles", str(ignore_missing).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def read_stream_table_in(spark: SparkSession, tables_dir: str, name: str, spread: bool = True,
                         ignore_missing: bool = False, max_bytes_per_trigger: int = MAX_BATCH_BYTES) -> DataFrame:
    """A table of a tables folder, read as a stream; it may be one file or a folder of them.

    A single table file arrives as one split, so with ``spread`` each
    micro-batch is spread over the cluster's parallelism by a hash of the
    record offset before it is decoded.  A source that already arrives in
    many partitions (a Kafka topic, a folder of many files) needs no spread.
    """
    # A streaming source takes a folder or a pattern, and a single file only by a pattern.
    path = f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"
    stream = read_stream_table(spark, path, name, ignore_missing=ignore_missing,
                               max_bytes_per_trigger=max_bytes_per_trigger)
    if spread:
        stream = stream.repartition(spark.sparkContext.defaultParallelism, stream.columns[0])
    return stream
