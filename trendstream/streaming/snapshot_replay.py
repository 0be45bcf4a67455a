"""Replaying the intake log, as a stream, into the snapshots of each arrival batch.

A micro-batch of the stream may hold records of any arrival batch.  It writes
the snapshots again from the earliest arrival batch that it touched; for every
arrival batch, readers take the snapshot written last.

Counts are kept twice: per arrival batch, by day, and as totals.  A token's
count before the first touched batch is its total less its counts since then,
so counts of earlier batches are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.json import ordered_entries
from trendstream.operators.replay import running_top_k
from trendstream.plans.replay import FIRST_DESIGN_BATCH_SECONDS, SEGMENT_SECONDS, batch_counts, batch_start
from trendstream.plans.results import pack_rankings, unpack_entries
from trendstream.session import fresh_checkpoint_path
from trendstream.sources.tables import STATUS_WIRE, read_stream_table_in
from trendstream.sources.layers import LayeredState
from trendstream.streaming.runner import BatchState, StreamSettings, run_until_caught_up, start_foreach_batch

COUNTS_SCHEMA = "day BIGINT, batch BIGINT, kind STRING, token STRING, n BIGINT"
TOTALS_SCHEMA = "kind STRING, token STRING, n BIGINT"
SNAPSHOTS_SCHEMA = "batch_start TIMESTAMP, kind STRING, snapshot STRING"
BATCHES_A_DAY = SEGMENT_SECONDS // FIRST_DESIGN_BATCH_SECONDS


def added_up(counts: DataFrame) -> DataFrame:
    """Counts of the same thing as one row."""
    return counts.groupBy(*[c for c in counts.columns if c != "n"]).agg(F.sum("n").alias("n"))


def counts_since(counted: LayeredState, totals: LayeredState, spark: SparkSession, batch_id: int, first: int) -> DataFrame:
    """Counts per arrival batch from ``first`` on, and those of all earlier ones together as the batch before it."""
    since = added_up(counted.before(spark, batch_id).where((F.col("day") >= first // BATCHES_A_DAY) & (F.col("batch") >= first))
                     .drop("day"))
    earlier = added_up(totals.before(spark, batch_id).unionByName(since.select("kind", "token", (-F.col("n")).alias("n"))))
    return since.unionByName(earlier.where("n > 0").withColumn("batch", F.lit(first - 1)))


def start_snapshot_replay(source: DataFrame, settings: StreamSettings, name: str = "snapshot-replay"):
    """Keep the snapshot of every arrival batch and kind; returns (query, snapshots)."""
    counted = LayeredState(settings.path("counts"), COUNTS_SCHEMA, added_up, partition_by=["day"])
    totals = LayeredState(settings.path("totals"), TOTALS_SCHEMA, added_up)
    snapshots = BatchState(settings.path("snapshots"))

    def handle(records: DataFrame, batch_id: int) -> None:
        added = counted.write(batch_counts(records).withColumn("day", F.floor(F.col("batch") / BATCHES_A_DAY)), batch_id)
        totals.write(added_up(added.select("kind", "token", "n")), batch_id)
        first = added.agg(F.min("batch")).first()[0]
        if first is None:
            return
        counts = counts_since(counted, totals, records.sparkSession, batch_id + 1, first)
        ranked = running_top_k(counts, ["kind"], segment_batches=BATCHES_A_DAY)
        ranked = ranked.where(F.col("batch") >= first).select(
            batch_start(F.col("batch"), FIRST_DESIGN_BATCH_SECONDS).alias("batch_start"), "kind", "rank", "token",
            F.col("total").alias("frequency"))
        snapshots.write(pack_rankings(ranked, ["batch_start", "kind"]), batch_id)

    return start_foreach_batch(source, settings, name, "append", handle, keep=False), snapshots


def read_snapshots(spark: SparkSession, snapshots: BatchState) -> DataFrame:
    """The snapshot written last for every arrival batch and kind."""
    stored = snapshots.read_all(spark, schema=SNAPSHOTS_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], SNAPSHOTS_SCHEMA)
    return stored.groupBy("batch_start", "kind").agg(F.max_by("snapshot", "batch_id").alias("snapshot"))


def stream_replay_published_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked rows of the snapshot that each 10-second arrival batch publishes."""
    settings = StreamSettings(fresh_checkpoint_path(spark, "stream-snapshot-replay"))
    query, snapshots = start_snapshot_replay(read_stream_table_in(spark, tables_dir, STATUS_WIRE), settings)
    run_until_caught_up(query)
    entries = read_snapshots(spark, snapshots).select("batch_start", "kind",
                                                      ordered_entries(F.col("snapshot")).alias("entries"))
    return unpack_entries(entries, ["batch_start", "kind"])
