"""Publishing what a batch job found, and setting aside what it could not use.

``publish`` turns a job's result into the messages that readers of its topic
expect; ``store_rejects`` writes the records that the job left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.plans import ingest, relay
from trendstream.plans.results import RANKED_PAIRS, RANKED_TAGS, pack_rankings
from trendstream.sources.topics import TopicSink


def snapshot_messages(ranked: DataFrame, group: list[str]) -> DataFrame:
    """One JSON object token -> count per group, in rank order."""
    return pack_rankings(ranked, group).select(F.lit(RANKED_TAGS).alias("topic"), F.col("snapshot").alias("value"))


def pair_messages(ranked: DataFrame) -> DataFrame:
    """One message per ranked row: the token as key and the count as decimal text."""
    return ranked.select(F.lit(RANKED_PAIRS).alias("topic"), F.col("token").alias("key"),
                         F.col("frequency").cast("string").alias("value"))


def replayed_messages(snapshots: DataFrame) -> DataFrame:
    """Snapshots keyed by arrival batch and kind, so that a later one replaces the earlier."""
    key = F.concat_ws(" ", F.date_format("batch_start", "yyyy-MM-dd'T'HH:mm:ss"), "kind")
    return snapshots.select(F.lit(RANKED_TAGS).alias("topic"), key.alias("key"), F.col("snapshot").alias("value"))


MESSAGES = {
    "ingest_route_statuses": ingest.relay_object_messages,
    "ingest_clean_statuses": ingest.fulltext_messages,
    "ranking_key_value_rows": lambda rows: rows.select(F.lit(RANKED_PAIRS).alias("topic"), "key", "value"),
    "analyze_relay_topics": lambda ranked: snapshot_messages(ranked, ["kind"]),
    "analyze_fulltext_topic": pair_messages,
    "replay_published_snapshots": replayed_messages,
}

REJECTS = {
    "parse_status": ingest.quarantine_malformed,
    "ingest_route_statuses": ingest.quarantine_malformed,
    "ingest_clean_statuses": ingest.quarantine_uncleaned,
    "analyze_relay_topics": relay.relay_quarantine,
    "analyze_fulltext_topic": relay.relay_quarantine,
}


def publish(job: str, result: DataFrame, sink: TopicSink, batch_id: int = 0) -> None:
    """Publish the result of ``job``; the same ``batch_id`` again replaces it in a ``files`` sink."""
    sink.publish(MESSAGES[job](result), batch_id)


def store_rejects(spark: SparkSession, job: str, tables_dir: str, path: str) -> None:
    """Write the records that ``job`` cannot use, with the reason, to a new folder."""
    REJECTS[job](spark, tables_dir).write.parquet(path)
