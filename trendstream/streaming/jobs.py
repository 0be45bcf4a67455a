"""The streaming jobs.

Each job has a ``start_*`` function that takes a streaming DataFrame in the
shape of a log table (from Kafka with ``sources.topics.read_kafka_log``, or
from Parquet files with ``sources.tables.read_stream_table``), the job's
settings and its sinks, and returns the running query.  The functions of
``(spark, tables_dir)`` run a job over a table folder until it has caught up
and return its final result; their checkpoints and outputs go to a new
folder below the session's checkpoint root.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.json import ordered_entries
from trendstream.functions.text import HASHTAG, MENTION, clean_to_ascii_line
from trendstream.operators import subscriptions as S
from trendstream.operators.tokens import explode_tokens, token_array
from trendstream.plans import ingest, relay, results
from trendstream.plans.publishing import pair_messages, snapshot_messages
from trendstream.plans.results import RANKED_TAGS
from trendstream.plans.sql_common import STATUSES, ranked
from trendstream.plans.trends import TOP_LEVEL_MIN_LENGTH, cleaned_full_text, top_level_tokens
from trendstream.session import fresh_checkpoint_path
from trendstream.sources import intake
from trendstream.sources.tables import (RESULT_WIRE, STATUS_WIRE, SUBSCRIPTIONS, TEXT_RELAY, read_stream_table_in,
                                        read_table)
from trendstream.sources.topics import TopicSink
from trendstream.streaming.progress import ACCEPTED, TOTALS, ProgressReports
from trendstream.streaming.rankings import start_many_top_k, start_running_top_k
from trendstream.streaming.runner import (AVAILABLE_NOW, BatchState, StreamSettings, every,
                                          run_until_caught_up, start_foreach_batch)

# Refresh intervals of the two designs, for continuously running jobs:
# StreamSettings(checkpoint, FIRST_DESIGN_TRIGGER) and so on.
FIRST_DESIGN_TRIGGER = every(10)
SECOND_DESIGN_TRIGGER = every(60)
RANKING_SCHEMA = "rank bigint, token string, frequency bigint"


# Publishers ---------------------------------------------------------------

def snapshot_publisher(sink: TopicSink, group: list[str]):
    """Publish one JSON object token -> count per group, in rank order.

    A ranking is bounded (k rows per group), so it is published from one
    partition.
    """
    def publish(ranked: DataFrame, batch_id: int) -> None:
        sink.publish(snapshot_messages(ranked, group).coalesce(1), batch_id)
    return publish


def pairs_publisher(sink: TopicSink):
    """Publish each ranked row: the token as key and the count as decimal text."""
    def publish(ranked: DataFrame, batch_id: int) -> None:
        sink.publish(pair_messages(ranked.coalesce(1)), batch_id)
    return publish


def console_publisher():
    """Print the ranking on each trigger.

    A ranking holds at most k rows per group, so it is collected at once.
    """
    def publish(ranked: DataFrame, batch_id: int) -> None:
        order = [c for c in ranked.columns if c != "token"]
        for row in sorted(ranked.collect(), key=lambda r: tuple(r[c] for c in order)):
            print(f"batch {batch_id}: " + ", ".join(f"{k}={v}" for k, v in row.asDict().items()), flush=True)
    return publish


# Rankings -----------------------------------------------------------------

def start_trending(source: DataFrame, settings: StreamSettings, marker: str = HASHTAG,
                   publishers=None, name: str = "trending"):
    """Top ten ``marker`` tokens of the statuses' top-level text."""
    tokens = top_level_tokens(source, (marker,))
    return start_running_top_k(tokens, [], settings, name, publishers)


def start_trending_full_text(source: DataFrame, settings: StreamSettings, publishers=None,
                             name: str = "trending-full-text"):
    """Top ten hashtags of the statuses' resolved, cleaned full text."""
    tokens = explode_tokens(cleaned_full_text(source, keep=[]), "text", (HASHTAG,), 1)
    return start_running_top_k(tokens, [], settings, name, publishers)


def window_publisher(sink: TopicSink):
    """Publish one JSON object token -> count per window and kind, keyed by both."""
    def publish(ranked: DataFrame, batch_id: int) -> None:
        packed = results.pack_rankings(ranked, ["window_start", "kind"])
        key = F.concat_ws(" ", F.date_format("window_start", "yyyy-MM-dd'T'HH:mm'Z'"), "kind")
        sink.publish(packed.select(F.lit(RANKED_TAGS).alias("topic"), key.alias("key"), F.col("snapshot").alias("value")),
                     batch_id)
    return publish


def start_recent_trends(source: DataFrame, settings: StreamSettings, publishers=None, name: str = "recent-trends"):
    """Top ten per kind of each hour by posting time, for an hour from every ten minutes.

    Statuses without a readable posting time are left out.  A late status
    counts in the hours it was posted in, whose rankings are then published
    again.
    """
    tokens = top_level_tokens(source, fields=["created_at"])
    # "Sun Mar 02 14:03:11 +0000 2025"; the weekday adds nothing.
    posted = F.try_to_timestamp(F.regexp_extract("created_at", r"\A[A-Z][a-z]{2} (.*)\z", 1), F.lit("MMM dd HH:mm:ss Z yyyy"))
    tokens = (tokens.select("kind", "token", posted.alias("posted_at")).where("posted_at is not null")
              .select(F.window("posted_at", "1 hour", "10 minutes").start.alias("window_start"), "kind", "token"))
    return start_many_top_k(tokens, "window_start TIMESTAMP, kind STRING", settings, name, publishers,
                            section=F.to_date("window_start"))


def start_relay_rankings(relay_stream: DataFrame, settings: StreamSettings, publishers=None,
                         name: str = "relay-rankings"):
    """Top ten per kind over the hashtag and mention relay topics."""
    tokens = relay.object_topic_tokens(relay_stream)
    return start_running_top_k(tokens, ["kind"], settings, name, publishers)


def start_fulltext_ranking(relay_stream: DataFrame, settings: StreamSettings, publishers=None,
                           name: str = "fulltext-ranking"):
    """Top ten hashtags over the full-text relay topic."""
    tokens = explode_tokens(relay.fulltext_topic_texts(relay_stream), "text", (HASHTAG,), 1)
    return start_running_top_k(tokens, [], settings, name, publishers)


def start_trending_per_subscription(source: DataFrame, subs: DataFrame, settings: StreamSettings,
                                    publishers=None, name: str = "per-subscription"):
    """Top ten hashtags per subscription; a stream-static join with the subscriptions."""
    st = intake.statuses(source, ["lang", "lon", "lat"], keep=["wire_offset"])
    st = st.withColumn("tokens", token_array(F.col("text"), (HASHTAG,), TOP_LEVEL_MIN_LENGTH))
    pairs = S.subscription_pairs(st, subs)
    tokens = pairs.select("sub_id", F.explode("tokens").alias("token"))
    return start_many_top_k(tokens, "sub_id BIGINT", settings, name, publishers)


def _settings(spark: SparkSession, name: str) -> StreamSettings:
    """A new checkpoint folder for one catch-up run.

    The functions of ``(spark, tables_dir)`` catch up on what the table holds
    (available-now) and stop; a live job passes ``FIRST_DESIGN_TRIGGER`` or
    ``SECOND_DESIGN_TRIGGER`` to the ``start_*`` functions instead.
    """
    return StreamSettings(fresh_checkpoint_path(spark, name), dict(AVAILABLE_NOW))


def _final(spark: SparkSession, started, columns: list[str], schema: str) -> DataFrame:
    query, state = started
    run_until_caught_up(query)
    latest = state.latest(spark)
    if latest is None:
        return spark.createDataFrame([], schema)
    return latest.select(*columns)


def _status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stream_table_in(spark, tables_dir, STATUS_WIRE)


def stream_trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags kept current over the intake stream; the final ranking."""
    st = _settings(spark, "stream-trending-hashtags")
    sink = TopicSink("files", path=st.path("published"))
    started = start_trending(_status_stream(spark, tables_dir), st, HASHTAG,
                             [snapshot_publisher(sink, [])], name="trending-hashtags")
    return _final(spark, started, ["rank", "token", "frequency"], RANKING_SCHEMA)


def stream_trending_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten mentions kept current over the intake stream; the final ranking."""
    st = _settings(spark, "stream-trending-mentions")
    sink = TopicSink("files", path=st.path("published"))
    started = start_trending(_status_stream(spark, tables_dir), st, MENTION,
                             [snapshot_publisher(sink, [])], name="trending-mentions")
    return _final(spark, started, ["rank", "token", "frequency"], RANKING_SCHEMA)


def stream_update_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags from changed totals merged with the stored previous top ten."""
    st = _settings(spark, "stream-update-top-k")
    started = start_trending(_status_stream(spark, tables_dir), st, HASHTAG, [], name="update-top-k")
    return _final(spark, started, ["rank", "token", "frequency"], RANKING_SCHEMA)


def stream_trending_full_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-text hashtag ranking from raw records in one streaming job."""
    st = _settings(spark, "stream-trending-full-text")
    sink = TopicSink("files", path=st.path("published"))
    started = start_trending_full_text(_status_stream(spark, tables_dir), st,
                                       [pairs_publisher(sink), console_publisher()])
    return _final(spark, started, ["rank", "token", "frequency"], RANKING_SCHEMA)


def stream_relay_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag and mention relay topics ranked in one streaming job."""
    st = _settings(spark, "stream-relay-rankings")
    sink = TopicSink("files", path=st.path("published"))
    started = start_relay_rankings(read_stream_table_in(spark, tables_dir, TEXT_RELAY), st,
                                   [snapshot_publisher(sink, ["kind"])])
    return _final(spark, started, ["kind", "rank", "token", "frequency"], "kind string, " + RANKING_SCHEMA)


def stream_fulltext_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-text relay topic ranked as a stream, published to two sinks."""
    st = _settings(spark, "stream-fulltext-ranking")
    sink = TopicSink("files", path=st.path("published"))
    source = read_stream_table_in(spark, tables_dir, TEXT_RELAY, ignore_missing=True)
    started = start_fulltext_ranking(source, st, [pairs_publisher(sink), console_publisher()])
    return _final(spark, started, ["rank", "token", "frequency"], RANKING_SCHEMA)


def stream_trending_per_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags of every subscription kept current on the intake stream."""
    st = _settings(spark, "stream-per-subscription")
    subs = read_table(spark, tables_dir, SUBSCRIPTIONS, spread=False)
    started = start_trending_per_subscription(_status_stream(spark, tables_dir), subs, st)
    return _final(spark, started, ["sub_id", "rank", "token", "frequency"], "sub_id bigint, " + RANKING_SCHEMA)


def stream_recent_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags and mentions of each hour by posting time, late posts included."""
    st = _settings(spark, "stream-recent-trends")
    sink = TopicSink("files", path=st.path("published"))
    started = start_recent_trends(_status_stream(spark, tables_dir), st, [window_publisher(sink)])
    return _final(spark, started, ["window_start", "kind", "rank", "token", "frequency"],
                  "window_start timestamp, kind string, " + RANKING_SCHEMA)


def stream_tolerate_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ranking stream that skips vanished source files and failed publishes.

    File sources skip files that are gone when read (Kafka sources skip
    expired records, ``failOnDataLoss`` off), and the publishing sink logs a
    failed publish and carries on.
    """
    st = _settings(spark, "stream-tolerate-loss")
    source = read_stream_table_in(spark, tables_dir, STATUS_WIRE, ignore_missing=True)
    sink = TopicSink("files", path=st.path("published"), on_error="skip")
    started = start_trending(source, st, HASHTAG, [snapshot_publisher(sink, [])], name="tolerate-loss")
    return _final(spark, started, ["rank", "token", "frequency"], RANKING_SCHEMA)


# Ingest ------------------------------------------------------------------

def start_ingest_route(source: DataFrame, settings: StreamSettings, relay_sink: TopicSink,
                       name: str = "ingest-route"):
    """Raw records to hashtag and mention relay messages, with quarantine and progress reports.

    Every output of a batch is written below a folder of its batch id; a
    replayed batch writes a newer version that replaces the earlier one, so
    each record is routed once.  Returns (query, routed rows, reports).
    """
    routed_state = BatchState(settings.path("routed"))
    quarantine = BatchState(settings.path("quarantine"))

    def handle(decoded: DataFrame, batch_id: int) -> None:
        quarantine.write(decoded.where(F.col("reason").isNotNull())
                         .select("wire_offset", "arrived_at", "reason"), batch_id)
        routed = routed_state.write(ingest.route(decoded.where(F.col("reason").isNull())), batch_id)
        relay_sink.publish(ingest.relay_object_messages(routed), batch_id)

    decoded = ingest.decode_intake(source).drop("value")
    usable = F.col("reason").isNull()
    counted = decoded.observe(ACCEPTED, *[F.count_if(usable & F.col("text").contains(marker)).alias(topic)
                                          for topic, marker in (("hashtag", HASHTAG), ("mention", MENTION))])
    reports = ProgressReports(source.sparkSession, name)
    return start_foreach_batch(counted, settings, name, "append", handle), routed_state, reports


def stream_ingest_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routing ingest as a stream; the routed rows after catching up."""
    st = _settings(spark, "stream-ingest-route")
    query, routed, reports = start_ingest_route(_status_stream(spark, tables_dir), st,
                                                TopicSink("files", path=st.path("relay")))
    run_until_caught_up(query)
    reports.wait()
    rows = routed.read_all(spark)
    if rows is None:
        return spark.createDataFrame([], "wire_offset bigint, topic string, text string")
    return rows.select("wire_offset", "topic", "text")


def print_statuses(rows) -> None:
    """Print author and text of each status where it is processed: the terminal, or an executor's log."""
    for row in rows:
        print(f"{row['author']}: {row['text']}\n", end="", flush=True)


def start_ingest_clean(source: DataFrame, settings: StreamSettings, fulltext_sink: TopicSink,
                       name: str = "ingest-clean"):
    """Raw records to cleaned full-text messages, which are also printed, with quarantine."""
    kept_state = BatchState(settings.path("cleaned"))
    quarantine = BatchState(settings.path("quarantine"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = ingest.decode_intake(batch, full_text=True).drop("value", "text").persist()
        try:
            kept = decoded.where(F.col("full_text").isNotNull())
            quarantine.write(ingest.without_full_text(decoded), batch_id)
            kept = kept_state.write(kept.select("wire_offset", "author",
                                                clean_to_ascii_line(F.col("full_text")).alias("text")), batch_id)
        finally:
            decoded.unpersist()
        fulltext_sink.publish(ingest.fulltext_messages(kept), batch_id)
        kept.foreachPartition(print_statuses)

    return start_foreach_batch(source, settings, name, "append", handle, keep=False), kept_state


def stream_ingest_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning ingest as a stream; the kept rows after catching up."""
    st = _settings(spark, "stream-ingest-clean")
    query, kept = start_ingest_clean(_status_stream(spark, tables_dir), st,
                                     TopicSink("files", path=st.path("fulltext")))
    run_until_caught_up(query)
    rows = kept.read_all(spark)
    if rows is None:
        return spark.createDataFrame([], "wire_offset bigint, author string, text string")
    return rows.select("wire_offset", "author", "text")


def start_ingest_counts(source: DataFrame, settings: StreamSettings, name: str = "ingest-counts"):
    """Running accepted statuses per relay topic, reporting every hundredth; returns (query, counts, reports)."""
    topics = ("hashtag", "mention")
    accepted = ingest.routed_statuses(source).observe(
        ACCEPTED, *[F.count_if(F.col("topic") == topic).alias(topic) for topic in topics])
    totals = accepted.groupBy("topic").agg(F.count(F.lit(1)).alias("accepted"))
    totals = totals.observe(TOTALS, *[F.max(F.when(F.col("topic") == topic, F.col("accepted"))).alias(topic) for topic in topics])
    state = BatchState(settings.path("accepted"), bounded=True)
    reports = ProgressReports(source.sparkSession, name)
    # Two rows at most, so every trigger stores all of them and none reads what the last one stored.
    query = start_foreach_batch(totals, settings, name, "complete", lambda rows, batch_id: state.write(rows, batch_id), keep=False)
    return query, state, reports


def stream_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted statuses per relay topic after catching up, with milestones."""
    st = _settings(spark, "stream-ingest-counts")
    query, state, reports = start_ingest_counts(_status_stream(spark, tables_dir), st)
    run_until_caught_up(query)
    reports.wait()
    latest = state.latest(spark)
    if latest is None:
        return spark.createDataFrame([], "topic string, accepted bigint, milestones bigint")
    return latest.select("topic", "accepted", F.floor(F.col("accepted") / 100).cast("bigint").alias("milestones"))


# Dashboard ---------------------------------------------------------------

def start_dashboard_series(result_stream: DataFrame, settings: StreamSettings, publishers=None,
                           name: str = "dashboard-series"):
    """Keep the newest valid snapshot per kind and its unpacked series.

    A kind's series is replaced only when a valid snapshot of that kind with
    a greater offset arrives.
    """
    valid = results.valid_snapshots(result_stream, ["result_offset", "published_at"])
    newest = valid.groupBy("kind").agg(
        F.max_by(F.struct("result_offset", "snapshot"), F.col("result_offset")).alias("s"))
    state = BatchState(settings.path("latest"), bounded=True)

    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        prev = state.read(spark, batch_id - 1)
        cand = changed.select("kind", F.col("s.result_offset").alias("result_offset"),
                              F.col("s.snapshot").alias("snapshot"))
        if prev is not None:
            cand = cand.unionByName(prev)
        latest = cand.groupBy("kind").agg(
            F.max_by(F.struct("result_offset", "snapshot"), F.col("result_offset")).alias("s"))
        current = state.write(latest.select("kind", "s.*"), batch_id)
        for publish in publishers or []:
            publish(dashboard_rows(current), batch_id)

    return start_foreach_batch(newest, settings, name, "update", handle), state


def dashboard_rows(latest: DataFrame) -> DataFrame:
    """Unpack stored (kind, snapshot) rows into chart rows."""
    parsed = latest.select("kind", ordered_entries(F.col("snapshot")).alias("entries"))
    return results.unpack_entries(parsed, ["kind"]).select("kind", "rank", "token", "frequency")


def stream_dashboard_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard chart rows kept current as snapshots arrive; the final rows."""
    st = _settings(spark, "stream-dashboard-series")
    source = read_stream_table_in(spark, tables_dir, RESULT_WIRE)
    query, state = start_dashboard_series(source, st)
    run_until_caught_up(query)
    latest = state.latest(spark)
    if latest is None:
        return spark.createDataFrame([], "kind string, " + RANKING_SCHEMA)
    return dashboard_rows(latest)


# Cross-check SQL (DuckDB).
RECENT_TRENDS_SQL = "WITH " + STATUSES + """,
posted AS (
  SELECT text, epoch(try_strptime(json_extract_string(s, '$.created_at')[5:], '%b %d %H:%M:%S %z %Y'))::BIGINT AS secs
  FROM statuses WHERE json_type(s, '$.created_at') = 'VARCHAR'),
tokens AS (SELECT secs, unnest(string_split(text, ' ')) AS token FROM posted WHERE secs IS NOT NULL),
windows AS (SELECT secs - secs % 600 - 600 * unnest(range(6)) AS start, token FROM tokens
            WHERE token[1] IN ('#', '@') AND length(token) >= 3),
totals AS (SELECT to_timestamp(start) AS window_start, if(token[1] = '#', 'hashtag', 'mention') AS kind, token,
             count(*) AS frequency FROM windows GROUP BY ALL)""" + ranked("totals", partition="window_start, kind")


# Statuses are printed by Python workers; ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
