"""The trend services: each a live job from raw records to published rankings.

Every post is parsed and matched once.  A micro-batch finds the posts that any
subscription selects, relays their texts, adds their tokens to stored totals
and publishes the new ranking.  What a micro-batch stores is kept under its
number, so a repeated one replaces its own counts instead of adding them again.

The first design relays texts to the hashtag and mention topics and publishes
a snapshot per kind every ten seconds.  The second relays cleaned full texts,
prints them, and publishes its hashtag ranking row by row every minute.
Beside the first, ``start_charts`` follows the result topic and delivers the
data of the dashboard's charts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.text import HASHTAG, MENTION, clean_to_ascii_line, kind_of_token
from trendstream.operators.subscriptions import subscription_pairs
from trendstream.operators.tokens import token_array
from trendstream.plans.ingest import fulltext_messages, relay_object_messages, route
from trendstream.plans.results import RANKED_TAGS
from trendstream.plans.sql_common import ranked
from trendstream.plans.subscriptions import FULL_TEXT_PAIRS, MATCHED_PAIRS
from trendstream.plans.trends import TOP_LEVEL_MIN_LENGTH
from trendstream.session import fresh_checkpoint_path
from trendstream.sources import intake, versioned
from trendstream.sources.layers import LayeredState
from trendstream.sources.tables import RESULT_WIRE, STATUS_WIRE, SUBSCRIPTIONS, read_stream_table_in, read_table
from trendstream.sources.topics import TopicSink, read_kafka_log
from trendstream.streaming.jobs import (console_publisher, dashboard_rows, pairs_publisher, print_statuses,
                                        snapshot_publisher, start_dashboard_series)
from trendstream.streaming.rankings import Publisher, RunningTopK
from trendstream.streaming.runner import BatchState, StreamSettings, persisted, run_until_caught_up, start_foreach_batch

# Offsets may repeat between topics.
RECORD = ["topic", "wire_offset"]
CONDITIONS = ["lang", "lon", "lat"]
CHARTS = "charts"


def once_per_status(pairs: DataFrame, columns: list[str]) -> DataFrame:
    """Each selected status once, however many subscriptions select it."""
    return pairs.select(*RECORD, *columns).dropDuplicates(RECORD)


def selected_texts(records: DataFrame, subs: DataFrame) -> DataFrame:
    """``text`` of the statuses whose top-level text, language and place a subscription selects."""
    return once_per_status(subscription_pairs(intake.statuses(records, CONDITIONS, keep=RECORD), subs), ["text"])


def selected_full_texts(records: DataFrame, subs: DataFrame) -> DataFrame:
    """``author`` and cleaned ``text`` of the statuses that a subscription selects by their full text."""
    statuses = intake.full_text_statuses(records, keep=RECORD, extra=CONDITIONS)
    chosen = once_per_status(subscription_pairs(statuses, subs, text_col="full_text"), ["author", "full_text"])
    return chosen.select(*RECORD, "author", clean_to_ascii_line(F.col("full_text")).alias("text"))


class TokenTotals:
    """``foreachBatch`` step: adds a batch's tokens to stored totals and updates the ranking."""

    def __init__(self, settings: StreamSettings, name: str, group: list[str], publishers: list[Publisher]):
        columns = "".join(f"{c} STRING, " for c in group)
        self.keys = [*group, "token"]
        self.totals = LayeredState(settings.path(f"{name}-totals"), f"{columns}token STRING, count BIGINT", self.added_up)
        self.top_k = persisted(RunningTopK(BatchState(settings.path(f"{name}-top-k"), bounded=True), group, publishers=publishers))

    def added_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.keys).agg(F.sum("count").alias("count"))

    def add(self, tokens: DataFrame, batch_id: int) -> None:
        added = self.totals.write(tokens.groupBy(*self.keys).count(), batch_id)
        before = self.totals.before(added.sparkSession, batch_id).join(added, self.keys, "left_semi")
        self.top_k(self.added_up(before.unionByName(added)), batch_id)


def start_service(source: DataFrame, settings: StreamSettings, name: str, selected: Callable[[DataFrame], DataFrame],
                  relay: Callable[[DataFrame, int], None], tokens: Callable[[DataFrame], DataFrame], totals: TokenTotals):
    """Start a job that relays and ranks the statuses that ``selected`` finds in each micro-batch."""
    def rank_and_relay(statuses: DataFrame, batch_id: int) -> None:
        relay(statuses, batch_id)
        totals.add(tokens(statuses), batch_id)

    step = persisted(rank_and_relay)
    return start_foreach_batch(source, settings, name, "append", lambda batch, i: step(selected(batch), i), keep=False)


def start_keyword_trends(source: DataFrame, subs: DataFrame, settings: StreamSettings, relay: TopicSink,
                         results: TopicSink, name: str = "keyword-trends"):
    """The first design's service: hashtags and mentions of the selected statuses."""
    def tokens(statuses: DataFrame) -> DataFrame:
        found = statuses.select(F.explode(token_array(F.col("text"), (HASHTAG, MENTION), TOP_LEVEL_MIN_LENGTH)).alias("token"))
        return found.select(kind_of_token(F.col("token")).alias("kind"), "token")

    return start_service(source, settings, name, lambda records: selected_texts(records, subs),
                         lambda statuses, batch_id: relay.publish(relay_object_messages(route(statuses)), batch_id), tokens,
                         TokenTotals(settings, name, ["kind"], [snapshot_publisher(results, ["kind"])]))


def start_keyword_trends_full_text(source: DataFrame, subs: DataFrame, settings: StreamSettings, relay: TopicSink,
                                   results: TopicSink, name: str = "keyword-trends-full-text"):
    """The second design's service: hashtags of the selected statuses' cleaned full text.

    Selected statuses and each ranking are also printed.  Sinks that skip
    errors (``on_error="skip"``) let the job carry on when a message fails.
    """
    def relay_and_print(statuses: DataFrame, batch_id: int) -> None:
        relay.publish(fulltext_messages(statuses), batch_id)
        statuses.foreachPartition(print_statuses)

    return start_service(source, settings, name, lambda records: selected_full_texts(records, subs), relay_and_print,
                         lambda statuses: statuses.select(F.explode(token_array(F.col("text"), (HASHTAG,), 1)).alias("token")),
                         TokenTotals(settings, name, [], [pairs_publisher(results), console_publisher()]))


# Charts -------------------------------------------------------------------

def follow_results(spark: SparkSession, results: TopicSink) -> DataFrame:
    """The snapshots that a sink publishes, as a stream in the shape of the result log."""
    topic = results.names.get(RANKED_TAGS, RANKED_TAGS)
    if results.kind == "kafka":
        stream = read_kafka_log(spark, results.servers, [topic], table=RESULT_WIRE)
    else:
        versioned.make_folder(spark, results.path)
        # A batch publishes one snapshot per kind, so its number serves as their offset.
        files = spark.readStream.schema("value STRING, batch_id BIGINT, v STRING, topic STRING").parquet(results.path)
        stream = files.select(F.col("batch_id").alias("result_offset"), F.current_timestamp().alias("published_at"), "topic",
                              F.lit(None).cast("binary").alias("msg_key"), F.col("value").cast("binary").alias("value"))
    return stream.where(F.col("topic") == topic).withColumn("topic", F.lit(RANKED_TAGS))


def chart_publisher(sink: TopicSink):
    """Publish one message per chart: its kind, its labels and their counts, in rank order."""
    def publish(rows: DataFrame, batch_id: int) -> None:
        bars = F.sort_array(F.collect_list(F.struct("rank", "token", "frequency")))
        charts = rows.groupBy("kind").agg(bars.alias("bars")).coalesce(1)
        value = F.to_json(F.struct("kind", F.col("bars.token").alias("labels"), F.col("bars.frequency").alias("counts")))
        sink.publish(charts.select(F.lit(CHARTS).alias("topic"), F.col("kind").alias("key"), value.alias("value")), batch_id)
    return publish


def start_charts(spark: SparkSession, results: TopicSink, settings: StreamSettings, charts: TopicSink):
    """Deliver the charts' data whenever a new snapshot is published; returns (query, latest snapshots)."""
    return start_dashboard_series(follow_results(spark, results), settings, [chart_publisher(charts)], name=CHARTS)


# Jobs ---------------------------------------------------------------------

def _catch_up(spark: SparkSession, tables_dir: str, start, settings: StreamSettings, results: TopicSink) -> None:
    source = read_stream_table_in(spark, tables_dir, STATUS_WIRE)
    subs = read_table(spark, tables_dir, SUBSCRIPTIONS, spread=False)
    run_until_caught_up(start(source, subs, settings, TopicSink("files", path=settings.path("relay")), results))


def stream_keyword_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags and mentions of the statuses that any subscription selects, as charted."""
    settings = StreamSettings(fresh_checkpoint_path(spark, "stream-keyword-trends"))
    results = TopicSink("files", path=settings.path("results"))
    _catch_up(spark, tables_dir, start_keyword_trends, settings, results)
    query, latest = start_charts(spark, results, settings, TopicSink("files", path=settings.path(CHARTS)))
    run_until_caught_up(query)
    charted = latest.latest(spark)
    if charted is None:
        return spark.createDataFrame([], "kind string, rank bigint, token string, frequency bigint")
    return dashboard_rows(charted)


def stream_keyword_trends_full_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten full-text hashtags of the statuses that any subscription selects."""
    settings = StreamSettings(fresh_checkpoint_path(spark, "stream-keyword-trends-full-text"))
    _catch_up(spark, tables_dir, start_keyword_trends_full_text, settings, TopicSink("files", path=settings.path("results")))
    last = BatchState(settings.path("keyword-trends-full-text-top-k")).latest(spark)
    if last is None:
        return spark.createDataFrame([], "rank bigint, token string, frequency bigint")
    return last.select("rank", "token", "frequency")


# Cross-check SQL (DuckDB).
KEYWORD_TRENDS_SQL = "WITH " + MATCHED_PAIRS + """,
selected AS (SELECT DISTINCT wire_offset, token_text FROM pairs WHERE kw_ok AND lang_ok AND box_ok),
tokens AS (SELECT unnest(string_split(token_text, ' ')) AS token FROM selected),
totals AS (SELECT if(token[1] = '#', 'hashtag', 'mention') AS kind, token, count(*) AS frequency FROM tokens
           WHERE token[1] IN ('#', '@') AND length(token) >= 3 GROUP BY ALL)""" + ranked("totals", partition="kind")

KEYWORD_TRENDS_FULL_TEXT_SQL = "WITH " + FULL_TEXT_PAIRS + """,
selected AS (SELECT DISTINCT wire_offset, token_text FROM pairs WHERE kw_ok AND lang_ok AND box_ok),
tokens AS (SELECT unnest(string_split(token_text, ' ')) AS token FROM selected),
totals AS (SELECT token, count(*) AS frequency FROM tokens WHERE token[1] = '#' GROUP BY ALL)""" + ranked("totals")
