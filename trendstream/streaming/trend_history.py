"""An hourly history of hashtags and mentions, free of repeated and withdrawn posts.

The stream keeps one state per status id: the record used for it, and when a
deletion notice named it.  A repost also touches the id that it reposts, so
its batch sees whether that one has been withdrawn.  From the states that a
micro-batch changes follow the counts to add, and the ids whose counts to take
back.  What a status added is looked up in a ledger, stored by sections of the
reposted (else its own) id; only sections with an id withdrawn now are read.

Times of micro-batches tell new states from old ones, so the driver's clock
must not be set back between them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.text import HASHTAG, MENTION, kind_of_token
from trendstream.functions.time import batch_start
from trendstream.operators.ranking import TOP_K, top_k
from trendstream.operators.tokens import token_array
from trendstream.plans.status_table import CURRENT_STATUSES_SQL, statuses_and_notices
from trendstream.plans.trends import TOP_LEVEL_MIN_LENGTH
from trendstream.session import fresh_checkpoint_path
from trendstream.sources.layers import LayeredState
from trendstream.sources.tables import STATUS_WIRE, read_stream_table_in
from trendstream.streaming.runner import StreamSettings, run_until_caught_up, start_foreach_batch

HISTORY_SCHEMA = "day STRING, hour TIMESTAMP, kind STRING, token STRING, n BIGINT"
LEDGER_SCHEMA = "section BIGINT, root BIGINT, status_id BIGINT, hour TIMESTAMP, kind STRING, token STRING, n BIGINT"
LEDGER_SECTIONS = 32
HOUR_SECONDS = 3600


def net_counts(counts: DataFrame) -> DataFrame:
    """Counts of the same thing added up, without those that come to nothing."""
    return counts.groupBy(*[c for c in counts.columns if c != "n"]).agg(F.sum("n").alias("n")).where("n != 0")


def status_states(source: DataFrame) -> DataFrame:
    """Per status id: the record ``used``, when it was ``used_at`` and ``gone_at``, and the time ``now`` of the micro-batch."""
    now = F.current_timestamp()
    used = F.struct("wire_offset", batch_start(F.col("arrived_at"), HOUR_SECONDS).alias("hour"), "repost_of",
                    token_array(F.col("text"), (HASHTAG, MENTION), TOP_LEVEL_MIN_LENGTH).alias("tokens"))
    is_status = F.col("text").isNotNull()
    about = F.struct("status_id", F.when(is_status, used).alias("used"), F.when(is_status, now).alias("used_at"),
                     F.when(~is_status, now).alias("gone_at"))
    never = F.lit(None).cast("timestamp")
    reposted = F.struct(F.col("repost_of").alias("status_id"), F.lit(None).cast(_type_of(used, source)).alias("used"),
                        never.alias("used_at"), never.alias("gone_at"))
    entries = statuses_and_notices(source).select(F.explode(F.array(about, reposted)).alias("e")).select("e.*")
    return (entries.where("status_id is not null").withColumn("now", now).groupBy("status_id")
            .agg(F.min_by("used", "used.wire_offset").alias("used"), F.min("used_at").alias("used_at"),
                 F.min("gone_at").alias("gone_at"), F.max("now").alias("now")))


def _type_of(used: F.Column, source: DataFrame):
    return statuses_and_notices(source).select(used.alias("used")).schema["used"].dataType


def added_counts(states: DataFrame) -> DataFrame:
    """What the statuses that are new in a micro-batch add, unless they or what they repost are withdrawn."""
    gone = states.where("gone_at is not null").select(F.col("status_id").alias("gone_id"))
    root = F.coalesce("used.repost_of", "status_id")
    new = (states.where("used_at = now and gone_at is null").select("status_id", root.alias("root"), "used.hour", "used.tokens")
           .join(gone, F.col("root") == F.col("gone_id"), "left_anti"))
    tokens = new.select("root", "status_id", "hour", F.explode("tokens").alias("token"))
    return tokens.select(_section(F.col("root")).alias("section"), "root", "status_id", "hour",
                         kind_of_token(F.col("token")).alias("kind"), "token", F.lit(1).cast("bigint").alias("n"))


def _section(root: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(root), F.lit(LEDGER_SECTIONS)).cast("bigint")


def taken_back(states: DataFrame, ledger: DataFrame) -> DataFrame:
    """The counts in ``ledger`` of statuses that are withdrawn in a micro-batch, or repost one that is; negative."""
    gone = states.where("gone_at = now")
    # Everything under the id itself, and the status's own entry under what it reposts.
    under = F.struct(F.col("status_id").alias("gone_root"), F.lit(None).cast("bigint").alias("only"))
    own = F.struct(F.col("used.repost_of").alias("gone_root"), F.col("status_id").alias("only"))
    gone = (gone.select(F.explode(F.array(under, own)).alias("g")).select("g.*").where("gone_root is not null")
            .withColumn("gone_section", _section(F.col("gone_root"))))
    sections = [row[0] for row in gone.select("gone_section").distinct().collect()]
    match = ((F.col("section") == F.col("gone_section")) & (F.col("root") == F.col("gone_root"))
             & (F.col("only").isNull() | (F.col("only") == F.col("status_id"))))
    return ledger.where(F.col("section").isin(sections)).join(gone, match, "left_semi").withColumn("n", -F.col("n"))


def start_trend_history(source: DataFrame, settings: StreamSettings, name: str = "trend-history"):
    """Keep the history of a feed; returns (query, history)."""
    history = LayeredState(settings.path("history"), HISTORY_SCHEMA, net_counts, partition_by=["day"])
    ledger = LayeredState(settings.path("ledger"), LEDGER_SCHEMA, net_counts, partition_by=["section"])

    def handle(states: DataFrame, batch_id: int) -> None:
        back = taken_back(states, ledger.before(states.sparkSession, batch_id))
        changes = ledger.write(net_counts(added_counts(states).unionByName(back)), batch_id)
        by_hour = changes.select(F.date_format("hour", "yyyy-MM-dd").alias("day"), "hour", "kind", "token", "n")
        history.write(net_counts(by_hour), batch_id)

    return start_foreach_batch(status_states(source), settings, name, "update", handle), history


def ranked_period(spark: SparkSession, history: LayeredState, start: dt.datetime, end: dt.datetime, k: int = TOP_K) -> DataFrame:
    """The top ``k`` of each kind from ``start`` until before ``end`` (full hours), from the stored history alone."""
    days = F.col("day").between(f"{start:%Y-%m-%d}", f"{end:%Y-%m-%d}")
    hours = history.before(spark, history.batches(spark)).where(days & (F.col("hour") >= start) & (F.col("hour") < end))
    totals = hours.groupBy("kind", "token").agg(F.sum("n").alias("frequency")).where("frequency > 0")
    return top_k(totals, k=k, group=["kind"]).select("kind", "rank", "token", "frequency")


def stream_trend_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each hashtag and mention was used in each hour, without repeated or withdrawn posts."""
    settings = StreamSettings(fresh_checkpoint_path(spark, "stream-trend-history"))
    query, history = start_trend_history(read_stream_table_in(spark, tables_dir, STATUS_WIRE), settings)
    run_until_caught_up(query)
    return history.latest(spark).select("hour", "kind", "token", F.col("n").alias("frequency"))


# Cross-check SQL (DuckDB).
TREND_HISTORY_SQL = f"""
WITH shown AS ({CURRENT_STATUSES_SQL}),
tokens AS (SELECT date_trunc('hour', arrived_at) AS hour, unnest(string_split(text, ' ')) AS token FROM shown)
SELECT hour, CASE WHEN token[1] = '#' THEN 'hashtag' ELSE 'mention' END AS kind, token, count(*) AS frequency
FROM tokens WHERE token[1] IN ('#', '@') AND length(token) >= 3 GROUP BY ALL"""
