"""Command line: run one job over a tables folder, or the live trend service.

    python -m trendstream list
    python -m trendstream run trending_hashtags /data/feed
    python -m trendstream run parse_status /data/feed --out /data/typed

With ``--out`` the result is written as Parquet to a folder that must not
exist yet (``--partition-by`` names columns to partition by), otherwise it
is shown.  ``--publish`` (a folder) or ``--publish-kafka`` (brokers) sends it
to its topic, and ``--rejects`` stores the records that the job cannot use.

    python -m trendstream live --source /data/status_wire --out /data/live --keywords vaccine "covid 19"
    python -m trendstream live --kafka broker:9092 --topics statuses --out /data/live --subscriptions /data/subs.parquet

``live`` relays the selected statuses, publishes their rankings and delivers
the data of the dashboard's charts until it is stopped; started again with the
same ``--out``, it resumes.  With ``--full-text`` it runs the second design:
cleaned full texts, printed as they pass, and one hashtag ranking a minute.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.operators.subscriptions import Subscription, subscriptions_frame
from trendstream.plans.publishing import publish, store_rejects
from trendstream.session import build_session
from trendstream.sources.tables import STATUS_WIRE, read_stream_table
from trendstream.sources.topics import TopicSink, read_kafka_log
from trendstream.streaming.keyword_trends import (CHARTS, start_charts, start_keyword_trends,
                                                  start_keyword_trends_full_text)
from trendstream.streaming.runner import AVAILABLE_NOW, StreamSettings, every, run_until_caught_up


def _jobs():
    from trendstream.plans import (approx, discovery, forecast, ingest, log_health, relay, replay, reposts, results, status_table,
                                   subscriptions, trends)
    from trendstream.streaming import archive, keyword_trends, snapshot_replay, trend_history
    from trendstream.streaming import jobs as streams
    out = {}
    for module in (trends, discovery, forecast, reposts, ingest, status_table, relay, results, subscriptions, replay, approx,
                   log_health, streams, archive, keyword_trends, snapshot_replay, trend_history):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    out[name] = fn
    return out


def _subscriptions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The stored subscriptions; keywords and languages given at the start replace theirs."""
    if args.keywords:
        return subscriptions_frame(spark, [Subscription(1, "command line", tuple(args.keywords), tuple(args.languages))])
    subs = spark.read.parquet(args.subscriptions)
    return subs.withColumn("languages", F.array(*map(F.lit, args.languages))) if args.languages else subs


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    seconds = args.seconds or (60 if args.full_text else 10)
    settings = StreamSettings(args.out, dict(AVAILABLE_NOW) if args.catch_up else every(seconds))
    on_error = "skip" if args.full_text else "raise"
    names = dict(pair.split("=", 1) for pair in args.rename)
    if args.kafka:
        source = read_kafka_log(spark, args.kafka, args.topics, fail_on_data_loss=not args.full_text)
        relay = results = charts = TopicSink("kafka", servers=args.kafka, names=names, on_error=on_error)
    else:
        source = read_stream_table(spark, args.source, STATUS_WIRE, ignore_missing=args.full_text)
        relay, results, charts = (TopicSink("files", path=settings.path(p), names=names, on_error=on_error)
                                  for p in ("relay", "results", CHARTS))
    start = start_keyword_trends_full_text if args.full_text else start_keyword_trends
    ranking = start(source, _subscriptions(spark, args), settings, relay, results)
    if args.catch_up:
        run_until_caught_up(ranking)
    if not args.full_text:
        charting, _ = start_charts(spark, results, settings, charts)
        if args.catch_up:
            run_until_caught_up(charting)
    if not args.catch_up:
        spark.streams.awaitAnyTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trendstream")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--partition-by", nargs="*", default=[])
    run.add_argument("--publish")
    run.add_argument("--publish-kafka")
    run.add_argument("--rejects")
    run.add_argument("--master")
    live = sub.add_parser("live")
    feed = live.add_mutually_exclusive_group(required=True)
    feed.add_argument("--source", help="folder that new files of intake records arrive in")
    feed.add_argument("--kafka", help="brokers to read intake topics from and publish to")
    live.add_argument("--topics", nargs="+", default=["statuses"], help="intake topics")
    live.add_argument("--out", required=True, help="shared folder for checkpoints and published files")
    chosen = live.add_mutually_exclusive_group(required=True)
    chosen.add_argument("--subscriptions", help="Parquet table of subscriptions")
    chosen.add_argument("--keywords", nargs="+", help="words or phrases to select, instead of stored subscriptions")
    live.add_argument("--languages", nargs="+", default=[])
    live.add_argument("--rename", nargs="+", default=[], metavar="TOPIC=NAME",
                      help="other names for the topics hashtag, mention, fulltext, ranked_tags, ranked_pairs and charts")
    live.add_argument("--full-text", action="store_true", help="rank the hashtags of cleaned full texts")
    live.add_argument("--seconds", type=int, help="time between rankings; 10, or 60 with --full-text")
    live.add_argument("--catch-up", action="store_true", help="stop once everything that has arrived is ranked")
    live.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "live":
        _live(build_session(args.master), args)
        return 0
    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    spark = build_session(args.master)
    df = jobs[args.job](spark, args.tables_dir)
    if args.rejects:
        store_rejects(spark, args.job, args.tables_dir, args.rejects)
    if args.publish_kafka:
        publish(args.job, df, TopicSink("kafka", servers=args.publish_kafka))
    elif args.publish:
        publish(args.job, df, TopicSink("files", path=args.publish))
    elif args.out:
        writer = df.write.mode("errorifexists")
        if args.partition_by:
            writer = writer.partitionBy(*args.partition_by)
        writer.parquet(args.out)
    else:
        df.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
