"""Streaming jobs: stream equals batch, restarts resume, replays are harmless."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trendstream.operators.ranking import top_k
from trendstream.operators.tokens import token_totals
from trendstream.plans import ingest, trends
from trendstream.plans.trends import top_level_tokens
from trendstream.session import fresh_checkpoint_path
from trendstream.sources.tables import read_stream_table, read_stream_table_in
from trendstream.sources.topics import TopicSink, kafka_source_options, read_published
from trendstream.streaming import jobs
from trendstream.streaming.rankings import start_running_top_k
from trendstream.streaming.runner import StreamSettings, run_until_caught_up


@pytest.fixture(scope="module")
def chunks(sf001):
    """The intake table split into three files in offset order."""
    table = pq.read_table(os.path.join(sf001, "status_wire.parquet")).sort_by("wire_offset")
    n = table.num_rows
    bounds = [0, n // 3, 2 * n // 3, n]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(3)]


def _write(folder, chunk, i):
    path = os.path.join(folder, f"part-{i}.parquet")
    pq.write_table(chunk, path)
    stamp = time.time() - 100 + i
    os.utime(path, (stamp, stamp))


def _ranking(df):
    return sorted(tuple(r) for r in df.select("rank", "token", "frequency").collect())


def _batch_ranking(spark, tables):
    return _ranking(top_k(token_totals(top_level_tokens(tables, ("#",)))))


def test_restart_resumes_without_loss_or_double_counting(spark, chunks):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    _write(folder, chunks[0], 0)
    _write(folder, chunks[1], 1)
    settings = StreamSettings(fresh_checkpoint_path(spark, "test-restart"))

    def run():
        source = read_stream_table(spark, folder, "status_wire", max_files_per_trigger=1)
        query, state = start_running_top_k(top_level_tokens(source, ("#",)), [], settings, "hashtags")
        run_until_caught_up(query)
        return query, state

    query, state = run()
    assert [p["batchId"] for p in query.recentProgress if p["numInputRows"] > 0] == [0, 1]
    seen = spark.read.parquet(folder)
    assert _ranking(state.latest(spark)) == _batch_ranking(spark, seen)

    _write(folder, chunks[2], 2)
    query, state = run()
    assert [p["batchId"] for p in query.recentProgress if p["numInputRows"] > 0] == [2]
    assert _ranking(state.latest(spark)) == _batch_ranking(spark, spark.read.parquet(folder))

    query, _ = run()
    assert not [p for p in query.recentProgress if p["numInputRows"] > 0]

    stored = state.read_all(spark).collect()
    by_batch = {}
    for r in stored:
        by_batch.setdefault(r.batch_id, {})[r.token] = r.frequency
    for b in sorted(by_batch)[1:]:
        for token, n in by_batch[b - 1].items():
            assert by_batch[b].get(token, n) >= n, "a total fell"


def test_complete_mode_gives_the_same_ranking(spark, chunks):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for i, c in enumerate(chunks):
        _write(folder, c, i)
    settings = StreamSettings(fresh_checkpoint_path(spark, "test-complete"))
    source = read_stream_table(spark, folder, "status_wire", max_files_per_trigger=1)
    query, state = start_running_top_k(top_level_tokens(source, ("#",)), [], settings, "complete",
                                       mode="complete")
    run_until_caught_up(query)
    assert _ranking(state.latest(spark)) == _batch_ranking(spark, spark.read.parquet(folder))


def test_routing_is_exactly_once_across_restarts(spark, chunks):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    _write(folder, chunks[0], 0)
    settings = StreamSettings(fresh_checkpoint_path(spark, "test-route"))
    sink = TopicSink("files", path=settings.path("relay"))

    def run():
        source = read_stream_table(spark, folder, "status_wire", max_files_per_trigger=1)
        query, routed, _ = jobs.start_ingest_route(source, settings, sink)
        run_until_caught_up(query)
        return routed

    run()
    _write(folder, chunks[1], 1)
    _write(folder, chunks[2], 2)
    run()
    published = read_published(spark, settings.path("relay"))
    decoded = published.select("topic", F.from_json("value", "text string")["text"].alias("text"))
    expected = ingest.routed_statuses(spark.read.parquet(folder)).select("topic", "text")
    assert sorted(tuple(r) for r in decoded.collect()) == sorted(tuple(r) for r in expected.collect())


def test_files_sink_replay_replaces_the_batch(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "topic")
    sink = TopicSink("files", path=path)
    first = spark.createDataFrame([("hashtag", '{"text": "a"}'), ("mention", '{"text": "@b"}')],
                                  "topic string, value string")
    sink.publish(first, 3)
    sink.publish(first.where("topic = 'hashtag'"), 3)
    sink.publish(first, 4)
    got = sorted((r.batch_id, r.topic) for r in read_published(spark, path).collect())
    assert got == [(3, "hashtag"), (4, "hashtag"), (4, "mention")]


def test_failed_publish_can_be_skipped(spark):
    records = spark.createDataFrame([("hashtag", "x")], "topic string, value string")
    TopicSink("nowhere", on_error="skip").publish(records, 0)
    with pytest.raises(ValueError):
        TopicSink("nowhere").publish(records, 0)


def test_kafka_source_options_tolerate_expired_records():
    opts = kafka_source_options("broker:9092", ["statuses", "statuses_replay"], "earliest", False)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "statuses,statuses_replay",
                    "startingOffsets": "earliest", "failOnDataLoss": "false"}


def test_record_ids_are_unique_across_partitions(spark):
    from trendstream.sources.topics import record_id
    rows = spark.createDataFrame([(0, 5), (1, 5), (11, 0), (0, 6)], "p int, o bigint")
    ids = [r[0] for r in rows.select(record_id(F.col("p"), F.col("o"))).collect()]
    assert len(set(ids)) == 4 and ids[0] < ids[3]


def test_stored_top_ten_after_every_batch_equals_the_batch_ranking(spark, chunks):
    import pyarrow as pa
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for i, c in enumerate(chunks):
        _write(folder, c, i)
    settings = StreamSettings(fresh_checkpoint_path(spark, "test-every-batch"))
    source = read_stream_table(spark, folder, "status_wire", max_files_per_trigger=1)
    query, state = start_running_top_k(top_level_tokens(source, ("#",)), [], settings, "every-batch")
    run_until_caught_up(query)
    for batch_id in range(3):
        seen = spark.createDataFrame(pa.concat_tables(chunks[:batch_id + 1]).to_pandas())
        assert _ranking(state.read(spark, batch_id)) == _batch_ranking(spark, seen)


def test_live_job_on_a_processing_time_trigger(spark, chunks):
    from trendstream.streaming.runner import every
    folder = tempfile.mkdtemp(prefix="stream-src-")
    _write(folder, chunks[0], 0)
    settings = StreamSettings(fresh_checkpoint_path(spark, "test-live"), every(1))
    source = read_stream_table(spark, folder, "status_wire")
    query, state = jobs.start_trending(source, settings, "#", name="live")
    try:
        query.processAllAvailable()
        _write(folder, chunks[1], 1)
        query.processAllAvailable()
    finally:
        run_until_caught_up(query)
    assert _ranking(state.latest(spark)) == _batch_ranking(spark, spark.read.parquet(folder))


def test_a_vanished_source_file_is_skipped(spark, chunks):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    _write(folder, chunks[0], 0)
    _write(folder, chunks[1], 1)
    settings = StreamSettings(fresh_checkpoint_path(spark, "test-vanished"))
    source = read_stream_table(spark, folder, "status_wire", max_files_per_trigger=1, ignore_missing=True)
    seen = {}

    def first_batch_then_lose_the_next_file(batch, batch_id):
        seen[batch_id] = batch.count()
        if batch_id == 0:
            # The second file was listed with the first batch; it disappears before it is read.
            os.remove(os.path.join(folder, "part-1.parquet"))

    query = (source.writeStream.foreachBatch(first_batch_then_lose_the_next_file)
             .option("checkpointLocation", settings.path("offsets")).trigger(availableNow=True).start())
    run_until_caught_up(query)
    assert seen[0] == chunks[0].num_rows
    assert sum(seen.values()) == chunks[0].num_rows


def test_a_table_of_several_files_is_read_whole(spark, chunks, tmp_path, capsys):
    folder = tmp_path / "status_wire.parquet"
    folder.mkdir()
    for i, chunk in enumerate(chunks):
        _write(str(folder), chunk, i)
    rows = jobs.stream_trending_hashtags(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, trends.trending_hashtags(spark, str(tmp_path)).collect()))
    capsys.readouterr()
    routed = jobs.stream_ingest_route(spark, str(tmp_path))
    reports = capsys.readouterr().out
    for topic, accepted in routed.groupBy("topic").count().collect():
        assert reports.count(f"{topic}: ") == accepted // 100


def test_a_backlog_runs_in_several_bounded_batches(spark, chunks):
    tables = tempfile.mkdtemp(prefix="stream-src-")
    folder = os.path.join(tables, "status_wire.parquet")
    os.mkdir(folder)
    for i, chunk in enumerate(chunks):
        _write(folder, chunk, i)
    source = read_stream_table_in(spark, tables, "status_wire", max_bytes_per_trigger=1000)
    settings = StreamSettings(fresh_checkpoint_path(spark, "test-backlog"))
    query, state = start_running_top_k(top_level_tokens(source, ("#",)), [], settings, "hashtags")
    run_until_caught_up(query)
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == len(chunks)
    assert _ranking(state.latest(spark)) == _batch_ranking(spark, spark.read.parquet(folder))


def test_progress_reports_go_on_after_a_restart(spark, chunks, tmp_path, capsys):
    settings = StreamSettings(str(tmp_path / "job"))
    source = tmp_path / "source"
    source.mkdir()
    reported = []
    for i, chunk in enumerate(chunks):
        _write(str(source), chunk, i)
        query, state, reports = jobs.start_ingest_counts(read_stream_table(spark, str(source), "status_wire"), settings)
        run_until_caught_up(query)
        reports.wait()
        reported += [line for line in capsys.readouterr().out.splitlines() if line.startswith("hashtag: ")]
    accepted = state.latest(spark).where("topic = 'hashtag'").first().accepted
    assert reported == [f"hashtag: {n} statuses accepted" for n in range(100, accepted + 1, 100)]
