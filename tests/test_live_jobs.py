"""The archive, the snapshot replay and the keyword trend service."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest

from trendstream.__main__ import main
from trendstream.operators.ranking import top_k
from trendstream.operators.tokens import explode_tokens, token_totals
from trendstream.plans.trends import top_level_tokens
from trendstream.sources import intake
from trendstream.sources.topics import read_published
from trendstream.streaming import archive, keyword_trends
from trendstream.streaming.runner import BatchState


@pytest.fixture(scope="module")
def backlog(sf0001, tmp_path_factory):
    """The log tables as folders of three files each, in order of delivery."""
    tables = tmp_path_factory.mktemp("backlog")
    for name in ("status_wire", "partition_log"):
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        table = table.sort_by(table.column_names[0])
        folder = tables / f"{name}.parquet"
        folder.mkdir()
        size = table.num_rows // 3 + 1
        for i in range(3):
            path = folder / f"part-{i}.parquet"
            pq.write_table(table.slice(i * size, size), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    pq.write_table(pq.read_table(os.path.join(sf0001, "subscriptions.parquet")), tables / "subscriptions.parquet")
    return str(tables)


def test_archived_topics_serve_the_other_jobs(spark, sf0001):
    records = archive.stream_archive_log(spark, sf0001)
    for table, topics in (("status_wire", ["statuses", "statuses_replay"]), ("text_relay", ["hashtag", "mention"]),
                          ("result_wire", ["ranked_tags"])):
        rows = archive.archived_table(records, topics, table)
        wanted = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
        assert rows.columns == wanted.columns
        assert 0 < rows.count() == records.where(records.topic.isin(topics)).count()
    intake_log = archive.archived_table(records, ["statuses", "statuses_replay"], "status_wire")
    assert top_level_tokens(intake_log, ("#",)).count() > 0


def test_the_live_command_resumes_and_publishes_only_matching_texts(spark, backlog, tmp_path):
    source, out = tmp_path / "arriving", str(tmp_path / "live")
    source.mkdir()
    command = ["live", "--source", str(source), "--out", out, "--keywords", "rt", "--languages", "en",
               "--rename", "hashtag=tags", "--catch-up"]
    for i in range(3):
        part = pq.read_table(os.path.join(backlog, "status_wire.parquet", f"part-{i}.parquet"))
        pq.write_table(part, source / f"part-{i}.parquet")
        assert main(command) == 0
    statuses = intake.statuses(spark.read.parquet(str(source)), ["lang"], keep=["wire_offset"])
    matching = statuses.where(r"lower(trim(lang)) = 'en' and text rlike '(?i)(^|[^\\p{L}\\p{N}_])rt($|[^\\p{L}\\p{N}_])'")
    relayed = read_published(spark, f"{out}/relay")
    assert {r.topic for r in relayed.select("topic").distinct().collect()} == {"tags", "mention"}
    texts = relayed.where("topic = 'tags'").selectExpr("get_json_object(value, '$.text') as text")
    assert sorted(texts.collect()) == sorted(matching.where("text like '%#%'").select("text").collect())
    charts = [json.loads(r.value) for r in BatchState(f"{out}/charts").latest(spark).collect()]
    bars = [(c["kind"], *bar) for c in charts for bar in zip(range(1, 11), c["labels"], c["counts"])]
    expected = top_k(token_totals(explode_tokens(matching, "text", ("#", "@"), 3)), group=["kind"])
    assert sorted(bars) == sorted(map(tuple, expected.select("kind", "rank", "token", "frequency").collect()))


def test_the_full_text_command_prints_statuses_and_its_ranking(spark, backlog, tmp_path):
    # A process of its own shows what a user of the terminal sees.
    command = ["live", "--source", os.path.join(backlog, "status_wire.parquet"), "--out", str(tmp_path), "--full-text",
               "--keywords", "rt", "--catch-up", "--master", "local[2]"]
    quiet = "--conf spark.ui.enabled=false --conf spark.ui.showConsoleProgress=false pyspark-shell"
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(keyword_trends.__file__))))
    run = subprocess.run([sys.executable, "-m", "trendstream", *command], capture_output=True, timeout=300, cwd=root,
                         env={**os.environ, "PYSPARK_SUBMIT_ARGS": quiet})
    assert run.returncode == 0, run.stderr[-2000:]
    relayed = read_published(spark, f"{tmp_path}/relay").collect()
    assert {r.topic for r in relayed} == {"fulltext"}
    shown = run.stdout + run.stderr
    assert [t for t in (json.loads(r.value) for r in relayed) if f": {t}\n".encode() not in shown] == []
    rows = BatchState(f"{tmp_path}/keyword-trends-full-text-top-k").latest(spark).collect()
    assert all(f"rank={r.rank}, token={r.token}, frequency={r.frequency}" in run.stdout.decode() for r in rows) and rows
    pairs = BatchState(f"{tmp_path}/results").latest(spark).collect()
    assert {(r.key, int(r.value)) for r in pairs} == {(r.token, r.frequency) for r in rows}
