"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from trendstream.__main__ import _jobs, main
from trendstream.plans import ingest
from trendstream.plans.publishing import MESSAGES, REJECTS
from trendstream.sources.topics import read_published


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"trending_hashtags", "parse_status", "stream_trending_hashtags"} <= listed
    assert listed == set(_jobs())


def test_runs_a_job_into_a_new_folder(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "ranking")
    assert main(["run", "trending_mentions", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


@pytest.mark.parametrize("job", sorted(MESSAGES))
def test_publishes_a_result_and_stores_its_rejects(spark, sf0001, tmp_path, job):
    topics, rejects = str(tmp_path / "topics"), str(tmp_path / "rejects")
    command = ["run", job, sf0001, "--publish", topics]
    assert main(command + (["--rejects", rejects] if job in REJECTS else [])) == 0
    result = _jobs()[job](spark, sf0001)
    published = read_published(spark, topics)
    wanted = MESSAGES[job](result)
    assert sorted(published.select(wanted.columns).collect()) == sorted(wanted.collect())
    assert main(command) == 0
    assert read_published(spark, topics).count() == published.count() > 0
    if job in REJECTS:
        assert spark.read.parquet(rejects).where("reason is not null").count() > 0


def test_records_used_and_rejected_make_up_the_log(spark, sf0001):
    used = ingest.ingest_clean_statuses(spark, sf0001).select("wire_offset")
    rejected = ingest.quarantine_uncleaned(spark, sf0001).select("wire_offset")
    log = spark.read.parquet(os.path.join(sf0001, "status_wire.parquet")).select("wire_offset")
    assert sorted(used.union(rejected).collect()) == sorted(log.collect())
