"""Influence, lost records, the status table and hourly trends on small inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from trendstream.plans import log_health, reposts, status_table
from trendstream.sources.tables import read_table
from trendstream.streaming import jobs


def _power_iteration(links, rounds=400):
    accounts = sorted({a for link in links for a in link})
    out = {a: [v for u, v in links if u == a] for a in accounts}
    value = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(rounds):
        idle = sum(value[a] for a in accounts if not out[a])
        new = dict.fromkeys(accounts, (0.15 + 0.85 * idle) / len(accounts))
        for a in accounts:
            for v in out[a]:
                new[v] += 0.85 * value[a] / len(out[a])
        value = new
    return value


def _assert_influence(links, result):
    rows = {r.account: r for r in result.collect()}
    expected = _power_iteration(links)
    assert rows.keys() == expected.keys()
    assert sum(r.influence for r in rows.values()) == pytest.approx(1)
    for account, value in expected.items():
        assert rows[account].influence == pytest.approx(value, rel=1e-3)
        assert rows[account].reposted_by == sum(v == account for _, v in links)


def test_influence_of_a_small_network_with_rings(spark):
    rng = random.Random(4)
    links = {(f"a{i}", f"a{(i + 1) % 5}") for i in range(5)}  # a ring keeps passing influence on
    links |= {(f"a{rng.randrange(30)}", f"a{rng.randrange(12)}") for _ in range(60)}
    links = {(u, v) for u, v in links if u != v}
    _assert_influence(links, reposts.influence(spark.createDataFrame(sorted(links), "reposter string, author string")))


def test_influence_of_the_feed(spark, sf0001):
    links = {tuple(r) for r in reposts.repost_links(read_table(spark, sf0001, "status_wire")).collect()}
    _assert_influence(links, reposts.account_influence(spark, sf0001))


def test_influence_without_reposts_is_empty(spark):
    assert reposts.influence(spark.createDataFrame([], "reposter string, author string")).collect() == []


@pytest.mark.parametrize("chunk", [1, 3, 10, 1000])
def test_missing_offsets_do_not_depend_on_the_chunk(spark, chunk):
    rng = random.Random(chunk)
    offsets = {p: sorted(rng.sample(range(100), 60)) for p in range(3)}
    rows = [(n, "t", p, o) for n, (p, o) in enumerate((p, o) for p in offsets for o in offsets[p])]
    rows += [(1000 + r[0], *r[1:]) for r in rows[:20]]  # delivered again
    log = (spark.createDataFrame(rows, "delivery_id bigint, topic string, partition_id bigint, partition_offset bigint")
           .withColumn("logged_at", F.timestamp_seconds("delivery_id")))
    got = {(r.partition_id, r.first_missing, r.last_missing) for r in log_health.missing_offsets(log, chunk).collect()}
    assert got == {(p, a + 1, b - 1) for p in offsets for a, b in zip(offsets[p], offsets[p][1:]) if b > a + 1}


def test_a_stored_status_table_is_continued_in_any_order(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "status_wire")
    odd = raw.where("wire_offset % 2 = 1")
    for part in (odd, raw.where("wire_offset % 2 = 0"), odd):
        status_table.StoredStatuses(str(tmp_path)).add(part)
    assert_same_rows(status_table.StoredStatuses(str(tmp_path)).shown(spark), duck(sf0001), status_table.CURRENT_STATUSES_SQL)


def test_a_later_notice_removes_a_stored_status_for_good(spark, tmp_path):
    # Made-up records: two posts, a repost of the first, then a notice for it.
    posts = ['{"id": 1, "text": "first"}', '{"id": 2, "text": "second"}', '{"id": 3, "text": "RT", "retweeted_status": {"id": 1}}']
    parts = [posts, ['{"delete": {"status": {"id": 1}}}'], posts[:1]]
    table, seen = status_table.StoredStatuses(str(tmp_path)), []
    for i, values in enumerate(parts):
        rows = spark.createDataFrame([(10 * i + n, v.encode()) for n, v in enumerate(values)], "wire_offset long, value binary")
        table.add(rows.withColumn("arrived_at", F.timestamp_seconds("wire_offset")))
        seen.append(sorted(r.status_id for r in table.shown(spark).collect()))
    assert seen == [[1, 2, 3], [2], [2]]


def test_hourly_trends_match_duckdb(spark, sf0001):
    assert assert_same_rows(jobs.stream_recent_trends(spark, sf0001), duck(sf0001), jobs.RECENT_TRENDS_SQL)
