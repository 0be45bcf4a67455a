"""Jobs compared with the plain-Python rules, where no SQL states them."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

import bruteforce as B
from trendstream.plans import approx, ingest, relay, results, trends


def _tables(name):
    from conftest import data_dir
    return data_dir(name)


@pytest.fixture(scope="module", params=os.environ.get("TRENDSTREAM_TEST_SCALES", "sf0.01,odd").split(","))
def tables(request):
    return _tables(request.param)


def test_quarantine_matches_python_json(spark, tables):
    got = {r.wire_offset: (r.reason, r.raw) for r in ingest.quarantine_malformed(spark, tables).collect()}
    expected = {}
    for r in B.rows(tables, "status_wire"):
        reason = B.status_reason(r["value"])
        if reason:
            raw = None if r["value"] is None else r["value"].decode("utf-8", "replace")
            expected[r["wire_offset"]] = (reason, raw)
    assert got == expected
    assert {reason for reason, _ in got.values()} >= {"invalid_json", "notice", "no_text"}


def test_wire_quotes_ranking_matches_json_dumps(spark, tables):
    counter = Counter()
    for _, doc in ((r, d) for r, d in _authored(tables)):
        text = B.full_text(doc)
        if text is not None:
            counter.update(t for t in json.dumps(B.clean(text)).split(" ") if t.startswith("#"))
    got = [tuple(r) for r in trends.trending_hashtags_wire_quotes(spark, tables).orderBy("rank").collect()]
    assert got == B.ranked(counter)


def _authored(tables):
    for r in B.rows(tables, "status_wire"):
        reason, doc = B.decode(r["value"])
        if reason is None and isinstance(doc, dict):
            yield r, doc


def test_fulltext_wire_quotes_reads_bytes_undecoded(spark, tables):
    counter = Counter()
    for r in B.rows(tables, "text_relay"):
        if r["topic"] == "fulltext" and r["value"] is not None:
            counter.update(B.tokens(r["value"].decode("utf-8", "replace"), "#", 1))
    got = [tuple(r) for r in relay.analyze_fulltext_topic_wire_quotes(spark, tables).orderBy("rank").collect()]
    assert got == B.ranked(counter)


def test_pack_snapshot_unpacks_to_the_ranking(spark, tables):
    packed = {r.kind: r.snapshot for r in results.pack_snapshot(spark, tables).collect()}
    per_kind = trends.top_k_per_kind(spark, tables).collect()
    for kind in ("hashtag", "mention"):
        entries = list(json.loads(packed[kind]).items())
        expected = [(r.token, r.frequency) for r in sorted(per_kind, key=lambda r: r.rank) if r.kind == kind]
        assert entries == expected


def _exact_hashtags(tables):
    counter, per_day, authors = Counter(), {}, set()
    for r, doc in B.statuses(tables):
        toks = B.tokens(doc["text"], "#", 3)
        counter.update(toks)
        per_day.setdefault(r["arrived_at"].date(), set()).update(toks)
    for r, doc in _authored(tables):
        user = doc.get("user")
        if isinstance(user, dict) and isinstance(user.get("screen_name"), str):
            authors.add(user["screen_name"])
    return counter, per_day, authors


def test_approximations_stay_within_their_bounds(spark, tables):
    counter, per_day, authors = _exact_hashtags(tables)
    n = sum(counter.values())
    distinct = approx.approx_distinct_hashtags(spark, tables).first()[0]
    assert abs(distinct - len(counter)) <= 0.05 * len(counter)
    assert abs(approx.approx_distinct_authors(spark, tables).first()[0] - len(authors)) <= 0.05 * len(authors)
    for r in approx.approx_distinct_hashtags_per_day(spark, tables).collect():
        assert abs(r.distinct_hashtags - len(per_day[r.day])) <= 0.05 * len(per_day[r.day])
    hh = {r.token: r.est for r in approx.approx_heavy_hitter_hashtags(spark, tables).collect()}
    assert {t for t, c in counter.items() if c >= 0.01 * n} <= set(hh)
    assert all(counter[t] >= 0.005 * n and counter[t] <= e <= counter[t] + 0.005 * n for t, e in hh.items())
    freq = {r.token: r.est for r in approx.approx_hashtag_frequency(spark, tables).collect()}
    assert set(freq) == set(counter)
    assert all(freq[t] >= c for t, c in counter.items())
    assert sum(freq[t] <= c + 0.001 * n for t, c in counter.items()) >= 0.99 * len(counter)


def test_heavy_hitters_keep_their_bound_when_counters_run_out(spark, tables):
    from collections import Counter as C
    from trendstream.operators.sketches import heavy_hitters
    from trendstream.plans.trends import top_level_tokens
    from trendstream.sources.tables import read_table
    counter = C()
    for _, doc in B.statuses(tables):
        counter.update(B.tokens(doc["text"], "#", 3))
    n = sum(counter.values())
    capacity, share = 50, 0.02
    tokens = top_level_tokens(read_table(spark, tables, "status_wire"), ("#",))
    assert len(counter) > 8 * capacity, "the summaries must have to drop counters"
    got = {r.token: r.est for r in heavy_hitters(tokens, share, precision=capacity).collect()}
    slack = n / (capacity + 1)
    assert {t for t, c in counter.items() if c >= share * n} <= set(got)
    assert all(counter[t] <= e <= counter[t] + slack for t, e in got.items())


def test_count_min_sketch_from_counts_equals_sketch_from_occurrences(spark, tables):
    from pyspark.sql import functions as F
    from trendstream.operators.sketches import count_min_sketch
    from trendstream.plans.trends import top_level_tokens
    from trendstream.sources.tables import read_table
    tokens = top_level_tokens(read_table(spark, tables, "status_wire"), ("#",))
    direct = sorted(tuple(r) for r in count_min_sketch(tokens).collect())
    per_token = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    weighted = sorted(tuple(r) for r in count_min_sketch(per_token, weight="n").collect())
    assert direct == weighted and direct
