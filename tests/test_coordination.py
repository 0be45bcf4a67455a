"""Groups of accounts that repost the same posts, against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from trendstream.plans import coordination
from trendstream.sources.tables import read_table


def _all_pairs(reposts, min_shared=2, parts=3):
    originals = defaultdict(set)
    for account, original in reposts:
        originals[account].add(original)
    links, group = defaultdict(int), {a: {a} for a in originals}
    for a, b in itertools.combinations(originals, 2):
        shared = len(originals[a] & originals[b])
        if shared >= min_shared and parts * shared >= len(originals[a] | originals[b]):
            links[a] += 1
            links[b] += 1
            if group[a] is not group[b]:
                group[a] |= group[b]
                for c in group[b]:
                    group[c] = group[a]
    return sorted((a, min(group[a]), n, len(originals[a])) for a, n in links.items())


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("min_shared, parts", [(2, 3), (1, 2), (3, 1)])
def test_random_accounts(spark, min_shared, parts):
    rng = random.Random(parts)
    reposts = {(f"a{i}", 0) for i in range(60)}  # one post that everybody reposts
    reposts |= {(f"a{i}", rng.randrange(1, 50)) for i in range(60) for _ in range(rng.randrange(6))}
    reposts |= {(f"same{i}", o) for i in range(20) for o in (0, 7, 9)} | {("\U0001f600", 7), ("\U0001f600", 9), ("￮", 7), ("￮", 9)}
    df = spark.createDataFrame(sorted(reposts), "account string, original long")
    expected = _all_pairs(reposts, min_shared, parts)
    assert expected and _rows(coordination.coordinated(df, min_shared, 1 / parts)) == expected


@pytest.mark.parametrize("min_shared, parts", [(2, 3), (1, 2), (3, 1)])
@pytest.mark.parametrize("most_common", [0, 3])
def test_large_sets_are_compared_in_pairs(spark, monkeypatch, most_common, min_shared, parts):
    monkeypatch.setattr(coordination, "MOST_COMMON", most_common)
    rng = random.Random(most_common)
    reposts = {(f"a{i}", int(rng.random() ** 2 * 25)) for i in range(50) for _ in range(rng.randrange(1, 12))} | {("a7again", o) for o in (1, 2, 3, 4)}
    df = spark.createDataFrame(sorted(reposts), "account string, original long")
    assert _rows(coordination.coordinated(df, min_shared, 1 / parts)) == _all_pairs(reposts, min_shared, parts)


def test_links_behind_two_viral_posts_are_counted_without_listing_them(spark, monkeypatch):
    listed = []
    components = coordination.connected_components
    monkeypatch.setattr(coordination, "connected_components", lambda links: listed.append(links.count()) or components(links))
    reposts = [(f"a{i:03}", o) for i in range(600) for o in (1, 2, 10 + i // 2 * 2, 11 + i)]
    found = _rows(coordination.coordinated(spark.createDataFrame(sorted(set(reposts)), "account string, original long")))
    assert len(found) == 600 and {row[1:3] for row in found} == {("a000", 599)}
    assert listed[0] < 20 * 600  # there are 179,700 links


def test_the_feed(spark, sf001):
    reposts = {tuple(r) for r in coordination.reposted_originals(read_table(spark, sf001, "status_wire")).collect()}
    assert _rows(coordination.coordinated_accounts(spark, sf001)) == _all_pairs(reposts)


def test_no_reposts(spark):
    assert _rows(coordination.coordinated(spark.createDataFrame([], "account string, original long"))) == []
