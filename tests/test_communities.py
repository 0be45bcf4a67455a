"""Communities of a graph: their quality against moves of single nodes, one at a time, and known groups."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

from trendstream.operators.communities import communities
from trendstream.plans import discovery


def _quality(links, community):
    total, inside, weights = sum(links.values()), 0, defaultdict(int)
    for (a, b), weight in links.items():
        inside += weight * (community[a] == community[b])
        weights[community[a]] += weight
        weights[community[b]] += weight
    return inside / total - sum((w / (2 * total)) ** 2 for w in weights.values())


def _best_by_single_moves(links, start):
    """Quality after moving one node after the other until no move helps."""
    near, community, total = defaultdict(dict), dict(start), sum(links.values())
    for (a, b), weight in links.items():
        near[a][b] = near[b][a] = weight
    weight, size = {a: sum(near[a].values()) for a in near}, defaultdict(int)
    for a in near:
        size[community[a]] += weight[a]
    moved = True
    while moved:
        moved = False
        for a in sorted(near):
            size[community[a]] -= weight[a]
            shared = defaultdict(int, {community[a]: 0})
            for b, w in near[a].items():
                shared[community[b]] += w
            adds = {c: w - weight[a] * size[c] / (2 * total) for c, w in shared.items()}
            best = max(adds, key=adds.get)
            if adds[best] > adds[community[a]] + 1e-9:
                community[a], moved = best, True
            size[community[a]] += weight[a]
    return _quality(links, community)


def _found(spark, links):
    rows = communities(spark.createDataFrame([(*pair, w) for pair, w in links.items()], "a string, b string, weight long")).collect()
    found = dict(map(tuple, rows))
    assert len(rows) == len(found) and set(found) == {n for pair in links for n in pair}
    members = defaultdict(set)
    for node, name in found.items():
        members[name].add(node)
    assert all(min(nodes) == name for name, nodes in members.items())
    return found


def test_known_groups(spark):
    rng = random.Random(2)
    links = {}
    for group in range(6):
        for a, b in itertools.combinations(range(12), 2):
            if rng.random() < 0.7:
                links[f"g{group}-{a:02}", f"g{group}-{b:02}"] = rng.randrange(3, 9)
    for _ in range(40):  # weak links between groups, but for the last one
        a, b = sorted(rng.sample(range(5), 2))
        links[f"g{a}-{rng.randrange(12):02}", f"g{b}-{rng.randrange(12):02}"] = 1
    links["\U0001f600", "\U0001f601"] = 1
    found = _found(spark, links)
    assert found == {n: n if n == "\U0001f600" else "\U0001f600" if n == "\U0001f601" else f"{n[:2]}-00" for n in found}


def test_no_links(spark):
    assert communities(spark.createDataFrame([], "a string, b string, weight long")).collect() == []


def test_topics_of_the_feed(spark, sf001):
    links = {(r.a, r.b): r.statuses for r in discovery.hashtag_pairs(spark, sf001).collect()}
    topics = dict(map(tuple, discovery.hashtag_topics(spark, sf001).collect()))
    assert set(topics) == {t for pair in links for t in pair}
    quality = _quality(links, topics)
    # Single moves find next to nothing to improve, and do worse from a start without topics.
    assert quality > 0.97 * _best_by_single_moves(links, topics)
    assert quality > _best_by_single_moves(links, {t: t for t in topics})
