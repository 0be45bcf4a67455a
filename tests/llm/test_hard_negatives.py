"""Hard negatives against scoring every pair in plain Python."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendstream.llm.hard_negatives import hard_negatives, labelled_vectors, spanning_tree, tree_scores


def expected(rows, is_anchor, positives=5, negatives=3, window=(50, 95)):
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for a, (label, vector) in rows.items():
        if not is_anchor(a):
            continue
        scored = sorted((-dot(vector, v), i, l) for i, (l, v) in rows.items() if i != a)
        for p, i, l in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and window[0] * -p <= 100 * -s[0] <= window[1] * -p]
            found += [(a, i, rank, n[1], -p, -n[0]) for rank, n in enumerate(inside[:negatives], 1)]
    return sorted(found)


def clustered(rng, count, width=6):
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    return [[c + rng.gauss(0, 0.1) for c in rng.choice(centres)] for _ in range(count)]


@pytest.mark.parametrize("blocks", [(7, 11), (1000, 1000)])
def test_equals_scoring_every_pair(spark, blocks):
    rng = random.Random(blocks[0])
    # Most rows share one label; some vectors repeat, so that scores tie.
    vectors = clustered(rng, 150)
    vectors += vectors[:20]
    rows = [(i, v, rng.choice([0, 0, 0, 1, 2])) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.5, None], 1), (902, [float("nan")], 1), (903, [float("-inf")], 1), (None, [1.0], 1),
           (904, [1.0], None), (905, [0.5, 0.5], 1), (910, [], 0), (915, [0.0] * 9, 7)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + rows[:9] + odd], "vec_id long, embedding array<double>, label int, weights string")
    plain = {r.id: (r.label, r.weights) for r in labelled_vectors(frame).collect()}
    assert set(plain) == {*range(170), 905, 910, 915}
    got = hard_negatives(labelled_vectors(frame), F.col("id") % 5 == 0, anchor_block=blocks[0], candidate_block=blocks[1])
    assert sorted(map(tuple, got.collect())) == expected(plain, lambda i: i % 5 == 0)


def test_components_too_large_for_floats_stay_exact(spark):
    rng = random.Random(3)
    rows = {i: (i % 2, [rng.randrange(1 << 26) for _ in range(3)]) for i in range(40)}
    frame = spark.createDataFrame([(i, *r) for i, r in rows.items()], "id long, label long, weights array<long>")
    got = hard_negatives(frame, F.col("id") < 9).collect()
    assert sorted(map(tuple, got)) == expected(rows, lambda i: i < 9)


def test_close_anchors_spare_most_of_the_scoring():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 32)) * 100
    anchors = np.rint(centres[np.arange(200) % 8] + rng.normal(size=(200, 32)))
    candidates = np.rint(rng.normal(size=(500, 32)) * 100)
    visit, parents = spanning_tree(anchors)
    scored = sum(len(picked) for _, picked, _ in tree_scores(
        anchors[visit], parents, candidates, lambda i, low, high: (high >= 20_000) & (low <= 21_000)))
    assert scored < 0.3 * len(anchors) * len(candidates)


def test_few_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(0, 1, [4]), (1, 1, [5]), (2, 2, [4])], "id long, label long, weights array<long>")
    assert [tuple(r) for r in hard_negatives(rows, F.col("id") == 0).collect()] == [(0, 1, 1, 2, 20, 16)]
    assert hard_negatives(rows, F.col("id") == 2).collect() == []
    assert hard_negatives(rows, F.lit(False)).collect() == []
    assert hard_negatives(rows.limit(0), F.lit(True)).collect() == []
