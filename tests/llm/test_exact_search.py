"""Exact search against scoring every pair in plain Python."""

import random

import pytest

from trendstream.llm.exact_search import exact_top_k, integer_vectors


def expected(vectors, queries, k):
    rows = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        rows += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block", [7, 1000])
def test_equals_scoring_every_pair(spark, block):
    rng = random.Random(5)
    rows = [(i, [rng.choice([0.0, 0.004, -0.3, 0.5, 1.0]) for _ in range(6)]) for i in range(60)]
    rows += [(100, None), (101, [0.1, None]), (102, [float("nan")]), (103, [float("inf")]), (None, [1.0]), (104, [0.5, 0.5])]
    rows += rows[:10]  # repeated rows
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    vectors = integer_vectors(frame, "vec_id", "embedding")
    got = exact_top_k(vectors.where("id % 10 = 0"), vectors, 5, block, block).collect()
    plain = {r.id: r.weights for r in vectors.collect()}
    assert set(plain) == {*range(60), 104}
    assert sorted(map(tuple, got)) == expected(plain, [i for i in plain if i % 10 == 0], 5)


def test_components_become_floors(spark):
    frame = spark.createDataFrame([(1, [0.5, -0.001, 0.999])], "vec_id long, embedding array<float>")
    assert integer_vectors(frame, "vec_id", "embedding").first().weights == [128, -1, 255]


def test_few_candidates_and_empty_tables(spark):
    vectors = spark.createDataFrame([(0, [1, 0]), (1, [2])], "id long, weights array<long>")
    assert sorted(map(tuple, exact_top_k(vectors, vectors).collect())) == [(0, 1, 1, 2), (1, 1, 0, 2)]
    assert exact_top_k(vectors.limit(0), vectors).collect() == []
    assert exact_top_k(vectors, vectors.limit(0)).collect() == []
