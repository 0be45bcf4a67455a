"""Packing: round trip of texts, least padding against trying all bucket lengths, and token budgets."""

import itertools
import random

import numpy as np
import pytest

from trendstream.llm.packing import bucket_lengths, pack


def padding(histogram, bounds):
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in enumerate(histogram) if n)


def test_bucket_lengths_need_the_least_padding():
    rng = random.Random(9)
    for _ in range(30):
        histogram = np.array([rng.choice([0, 0, 1, 5, 50]) for _ in range(10)])
        if not histogram.any():
            continue
        last = int(np.flatnonzero(histogram)[-1])
        for buckets in (1, 2, 3, 20):
            bounds = bucket_lengths(histogram, buckets)
            assert len(bounds) <= buckets and bounds[-1] == last
            choices = (({*c, last}) for k in range(min(buckets, last + 1)) for c in itertools.combinations(range(last), k))
            assert padding(histogram, bounds) == min(padding(histogram, c) for c in choices)


@pytest.mark.parametrize("slice_sequences", [7, 1000])
def test_round_trip_and_budget(spark, slice_sequences):
    rng = random.Random(1)
    texts = [rng.choice(["", " ", "\n"]) + "".join(f"é{i}" + rng.choice([" ", "\n\n", "\t"]) for i in range(rng.choice([0, 1, 9, 10, 11, 35])))
             for _ in range(80)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bucket string")
    rows = pack(docs, max_tokens=10, buckets=3, batch_tokens=25, slice_sequences=slice_sequences).collect()
    joined, batches = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        joined[r.doc_id] = joined.get(r.doc_id, "") + r.text
        batches.setdefault(r.batch_id, []).append(r)
        assert r.n_tokens == len(r.text.split()) <= r.padded_length <= 10
    assert joined == {i: t or "" for i, t in enumerate(texts)}
    assert len({r.padded_length for r in rows}) <= 3
    for batch in batches.values():
        assert len({r.padded_length for r in batch}) == 1
        assert sum(r.padded_length for r in batch) <= 25
    if slice_sequences == 1000:  # only the last batch of a bucket may have room
        assert len(batches) == sum(-(-n // (25 // max(1, b))) for b, n in
                                   ((b, sum(r.padded_length == b for r in rows)) for b in {r.padded_length for r in rows}))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "c"), (1, "c")], "doc_id long, text string")
    assert pack(docs).count() == 3
    assert pack(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        pack(docs, max_tokens=10, batch_tokens=9)
