"""Ranked search against scoring every document in plain Python."""

import collections
import math
import random
import re

import pytest

from trendstream.llm import ranked_search as module
from trendstream.llm.ranked_search import ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def expected(items, docs, k=10):
    split = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]
    counts = [(i, collections.Counter(split(text))) for i, text in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    documents, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = collections.Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(split(text)) if c[t])
            if score > 0:
                scored.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


def collection(rng, count, vocabulary):
    # A few words are in most texts; groups of texts share their rarer words.
    weights = [1 / (n + 1) for n in range(vocabulary)]
    texts = []
    for _ in range(count):
        topic = rng.randrange(8)
        words = rng.choices(range(vocabulary), weights, k=rng.randrange(1, 40)) + [vocabulary + 9 * topic + rng.randrange(9) for _ in range(5)]
        texts.append(rng.choice([" ", "-", "\n"]).join(rng.choice([str.upper, str.lower])(f"w{w}é") for w in words))
    return texts


@pytest.mark.parametrize("shard_docs,block,together", [(10_000, 64, 1000), (100, 4, 3)])
def test_equals_scoring_every_document(spark, monkeypatch, shard_docs, block, together):
    monkeypatch.setattr(module, "BLOCK_DOCS", block)
    monkeypatch.setattr(module, "SET_ITEMS", together)
    rng = random.Random(block)
    texts = collection(rng, 500, 60)
    docs = list(enumerate(texts + [texts[0]] * 40 + [None, "", "...", texts[1] * 500])) + [(None, texts[2]), (3, texts[3])]
    items = list(enumerate(collection(rng, 12, 60) + ["", "absent", texts[0]]))
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int").repartition(3)
    wanted = spark.createDataFrame([(*i, "x") for i in items + items[:2] + [(None, "w1é"), (90, None)]], "item_id long, text string, doc_id string")
    got = ranked_search(wanted, frame, shard_docs=shard_docs).collect()
    assert sorted(map(tuple, got)) == expected(items, docs)


def test_most_blocks_are_skipped(spark, monkeypatch):
    rng = random.Random(1)
    scored = []
    whole = module.Shard.scores
    monkeypatch.setattr(module.Shard, "scores", lambda self, docs, wanted: scored.append(len(docs)) or whole(self, docs, wanted))
    import numpy as np
    rows = [np.unique(rng.choices(range(200), [1 / (n + 1) for n in range(200)], k=30)) for _ in range(4000)]
    starts = np.cumsum([0] + [len(r) for r in rows])
    codes = np.concatenate(rows)
    held = np.bincount(codes, minlength=200)
    shard = module.Shard(np.arange(4000), starts, codes, (1000 * np.log(4001 / held[codes])).astype(np.int64), 200)
    items = [rows[i] for i in range(0, 4000, 400)]
    module.search(shard, items, module.Leaders(len(items), 10))
    assert 0 < sum(scored) < 0.5 * 4000 * len(items)


def test_several_passes_and_empty_tables(spark, monkeypatch):
    docs = [(1, "a b"), (2, "b c"), (3, "c")]
    items = [(7, "a"), (8, "b c"), (9, "c")]
    frame, wanted = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(module, "PASS_CHARS", 2)
    assert sorted(map(tuple, ranked_search(wanted, frame).collect())) == expected(items, docs)
    assert ranked_search(wanted, frame.limit(0)).collect() == []
    assert ranked_search(wanted.limit(0), frame).collect() == []
