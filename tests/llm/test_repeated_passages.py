"""Removal of repeated passages against counting every window."""

import collections
import random
import re

import pytest

from trendstream.llm.repeated_passages import remove_repeated_passages


def plain(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    times = collections.Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    result = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if times[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        result.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return result


@pytest.mark.parametrize("window", [35, 14])
def test_equals_counting_every_window(spark, window):
    rng = random.Random(window)
    some = lambda n: rng.choices(["aa", "b", "Ccc", "d,", "é", "f", "g"] + [f"w{i}" for i in range(300)], k=n)
    passages = [some(n) for n in (13, 14, 34, 35, 36, 60, 200)]
    texts = []
    for _ in range(120):
        parts = [some(rng.randrange(30)) if rng.random() < 0.6 else rng.choice(passages) for _ in range(rng.randrange(6))]
        words = [w for p in parts for w in p]
        cut = rng.randrange(20)
        texts.append(rng.choice([" ", "\n", " \t"]).join(words[cut:]))
    texts += [texts[0], None, "", " ", "x " * 300, "  y\x1cz"]
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, marks int")
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(docs, window=window).collect()}
    assert got == dict(enumerate(plain(texts, window)))


def test_slogans_repeated_within_one_document(spark):
    slogan = lambda n, size: [f"s{n}w{i}" for i in range(size)]
    texts = ["x " * 60, " ".join(slogan(0, 10) * 6)]
    for n, (size, stretch) in enumerate([(1, 36), (2, 36), (3, 40), (7, 49), (10, 46), (10, 98), (20, 60), (34, 70), (40, 80), (49, 98)], 1):
        texts.append(" ".join([f"before{n}", *(slogan(n, size) * stretch)[:stretch], f"after{n}"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(docs).collect()}
    assert got == dict(enumerate(plain(texts, 35)))
    assert got[0] == (60, 60, "") and got[1][1] == 60


def test_equals_counting_every_window_of_a_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(docs).collect()}
    assert got == {r.doc_id: row for r, row in zip(rows, plain([r.text for r in rows], 35))}


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "a b")], "doc_id long, text string")
    assert sorted(map(tuple, remove_repeated_passages(docs).collect()), key=str) == [
        (1, 40, 40, ""), (1, 40, 40, ""), (None, 2, 0, "a b")]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_different_windows_around_one_phrase_stay(spark):
    # The hashes of these two windows have the same lower 32 bits.
    shared = " ".join(f"w{i}" for i in range(34))
    docs = spark.createDataFrame([(i, f"u{i} {shared}") for i in (33382, 35968)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [0, 0]
