"""Benchmark leaks: exact and edited copies are found, other documents are not."""

import itertools
import random

import trendstream.llm.decontamination as decontamination
from trendstream.llm.decontamination import aligned, leaked_items, without_leaks


def plain_score(a, b):
    """Smith-Waterman, cell by cell."""
    best, above = 0, [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(0, above[j] + (2 if x == y else -1), above[j + 1] - 1, row[j] - 1))
        above = row
        best = max(best, *row)
    return best


def test_alignment_equals_a_cell_by_cell_table():
    rng = random.Random(7)
    for _ in range(60):
        a, b = (rng.choices("abcd", k=rng.randrange(1, 20)) for _ in range(2))
        similarity, start, end = aligned(" ".join(a).encode(), " ".join(b).encode())
        assert similarity * 2 * len(a) == plain_score(a, b) == plain_score(a, b[start:end])


def test_copies_are_found(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, rng.choices(words, k=40)) for i in range(8)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(200)))) for i in range(100)]
    expected = set()
    for n, (item, text) in enumerate(items * 6):
        copy = list(text)
        for _ in range(n // len(items)):  # up to five edits
            copy[rng.randrange(len(copy))] = rng.choice(words)
        before = rng.choices(words, k=30)
        rows.append((1000 + n, " ".join(before + [w.upper() + "," for w in copy] + rng.choices(words, k=50))))
        expected.add((1000 + n, item))
    rows += [(None, " ".join(items[0][1])), (5000, None), (5001, ""), rows[-1]]
    docs = spark.createDataFrame([(*r, 1, "y") for r in rows], "doc_id long, text string, start int, row string")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in items] + [(90, None), (91, "w1 w2"), (92, "")], "item_id long, text string")
    leaks = leaked_items(docs.select("doc_id", "text"), tests).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == expected | {(None, 0)}
    exact = next(r for r in leaks if r.doc_id == 1000)
    assert (exact.similarity, exact.first_word, exact.last_word) == (1.0, 30, 69)
    kept = without_leaks(docs, tests)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {*range(100), None, 5000, 5001}
    assert without_leaks(docs, tests.limit(0)).count() == len(rows)
    assert without_leaks(docs.limit(0), tests).count() == 0


def test_evenly_spread_edits_are_found(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    items = {i: rng.sample(words, n) for i, n in enumerate((15, 38, 60))}
    rows, expected = [], set()
    for item, text in items.items():
        for every in (3, 4, 5):
            for copy in ([f"x{i}" if i % every == every - 1 else w for i, w in enumerate(text)],
                         [w for i, w in enumerate(text) if i % every != every - 1],
                         [x for i, w in enumerate(text) for x in ((w, f"x{i}") if i % (every - 2) == 0 else (w,))]):
                expected.add((len(rows), item))
                rows.append((len(rows), " ".join(rng.choices(words, k=50) + copy + rng.choices(words, k=50))))
    leaks = leaked_items(spark.createDataFrame(rows, "doc_id long, text string"),
                         spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == expected


def test_a_widely_copied_version_is_found(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_CHARS", 100)  # several passes
    item = [f"w{i}" for i in range(38)]
    version = [f"x{i}" if i in (7, 13, 19, 25) else w for i, w in enumerate(item)]
    docs = spark.createDataFrame([(i, " ".join(version if i else item)) for i in range(1001)], "doc_id long, text string")
    tests = spark.createDataFrame([(1, " ".join(item)), (2, "a b c d e f g")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, tests).collect()} == {(i, 1) for i in range(1001)}


def test_items_of_common_words_are_found_like_by_aligning_every_pair(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "COMMON_PAIR", 1)
    rng = random.Random(11)
    words, shares = [f"w{i}" for i in range(60)], [1 / (i + 1) for i in range(60)]
    items = [rng.choices(words, shares, k=rng.randrange(5, 30)) for _ in range(60)]
    texts = []
    for _ in range(40):
        copy = [w for w in rng.choice(items) if rng.random() > 0.15]
        texts.append(" ".join(rng.choices(words, shares, k=15) + copy + rng.choices(words, shares, k=15)))
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
                if aligned(" ".join(item).encode(), text.encode())[0] >= 0.5}
    found = leaked_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                         spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert 40 < len(expected) < 2000


def test_many_items_share_common_pairs():
    rng = random.Random(12)
    words, shares = [f"w{i}" for i in range(20_000)], list(itertools.accumulate(1 / (i + 1) for i in range(20_000)))
    texts = [rng.choices(words, cum_weights=shares, k=rng.randrange(20, 60)) for _ in range(40_000)]
    items = decontamination.Items(list(range(len(texts))), [" ".join(t).encode() for t in texts])
    document = [w for t in texts[:100] for w in t + rng.choices(words, cum_weights=shares, k=60)]
    hashes = decontamination.word_hashes([w.encode() for w in document])
    assert {item for item, _, _ in items.passages(hashes)} >= set(range(100))
    # Every word of the document brings up few items, though its most common pairs are in thousands of them.
    assert len(items.shared_pairs(hashes)[0]) < 100 * len(document)
