"""Fingerprints and groups against a plain reading of their definition."""

import random
import re

import pytest
import xxhash

from trendstream.operators.components import connected_components
from trendstream.llm.near_duplicates import close_pairs, fingerprint, first_of_each_group, near_duplicate_groups


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(codes, distance):
    """Smallest reachable position for each position."""
    group = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance and group[j] < group[i]:
                    group[i] = group[j]
                    changed = True
    return group


def test_fingerprint_of_odd_texts():
    long = " ".join(f"w{i % 977}" for i in range(70_000))
    for text in ["", " \t\n", "One", "one two", "ÀB c d E\x1cf", "a b c a b c a b c", long]:
        assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 2])
def test_links_reach_every_close_code(spark, distance):
    rng = random.Random(3)
    codes = [rng.getrandbits(64) for _ in range(25)]
    codes = list(dict.fromkeys(codes + [c ^ 1 << rng.randrange(64) ^ (rng.random() < 0.5) << rng.randrange(64)
                                        for c in codes * 4]))
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = close_pairs(spark.createDataFrame([(c,) for c in signed], "code long"), distance)
    root = {r.node: r.root for r in connected_components(links).collect()}
    got, want = {}, {}
    for c, g in zip(signed, plain_groups(codes, distance)):
        got.setdefault(root.get(c, c), set()).add(c)
        want.setdefault(g, set()).add(c)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}


def test_groups_of_documents(spark):
    rng = random.Random(8)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=200)) for _ in range(6)]
    texts = base + [t.upper() for t in base] + [t + " z" for t in base] + [None, "", " ", "one", "ONE"]
    rows = [(i * 3 + 1, t, "a") for i, t in enumerate(texts)] + [(1, texts[0], "a"), (None, base[1], "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string")
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    codes = [plain_fingerprint(t) for _, t, _ in rows]
    ids = [i for i, _, _ in rows]
    component = {}
    for i, g in zip(ids, plain_groups(codes, 2)):
        component[g] = min(filter(None, (component.get(g), i)), default=None)
    assert got == {(i, f"{c:016x}", component[g]) for i, c, g in zip(ids, codes, plain_groups(codes, 2))}

    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(component.values())

    # Rows that repeat an id or have none.
    rows = [(None, base[0]), (7, base[0]), (7, base[1])] * 3 + [(None, base[2])] * 2
    kept = first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, base[0]), (7, base[1]), (None, base[2])], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).collect() == []
    assert first_of_each_group(docs).collect() == []
