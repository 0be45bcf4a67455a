"""Boilerplate lines against a plain count of sites and texts."""

import collections
import random

from trendstream.llm.boilerplate import remove_boilerplate, without_boilerplate


def plain(rows, min_sites):
    sites, texts = collections.defaultdict(set), collections.defaultdict(set)
    for _, text, site in rows:
        for line in {x.strip(" \t\r") for x in (text or "").split("\n")} - {""}:
            sites[line] |= {site} - {None}
            texts[line].add(text)
    gone = {x for x in texts if min(len(sites[x]), len(texts[x])) >= min_sites}
    return [text if text is None else "\n".join(x for x in text.split("\n") if x.strip(" \t\r") not in gone) for _, text, _ in rows]


def test_equals_a_plain_count(spark):
    rng = random.Random(6)
    notices = [f"notice {i}" for i in range(12)]
    rows = []
    for i in range(400):
        lines = [f"text {rng.randrange(10 ** 6)}" for _ in range(4)]
        for n, notice in enumerate(notices):
            if rng.random() < 0.2:
                lines.insert(rng.randrange(len(lines) + 1), rng.choice(["", " "]) + notice + rng.choice(["", "\t", "\r"]))
        lines.insert(2, "")
        rows.append((i, "\n".join(lines), f"site {rng.randrange(3 + i % 12)}"))
    # A copied document is no boilerplate, however many sites carry it.
    rows += [(1000 + i, "copied one\ncopied two\ncopied three", f"site {i}") for i in range(14)]
    rows += [(2000, None, "site 1"), (2001, "", None), (None, "notice 1", None), rows[0]]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, source string, n_chars int, line string")
    for sites in (4, 12):
        got = sorted(((r.row.doc_id, r.clean_text) for r in remove_boilerplate(docs, sites).collect()), key=repr)
        assert got == sorted(((r[0], t) for r, t in zip(rows, plain(rows, sites))), key=repr)


def test_blocks_go_whole_and_from_copies_too(spark):
    menu, footer = "Home\nNews\nContact", "All rights reserved.\nTerms"
    rows = [(i, f"{menu}\nown {i}\n{footer}", f"site {i % 12}") for i in range(60)]
    rows += [(100 + i, f"{menu}\ncopied one\ncopied two\n{footer}", f"site {i % 30}") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.row.doc_id: (r.clean_text, r.lines_removed) for r in remove_boilerplate(docs).collect()}
    assert got == {i: (f"own {i}" if i < 100 else "copied one\ncopied two", 5) for i, _, _ in rows}


def test_documents_keep_their_columns(spark):
    rows = [(i, f"same line\nown {i}", f"s{i}", 20) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    clean = without_boilerplate(docs)
    assert clean.schema == docs.schema
    assert {(r.text, r.n_chars) for r in clean.collect()} == {(f"own {i}", len(f"own {i}")) for i in range(12)}
    assert without_boilerplate(docs.limit(0)).collect() == []
