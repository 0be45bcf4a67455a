"""Personal data against a plain reading of the patterns.  All addresses and numbers are made up for the test."""

import hashlib
import random
import re
import time

from trendstream.llm.personal_data import document_personal_data, luhn, personal_spans

PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
]


def plain(text):
    return [(kind, *m.span()) for kind, pattern, check in PLAIN for m in re.finditer(pattern, text or "") if check(m[0])]


def test_luhn():
    assert luhn("4539578763621486") and not luhn("4539578763621487")


def texts(count):
    rng = random.Random(4)
    pieces = ["a.b@c.example.com", "x@y", "@", "a@b.c_d@e.f", "1.2.3.4", "256.1.1.1", "10.20.30.40.50", "4539 5787 6362 1486",
              "4539578763621486", "4539578763621487", "+1 (202) 555-0143", "+44 20 7946 0958", "+1", "555-0143 12", "é", "word", "(at)",
              "ann (at) host.example.com", "\n", "\t", ".", "-", "+", "\x1c"]
    return ["".join(rng.choice(pieces) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(25))) for _ in range(count)]


def test_base_spans_equal_the_patterns(spark):
    rows = [(i, t, "x") for i, t in enumerate([None, "", *texts(400)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    for row in personal_spans(docs).collect():
        assert [tuple(s) for s in row.base] == plain(rows[row.doc_id][1])
        assert set(row.base) <= set(row.spans)


def added(spark, texts):
    # Ordinary texts of the same kinds teach the trees.
    rng = random.Random(8)
    lesson = [f"mail ann{i}@host{i % 9}.example.com or +1 ({200 + i}) 555-{1000 + 7 * i}, card {c}" for i in range(300)
              for c in [rng.choice(["4539578763621486", "4485275742308327", "4539578763621487", "4485275742308329"])]]
    rows = list(enumerate(texts + lesson))
    found = personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).where(f"doc_id < {len(texts)}").collect()
    return [[texts[r.doc_id][s.start:s.end] for s in r.spans if s not in r.base] for r in sorted(found)]


def test_trees_find_what_the_patterns_miss_and_leave_ordinary_numbers(spark):
    assert added(spark, [
        "write to bob (at) mail.example.com now", "two cards 4539578763621486 4485275742308327 here",
        "call +1 (202) 555-0143 190.137.223.204 for it", "meet me (at) noon", "part 4539578763621487 of 2024-11-05, 7 pieces",
        "key 3ff2ca8fb1e4c565a0eb63815530a948bdde"]) == [
        ["bob (at) mail.example.com"], ["4539578763621486", "4485275742308327"], ["+1 (202) 555-0143"], [], [], []]


def test_very_long_texts_take_seconds(spark):
    long = ["1" * 1_000_000, "a" * 1_000_000 + "@ [at] b", "a@b.example.com " * 60_000, "1.2.3.4 " * 50_000, "+1 " * 300_000]
    begin = time.time()
    rows = personal_spans(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")).collect()
    assert {r.doc_id: len(r.base) for r in rows} == {0: 0, 1: 0, 2: 60_000, 3: 50_000, 4: 0}
    assert time.time() - begin < 120


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a@b.example.com"), (1, "a@b.example.com"), (None, "x")], "doc_id long, text string")
    assert sorted(len(r.base) for r in personal_spans(docs).collect()) == [0, 1, 1]
    assert personal_spans(docs.limit(0)).collect() == []


def test_digest_and_counts(spark, tmp_path):
    rows = [(1, "mail a@b.example.com or +1 (202) 555-0143"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    first, second = document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (1, 0, 0, 1)
    assert first.base_sha256 == hashlib.sha256(b"email:5:20,phone:24:41").hexdigest()
    assert (second.spans, second.base_sha256) == ("", hashlib.sha256(b"").hexdigest())
