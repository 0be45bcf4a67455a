"""Licence statements: phrases by a plain search, matches by comparing all runs, and edited notices."""

import random
import re

import pytest

from trendstream.llm.license_scan import NoticeFinder, SuffixAutomaton, document_licenses, license_statements
from trendstream.llm.license_texts import NOTICES, PHRASES


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("seed", range(30))
def test_automaton_finds_every_longest_run_and_all_its_places(seed):
    rng = random.Random(seed)
    some = lambda n: [rng.randrange(3) for _ in range(rng.randrange(n))]
    sequences, text = [some(12) for _ in range(4)], some(40)
    runs = {}
    for number, sequence in enumerate(sequences):
        for end in range(len(sequence) + 1):
            for start in range(end):
                runs.setdefault(tuple(sequence[start:end]), set()).add((number, end))
    longest = [max(n for n in range(end + 1) if n == 0 or tuple(text[end - n:end]) in runs) for end in range(len(text) + 1)]
    expected = [(end, n) for end, n in enumerate(longest) if n and (end == len(text) or longest[end + 1] <= n)]
    automaton = SuffixAutomaton(sequences)
    found = list(automaton.matches(text))
    assert [(end, n) for end, n, _ in found] == expected
    for end, n, state in found:
        assert len(automaton.places[state]) == len(set(automaton.places[state]))
        assert set(automaton.places[state]) == runs[tuple(text[end - n:end])]


def statement(spark, text):
    row = license_statements(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    return [s.label for s in row.stated], row


@pytest.mark.parametrize("label,notice", [(label, n) for label, several in NOTICES.items() for n in several])
def test_notices_are_found_whole_and_edited(label, notice):
    finder = NoticeFinder(NOTICES, PHRASES)
    rng = random.Random(label)
    around = [f"w{i}".encode() for i in range(50)]
    words = [w.encode() for w in words_of(notice)]
    spans, score = finder.notices(finder.codes(around + words + around))
    assert [(s["label"], s["first_word"], s["end_word"]) for s in spans] == [(label, 50, 50 + len(words))] and score == 1
    if len(words) > 25:
        for at in rng.sample(range(0, len(words), 12), 2):
            words[at:at + 1] = rng.choice([[], [b"edited"], [b"two", b"more", words[at]]])
        spans, score = finder.notices(finder.codes(around + words))
        assert [s["label"] for s in spans] == [label] and 0.75 <= score <= 1


def test_ordinary_text_states_nothing(spark):
    text = "The permission to use this software and all copies of the work is subject to the terms of the contract. " * 20
    labels, row = statement(spark, text + "Released under the new series. Licensed under the counter.")
    assert labels == [] and row.named == [] and 0 < row.score < 0.75


def test_phrases_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(4)
    parts = ["MIT", "license", "mit-license", "Apache", "LICENSE,", "general", "public", "License", "é", "\x1c", "\n", "x"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)]
    texts += [None, "", "Licensed under CC BY-NC 4.0.", "mit license " * 50_000, texts[0]]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in document_licenses(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        r = found[i]
        starts = [at for at, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
    assert found[202].labels == "cc-by-nc" and found[202].base_labels == ""


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "MIT License")], "doc_id long, text string")
    assert license_statements(docs).first().named[0].label == "mit"
    assert license_statements(docs.limit(0)).collect() == []
