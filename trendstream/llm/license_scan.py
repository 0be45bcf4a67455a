"""Finds licence statements in texts, also edited or shortened ones.

1. *Index.*  The known notices go into one generalised suffix automaton over
   words, which recognises every run of words of any notice.
2. *Stream.*  Each text passes through the automaton once.  The matching
   statistic of a word is the length of the longest run ending there that a
   notice holds.
3. *Chain.*  Long matches that follow each other in the text and in a notice
   form a chain; the share of the notice that a chain covers decides whether
   the text states that licence.

Where chains overlap, as those of two licences with almost the same wording
do, the one that covers more words counts.  Names such as "Apache License"
also give their label wherever they stand.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.license_texts import NOTICES, PHRASES
from trendstream.llm.words import read, terms, texts

#: Words in a row that a match needs.
MATCH_WORDS = 3
#: Words that may stand between two matches of a chain.
GAP_WORDS = 30
#: Share of a notice that a chain must cover.
LEAST_SHARE = 0.75


class SuffixAutomaton:
    """Recognises every run of words of several sequences.

    ``ends(state)`` are the places (sequence, words up to the run's end) of
    the runs that a state stands for.
    """

    def __init__(self, sequences: list[list[int]]):
        self.next, self.link, self.length = [{}], [-1], [0]
        places = [[]]
        for number, sequence in enumerate(sequences):
            last = 0
            for end, word in enumerate(sequence, 1):
                last = self._extend(last, word)
                places += [[] for _ in range(len(self.next) - len(places))]
                places[last].append((number, end))
        # A run ends wherever a longer one with that ending does.
        self.places = places
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                places[self.link[state]] += places[state]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached by ``word`` for runs one word longer than those of ``state``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        short = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = short
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """``(end, length, state)`` of each longest match that the next word does not extend."""
        state = length = 0
        for at, word in enumerate(words):
            if length and word not in self.next[state]:
                yield at, length, state
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
        if length:
            yield len(words), length, state


class NoticeFinder:
    """Finds the notices of ``notices`` (label -> texts) in texts given as words."""

    def __init__(self, notices: dict[str, list[str]], phrases: dict[str, str]):
        self.numbers: dict[bytes, int] = {}
        coded = lambda text: [self.numbers.setdefault(w, len(self.numbers)) for w in terms(text.encode())]
        self.phrases = [(np.array(coded(phrase)), label) for phrase, label in phrases.items()]
        sequences = [(label, coded(text)) for label, several in notices.items() for text in several]
        self.labels = [label for label, _ in sequences]
        self.sizes = [len(words) for _, words in sequences]
        self.automaton = SuffixAutomaton([words for _, words in sequences])

    def codes(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers; -1 for words that no notice or phrase holds."""
        return np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))

    def named(self, codes: np.ndarray) -> list[tuple[int, str]]:
        """``(first word, label)`` of all places where a phrase stands."""
        found = []
        for phrase, label in self.phrases:
            starts = np.flatnonzero(codes == phrase[0]) if len(phrase) else np.array([], np.int64)
            for offset, code in enumerate(phrase[1:], 1):
                starts = starts[starts + offset < len(codes)]
                starts = starts[codes[starts + offset] == code]
            found += [(int(start), label) for start in starts]
        return found

    def long_matches(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(end, length, state)`` of all matches of at least ``MATCH_WORDS`` words."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], codes >= 0, [False]])))
        for start, end in edges.reshape(-1, 2):
            if end - start >= MATCH_WORDS:
                for at, length, state in self.automaton.matches(codes[start:end].tolist()):
                    if length >= MATCH_WORDS:
                        yield int(start) + at, length, state

    def chains(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(covered words, first word, end, notice)`` of chains that cannot grow further.

        For each place in a notice that a match ended at, only the chain that
        covers most is continued.
        """
        open_chains: list[dict[int, tuple[int, int, int]]] = [{} for _ in self.labels]
        for end, length, state in self.long_matches(codes):
            for notice, place in self.automaton.places[state]:
                heads = open_chains[notice]
                for old in [p for p, (_, _, e) in heads.items() if end - length - e > GAP_WORDS]:
                    yield *heads.pop(old), notice
                chain = (length, end - length, end)
                for old, (covered, first, old_end) in heads.items():
                    more = min(length, end - old_end, place - old)
                    if more > 0:
                        chain = max(chain, (covered + more, first, end))
                if place in heads:
                    if heads[place][0] > chain[0]:
                        continue
                    yield *heads[place], notice
                heads[place] = chain
        for notice, heads in enumerate(open_chains):
            for chain in heads.values():
                yield *chain, notice

    def notices(self, codes: np.ndarray) -> tuple[list[dict], float]:
        """Stated licences in order of the text, and the largest share of a notice that is covered."""
        best, enough = 0.0, set()
        for covered, first, end, notice in self.chains(codes):
            share = covered / self.sizes[notice]
            best = max(best, share)
            if share >= LEAST_SHARE:
                enough.add((-covered, first, end, -share, self.labels[notice]))
        kept: list[tuple] = []
        for covered, first, end, share, label in sorted(enough):
            at = bisect(kept, (first,))
            if (at == 0 or kept[at - 1][1] <= first) and (at == len(kept) or kept[at][0] >= end):
                kept.insert(at, (first, end, label, -share))
        return [dict(zip(("first_word", "end_word", "label", "share"), k)) for k in kept], best


def license_statements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       notices: dict[str, list[str]] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """What licences every document states.

    Returns ``doc_id``, ``n_words``, ``named`` (places where a phrase stands:
    ``first_word, label``), ``stated`` (``first_word, end_word, label, share``
    of each statement, words from 0, the end exclusive) and ``score`` (the
    largest share of a notice that the text covers, 0 to 1).  A null text counts
    as empty and states nothing; repeated rows are judged one by one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    places = pa.list_(pa.struct([("first_word", pa.int64()), ("label", pa.string())]))
    statements = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("label", pa.string()),
                                     ("share", pa.float64())]))

    def run(batches):
        finder = NoticeFinder(notices, phrases)
        for batch in batches:
            counts, named, stated, scores = [], [], [], []
            for text in texts(batch.column("text")):
                codes = finder.codes(terms(text))
                counts.append(len(codes))
                named.append([{"first_word": first, "label": label} for first, label in finder.named(codes)])
                spans, score = finder.notices(codes)
                stated.append(spans)
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(named, places),
                 pa.array(stated, statements), pa.array(scores, pa.float64())],
                ["doc_id", "n_words", "named", "stated", "score"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, n_words long, named array<struct<first_word: long, label: string>>, "
                             "stated array<struct<first_word: long, end_word: long, label: string, share: double>>, score double"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences of every document: named ones, and with them those that its wording states."""
    found = license_statements(read(spark, tables_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"), F.array_max("named.first_word").alias("last_word"),
        joined(F.col("named.label")).alias("base_labels"),
        joined(F.concat("named.label", "stated.label")).alias("labels"), "score")
