"""Finds personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns with their checks (digit counts, Luhn, number range) give the
base spans, which always count.  High-recall generators propose further,
possibly overlapping spans in looser forms.  Gradient-boosted trees judge
those by their format and context.  The trees learn from the proposals that
the exact patterns accept or reject and from altered copies of accepted ones,
and each kind's threshold is calibrated on proposals kept from learning.

What the trees find are addresses spelled with "at", and cards and phone
numbers that stand so close to another number that a pattern takes both as one.
"""

from __future__ import annotations

import re
from bisect import bisect, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.boosting import BoostedTrees
from trendstream.llm.words import bounded_sample, read, texts

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    # No match starts within a run of digits, so a long run is read once.
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: An e-mail address is such a name, an ``@`` and such a domain.
NAME = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Every numeric pattern matches within such a run.
NUMERIC = re.compile(r"[+0-9][\x20().0-9+-]*")
ADDRESS = re.compile(r"[A-Za-z0-9._%+@-]+")
ADDRESS_CHARACTERS = frozenset(filter(ADDRESS.match, map(chr, range(128))))
#: Looser forms: an address spelled with "at" in brackets or without a full domain, and any long group of digits.
LOOSE_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9.-]*[A-Za-z0-9]")
LOOSE_NUMBER = re.compile(r"\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
#: A card or phone number in its usual form, next to other numbers.
CLOSE_CARD = re.compile(r"(?<![0-9])(?=([0-9]{13,19}(?![0-9])|[0-9]{4}([\x20-])[0-9]{4}\2[0-9]{4}\2[0-9]{4}(?![0-9])))")
CLOSE_PHONE = re.compile(r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])")
CUE = re.compile(r"(?i)(e-?mail|mail|phone|tel|call|fax|card|visa|ip|host)\W*$")

#: Documents whose proposals teach the trees, at most; they are picked by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Share of accepted proposals that must be right, by kind, on proposals kept from learning.
PRECISION = 0.99

Span = tuple[int, int, int]  # kind (place in KINDS), start, end


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes(kind: str, match: str) -> bool:
    """A pattern's further check."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.split("."))
    digits = re.sub("[^0-9]", "", match)
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits)


def numeric_runs(text: str) -> list[tuple[int, int]]:
    """Where numeric patterns can match; all need seven characters or more."""
    return [m.span() for m in NUMERIC.finditer(text) if m.end() - m.start() >= 7]


def address_runs(text: str) -> list[tuple[int, int]]:
    """Runs of characters that addresses consist of, around each ``@``."""
    runs, at = [], text.find("@")
    while at >= 0:
        start, last = at, runs[-1][1] if runs else 0
        while start > last and text[start - 1] in ADDRESS_CHARACTERS:
            start -= 1
        runs.append((start, ADDRESS.match(text, at).end()))
        at = text.find("@", runs[-1][1])
    return runs


def addresses_in(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Where e-mail addresses stand in such a run, from left to right, found from each ``@``."""
    found, last, at = [], start, text.find("@", start, end)
    while at >= 0:
        domain = DOMAIN.match(text, at + 1, end)
        first = at
        while first > last and NAME.match(text[first - 1]):
            first -= 1
        last = at + 1
        if domain and first < at:
            found.append((first, domain.end()))
            last = domain.end()
        at = text.find("@", last, end)
    return found


class Taken:
    """Places of a text that spans cover."""

    def __init__(self, spans: list[Span]):
        self.places: list[tuple[int, int]] = []
        for start, end in sorted(span[1:] for span in spans):
            if self.places and start < self.places[-1][1]:
                self.places[-1] = self.places[-1][0], max(end, self.places[-1][1])
            else:
                self.places.append((start, end))

    def free(self, start: int, end: int) -> bool:
        after = bisect(self.places, (end,))
        return after == 0 or self.places[after - 1][1] <= start

    def take(self, start: int, end: int) -> None:
        insort(self.places, (start, end))


def base_spans(text: str, numbers: list[tuple[int, int]], addresses: list[tuple[int, int]]) -> tuple[list[Span], list[Span]]:
    """Spans that a pattern matches, by whether they pass its check."""
    good, bad = [], []
    for k, kind in enumerate(KINDS):
        if kind == "email":
            good += [(k, *span) for run in addresses for span in addresses_in(text, *run)]
            continue
        for start, end in numbers:
            for m in PATTERNS[kind].finditer(text, start, end):
                (good if passes(kind, m[0]) else bad).append((k, *m.span()))
    return good, bad


def loose_spans(text: str, numbers: list[tuple[int, int]], addresses: list[tuple[int, int]]) -> list[Span]:
    """Proposals of the high-recall generators, by the kind they would be."""
    found = [(0, *m.span()) for start, end in addresses for m in LOOSE_EMAIL.finditer(text, start, end)]
    if "[at]" in text or "(at)" in text:
        found += [(0, *m.span()) for m in LOOSE_EMAIL.finditer(text)]
    for start, end in numbers:
        for m in LOOSE_NUMBER.finditer(text, start, end):
            digits = sum(map(str.isdigit, m[0]))
            dotted = m[0].count(".") == 3 and " " not in m[0]
            found.append((1 if dotted else 2 if digits >= 13 else 3, *m.span()))
        found += [(2, *m.span(1)) for m in CLOSE_CARD.finditer(text, start, end)]
        found += [(3, *m.span()) for m in CLOSE_PHONE.finditer(text, start, end)]
    return list(dict.fromkeys(found))


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposal."""
    kind, start, end = span
    match = text[start:end]
    digits = re.sub("[^0-9]", "", match)
    groups = re.findall("[0-9]+", match)
    before, after = text[start - 1:start], text[end:end + 1]
    return [kind, len(match), len(digits), len(groups), max(map(len, groups), default=0), match.count("."), match.count("-"), match.count(" "),
            match.startswith("+"), "@" in match, kind == 0 and "." in re.split(r"@|[(\[]at[)\]]", match)[-1], len(digits) > 1 and luhn(digits),
            bool(groups) and max(int(g[-4:]) if len(g) < 5 else 9999 for g in groups) <= 255,
            before.isalnum(), after.isalnum(), before in ("\"", "'", "="), bool(CUE.search(text[max(0, start - 12):start]))]


def altered(text: str, start: int, end: int) -> list[tuple[str, Span, float]]:
    """Copies of an e-mail address with other spellings (label 1), and with too short a domain (label 0)."""
    name, _, domain = text[start:end].partition("@")
    before, copies = text[max(0, start - 12):start], []
    for at, rest, label in ((" (at) ", domain, 1.0), ("[at]", domain, 1.0), (" (at) ", domain.split(".")[0], 0.0),
                            ("@", domain.split(".")[0], 0.0)):
        copy = before + name + at + rest
        copies.append((copy + text[end:end + 1], (0, len(before), len(copy)), label))
    return copies


WIDTH = len(features("", (0, 0, 0)))


def learn_spans(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[BoostedTrees, np.ndarray]:
    """The trees and each kind's threshold, from what the patterns accept and reject in a sample of ``docs``."""
    def run(batches):
        for batch in batches:
            rows, labels = [], []
            for text in map(bytes.decode, texts(batch.column("text"))):
                good, bad = base_spans(text, numeric_runs(text), address_runs(text))
                rows += [features(text, s) for s in good + bad]
                labels += [1.0] * len(good) + [0.0] * len(bad)
                for copy, span, label in [c for k, *place in good if k == 0 for c in altered(text, *place)]:
                    rows.append(features(copy, span))
                    labels.append(label)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.float64())], ["x", "y"])

    sample = bounded_sample(docs, "doc_id", most).select("text").mapInArrow(run, "x array<double>, y double").orderBy("x", "y").toArrow()
    x = np.array(sample.column("x").to_pylist(), float).reshape(-1, WIDTH)
    y = sample.column("y").to_numpy()
    kept = np.arange(len(y)) % 4 == 0
    model = BoostedTrees().fit(x[~kept], y[~kept])
    thresholds = np.full(len(KINDS), 2.0)  # above every probability: a kind without evidence gets no further spans
    for kind in range(len(KINDS)):
        own = kept & (x[:, 0] == kind)
        order = np.argsort(-(p := model.predict(x[own])), kind="stable")
        right = np.cumsum(y[own][order]) / np.arange(1, len(order) + 1)
        if len(enough := np.flatnonzero(right >= PRECISION)):
            # Halfway to the next proposal, which would be one too many.
            thresholds[kind] = max(0.5, np.append(p[order], 0.0)[enough[-1]:][:2].mean())
    return model, thresholds


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, base, spans`` for every document: arrays of ``(kind, start, end)``.

    ``base`` holds the exact patterns' spans and ``spans`` these and the
    trees' further ones, both by kind (in the order of ``KINDS``), then
    start.  Offsets count code points, the end is exclusive.  Base spans of
    different kinds may overlap; further ones never overlap others.  A null
    text counts as empty.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    model, thresholds = learn_spans(docs)

    def run(batches):
        for batch in batches:
            base, taken, proposed, rows, at = [], [], [], [], []
            for i, text in enumerate(map(bytes.decode, texts(batch.column("text")))):
                numbers, addresses = numeric_runs(text), address_runs(text)
                base.append(sorted(base_spans(text, numbers, addresses)[0]) if numbers or addresses else [])
                taken.append(Taken(base[-1]))
                for span in loose_spans(text, numbers, addresses):
                    if taken[-1].free(*span[1:]):
                        proposed.append(span)
                        rows.append(features(text, span))
                        at.append(i)
            spans = [list(b) for b in base]
            if rows:
                x = np.array(rows, float)
                p = model.predict(x)
                for j in np.argsort(-p, kind="stable"):
                    kind, start, end = proposed[j]
                    if p[j] >= thresholds[kind] and taken[at[j]].free(start, end):
                        taken[at[j]].take(start, end)
                        spans[at[j]].append(proposed[j])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), as_structs(base), as_structs([sorted(s) for s in spans])],
                                             ["doc_id", "base", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, base array<struct<kind:string,start:int,end:int>>, spans array<struct<kind:string,start:int,end:int>>")


def as_structs(rows: list[list[Span]]) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in row] for row in rows], kind)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: exact matches by kind with a digest of their places, and all spans."""
    found = personal_spans(read(spark, tables_dir, "documents"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"bigint(size(filter(base, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(places(F.col("base")), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
