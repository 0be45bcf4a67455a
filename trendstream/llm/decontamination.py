"""Finds benchmark items that have leaked into training documents.

Exact, edited and paraphrased copies are found in two steps:

1. *Shared pairs.*  Pairs of neighbouring words of the items are looked up in
   every document, where one more word may stand between them.  A copy of an
   item of ``n`` words with a similarity of 0.5 or more always has at least
   ``n / 3 - 1`` of the item's pairs within ``2 * n`` words: each edit costs
   as much as it takes from the score.  So no copy is passed over, wherever
   its edits are and however often it or another version occurs.  Of these
   pairs, an item may do without the half that most other items share, and is
   then looked for by its rarer ones.
2. *Alignment.*  The passage around the pairs is aligned with the item by
   Smith-Waterman.  The score, as a share of what an exact copy would get,
   decides.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.words import BASE, mixed, read, texts

#: Shorter items can't be told from chance.
LEAST_WORDS = 5
#: Least share of an exact copy's alignment score.
MIN_SIMILARITY = 0.5
#: Characters of items that are looked up at once; more items take more passes over the documents.
PASS_CHARS = 8_000_000
#: A pair that items hold more often than this is common: an item does without it, if it may.
COMMON_PAIR = 8
#: log2 of the entries in the table that sorts out most pairs of a document.
TABLE_BITS = 20

MATCH, MISMATCH, GAP = 2, -1, -1
PUNCTUATION = b".,;:!?\"'()[]{}*"


def plain_words(text: bytes) -> list[bytes]:
    """Words without letter case and punctuation, which copies often change."""
    return text.decode().lower().encode().translate(None, PUNCTUATION).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def pair_hashes(hashes: np.ndarray, step: int = 1) -> np.ndarray:
    """Hashes of all pairs of words that stand ``step`` words apart."""
    return mixed(hashes[:-step] * np.uint64(BASE) + hashes[step:])


class Items:
    """Items by the pairs of words they hold."""

    def __init__(self, ids: list[int | None], items: list[bytes]):
        known = [(i, t, h) for i, t in zip(ids, items) if len(h := word_hashes(plain_words(t))) >= LEAST_WORDS]
        self.ids, self.texts, self.hashes = ([k[n] for k in known] for n in range(3))
        self.sizes = np.array([len(h) for h in self.hashes], np.int64)
        self.needed = np.maximum(1, -(-self.sizes // 3) - 1)
        pairs = np.concatenate([np.zeros(0, np.uint64), *map(pair_hashes, self.hashes)])
        owners = np.repeat(np.arange(len(known)), self.sizes - 1)
        seeds = self.rarer_pairs(pairs, owners)
        pairs, owners = pairs[seeds], owners[seeds]
        order = np.argsort(pairs, kind="stable")
        self.owners = owners[order]
        self.pairs, self.first, self.times = np.unique(pairs[order], return_index=True, return_counts=True)
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.pairs >> np.uint64(64 - TABLE_BITS)] = True

    def rarer_pairs(self, pairs: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Places of the pairs to look up; a copy needs one pair less for each that its item does without."""
        _, number, times = np.unique(pairs, return_inverse=True, return_counts=True)
        times = times[number]
        order = np.lexsort((-times, owners))
        nth = np.arange(len(order)) - np.searchsorted(owners, owners)  # owners are in order already
        spared = (nth < self.needed[owners] // 2) & (times[order] > COMMON_PAIR)
        self.needed = self.needed - np.bincount(owners[spared], minlength=len(self.needed))
        return order[~spared]

    def shared_pairs(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and places of all their pairs in a document, in this order."""
        owners, places = [], []
        for step in (1, 2):
            pairs = pair_hashes(hashes, step)
            at = np.flatnonzero(self.table[pairs >> np.uint64(64 - TABLE_BITS)])
            found = np.searchsorted(self.pairs, pairs[at])
            real = self.pairs[np.minimum(found, len(self.pairs) - 1)] == pairs[at] if len(at) else np.zeros(0, bool)
            at, found = at[real], found[real]
            times = self.times[found]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            owners.append(self.owners[np.repeat(self.first[found], times) + nth])
            places.append(np.repeat(at, times))
        owner, place = np.concatenate(owners), np.concatenate(places)
        order = np.lexsort((place, owner))
        return owner[order], place[order]

    def passages(self, hashes: np.ndarray) -> list[tuple[int, int, int]]:
        """``(item, start, end)`` for every passage of a document that holds enough of an item's pairs."""
        owner, place = self.shared_pairs(hashes)
        last = np.arange(len(owner)) + self.needed[owner] - 1
        inside = np.flatnonzero(last < len(owner))
        last = last[inside]
        dense = (owner[last] == owner[inside]) & (place[last] - place[inside] < 2 * self.sizes[owner[inside]])
        owner, start = owner[inside[dense]], place[inside[dense]]
        if not len(owner):
            return []
        cuts = np.flatnonzero((np.diff(owner) != 0) | (np.diff(start) > 2 * self.sizes[owner[1:]])) + 1
        first, end = np.append(0, cuts), np.append(cuts, len(owner)) - 1
        reach = 2 * self.sizes[owner[first]]
        return list(zip(owner[first].tolist(), np.maximum(start[first] - reach, 0).tolist(), (start[end] + 2 * reach).tolist()))


def best_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman score of two word sequences, and where in ``passage`` the best alignment ends."""
    slope = -GAP * np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH))
        # Gaps along the row: the best of all cells to the left, less the gap's length.
        above = np.maximum.accumulate(row + slope) - slope
        if (top := int(above.max())) > best:
            best, end = top, int(above.argmax())
    return best, end


def aligned(item: bytes, passage: bytes) -> tuple[float, int, int]:
    """Similarity of an item to its best copy in a passage, and the copy's word range."""
    numbers: dict[bytes, int] = {}
    a, b = (np.array([numbers.setdefault(w, len(numbers)) for w in words]) for words in (plain_words(item), passage.split()))
    score, end = best_alignment(a, b)
    _, back = best_alignment(a[::-1], b[:end][::-1])
    return score / (MATCH * len(a)), end - back, end


def leaks_of(docs: DataFrame, items: Items, min_similarity: float) -> DataFrame:
    """Copies of ``items`` in ``docs(doc_id, text)``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches):
        items = shared.value
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(texts(batch.column(1))):
                words = plain_words(text)
                if len(words) < 3:
                    continue
                hashes = word_hashes(words)
                for item, start, end in items.passages(hashes):
                    own, passage = items.hashes[item], hashes[start:end]
                    least = min_similarity * len(own)
                    if np.isin(own, passage).sum() < least or best_alignment(own, passage)[0] < MATCH * least:
                        continue
                    similarity, first, last = aligned(items.texts[item], b" ".join(words[start:end]))
                    rows.append(row)
                    found.append((items.ids[item], similarity, start + first, start + last - 1))
            if rows:
                item_id, similarity, first, last = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(item_id, pa.int64()), pa.array(similarity, pa.float64()),
                     pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                    ["doc_id", "item_id", "similarity", "first_word", "last_word"])

    return docs.mapInArrow(run, "doc_id long, item_id long, similarity double, first_word long, last_word long")


def leaked_items(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, last_word`` for every item found in a document.

    ``docs`` and ``items`` hold an id and a text in their first two columns.
    Null texts count as empty, and repeated rows give one result.  Items of
    fewer than ``LEAST_WORDS`` words are never found.  The word range leaves
    out words of punctuation alone.
    """
    if min_similarity < 0.5:
        raise ValueError("min_similarity must be 0.5 or more")
    docs = docs.toDF("doc_id", "text").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.toDF("item_id", "text").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    found = []
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).toArrow()
        part = Items(part.column("item_id").to_pylist(), [t for c in part.column("text").chunks for t in texts(c)])
        found.append(leaks_of(docs, part, min_similarity))
    return functools.reduce(DataFrame.union, found).distinct()


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    leaks = leaked_items(docs.select("doc_id", "text"), items).select(F.col("doc_id").alias("leaking_id")).distinct()
    rows = docs.select(F.col("doc_id").alias("row_id"), F.struct("*").alias("row"))
    return rows.join(leaks, F.col("row_id") == F.col("leaking_id"), "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaked_items(read(spark, tables_dir, "documents").select("doc_id", "text"),
                        read(spark, tables_dir, "benchmark").select("item_id", "text"))
