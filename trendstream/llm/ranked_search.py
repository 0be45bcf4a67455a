"""Ranks documents for query texts, exactly, without scoring every document.

A document's score is the sum, over the query's terms, of the term's weight
times how much of the document it makes up.

1. *Index.*  Every document is reduced to how often it holds each query term.
   Counts over all documents give the terms' weights.
2. *Block.*  Documents are taken in shards.  A term's posting list within a
   shard is dealt into blocks of similar documents; a block's summary has the
   largest part that each term adds to the score of any of its documents.
3. *Skip.*  Queries visit their terms' lists, the rarest term first.  A block's
   summary bounds the scores of its documents: only if the bound reaches the
   query's ``k``-th best score so far are they scored.  A query is done when the
   largest parts of its remaining terms add up to less than that score.

Blocks and lists are skipped by exact bounds alone, so no result is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.llm.words import read, terms, texts
from trendstream.session import fresh_checkpoint_path

#: Documents whose index is in a task's memory at a time, and documents in a block on average.
SHARD_DOCS = 16_384
BLOCK_DOCS = 64
#: Items and different terms that are searched together; bounds the summaries of a list.
SET_ITEMS = 1_024
SET_TERMS = 16_384
#: Characters of items that one reading of the documents serves.
PASS_CHARS = 16_000_000
SKETCH_WIDTH = 16

INDEX = "doc_id long, n_terms long, terms array<int>, times array<int>"
FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def index_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """One row per document with any term: its number of terms, and how often it holds those in ``numbers``."""
    def run(batches):
        for batch in batches:
            counts, held, times = [], [], []
            for text in texts(batch.column("text")):
                words = terms(text)
                codes = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
                code, count = np.unique(codes[codes >= 0], return_counts=True)
                counts.append(len(words))
                held.append(code)
                times.append(count.astype(np.int32))
            offsets = np.concatenate([[0], np.cumsum([len(h) for h in held])]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, np.concatenate(x)) for x in (held, times)] if held else [[], []]
            rows = pa.table([batch.column("doc_id"), pa.array(counts, pa.int64()), *lists],
                            names=["doc_id", "n_terms", "terms", "times"])
            yield from rows.filter(pa.array([n > 0 for n in counts], pa.bool_())).to_batches()

    return docs.mapInArrow(run, INDEX)


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each start to its end, and where each span begins among them."""
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - first, sizes), first


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each span of ``values``; no span is empty."""
    return np.add.reduceat(values, first, axis=0)


class Shard:
    """Documents as sparse vectors of what each term adds to their scores, and their posting lists."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, codes: np.ndarray, parts: np.ndarray, width: int):
        self.ids, self.starts, self.codes, self.parts, self.width = ids, starts, codes, parts, width
        rows = np.repeat(np.arange(len(ids)), np.diff(starts))
        by_term = np.argsort(codes, kind="stable")
        self.postings = rows[by_term]
        self.lists = np.searchsorted(codes[by_term], np.arange(width + 1))
        self.most = np.zeros(width, np.int64)
        np.maximum.at(self.most, codes, parts)
        # Similar documents have similar projections on a few random directions.
        directions = np.random.default_rng(0).normal(size=(width, SKETCH_WIDTH)).astype(np.float32)
        self.sketch = np.stack([row_sums(parts * d[codes], starts[:-1]) for d in directions.T], axis=1)
        self.sketch /= np.linalg.norm(self.sketch, axis=1, keepdims=True) + 1e-9

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents of a term's list in order of their block, where each block begins, and the blocks' summaries."""
        docs = self.postings[self.lists[term]:self.lists[term + 1]]
        count = -(-len(docs) // BLOCK_DOCS)
        if count > 1:
            leaders = docs[np.linspace(0, len(docs) - 1, count).astype(int)]
            near = np.argmax(self.sketch[docs] @ self.sketch[leaders].T, axis=1)
            order = np.argsort(near, kind="stable")
            docs, near = docs[order], near[order]
            first = np.flatnonzero(np.concatenate([[True], near[1:] != near[:-1]]))
        else:
            first = np.array([0])
        at, _ = spans(self.starts[docs], self.starts[docs + 1])
        block = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(docs))))
        block = np.repeat(block, self.starts[docs + 1] - self.starts[docs])
        summaries = np.zeros(len(first) * self.width, np.int64)
        np.maximum.at(summaries, block * self.width + self.codes[at], self.parts[at])
        return docs, first, summaries.reshape(len(first), self.width)

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Full scores of ``docs`` for the terms that ``wanted`` marks."""
        at, first = spans(self.starts[docs], self.starts[docs + 1])
        return row_sums(self.parts[at] * wanted[self.codes[at]], first)


class Leaders:
    """The best ``k`` documents of each item so far: higher scores first, ties by smaller id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.ids = [np.array([], np.int64) for _ in range(items)]
        self.scores = [np.array([], np.int64) for _ in range(items)]

    def least(self, item: int) -> int:
        """The score that a further document needs."""
        return max(1, int(self.scores[item][-1])) if len(self.scores[item]) == self.k else 1

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.least(item)
        ids = np.concatenate([self.ids[item], ids[enough]])
        scores = np.concatenate([self.scores[item], scores[enough]])
        best = np.lexsort((ids, -scores))[:self.k]
        self.ids[item], self.scores[item] = ids[best], scores[best]


def search(shard: Shard, items: list[np.ndarray], leaders: Leaders) -> None:
    """Adds the shard's best documents for each item (an array of terms) to ``leaders``."""
    sizes = np.diff(shard.lists)
    askers: dict[int, list[int]] = {}
    wanted, remaining = [], []
    for number, item in enumerate(items):
        marks = np.zeros(shard.width, np.int64)
        marks[item] = 1
        wanted.append(marks)
        remaining.append(int(shard.most[item].sum()))
        for term in item[sizes[item] > 0]:
            askers.setdefault(int(term), []).append(number)
    scored = np.zeros((len(items), len(shard.ids)), bool)
    for term in sorted(askers, key=lambda t: (sizes[t], t)):
        # Documents not scored yet hold only the terms that remain.
        asking = [n for n in askers[term] if remaining[n] >= leaders.least(n)]
        for number in askers[term]:
            remaining[number] -= int(shard.most[term])
        if not asking:
            continue
        docs, first, summaries = shard.blocks(term)
        block = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(docs))))
        for number in asking:
            bounds = summaries[:, items[number]].sum(axis=1)
            left = docs[(bounds >= leaders.least(number))[block]]
            left = left[~scored[number, left]]
            if len(left):
                scored[number, left] = True
                leaders.add(number, shard.ids[left], shard.scores(left, wanted[number]))


def item_sets(items: list[tuple[int, np.ndarray]]) -> Iterator[tuple[np.ndarray, list[tuple[int, np.ndarray]]]]:
    """Items that are searched together, with all their terms."""
    together, held = [], set()
    for item in items:
        more = held | set(item[1].tolist())
        if together and (len(together) == SET_ITEMS or len(more) > SET_TERMS):
            yield np.array(sorted(held)), together
            together, more = [], set(item[1].tolist())
        together.append(item)
        held = more
    if together:
        yield np.array(sorted(held)), together


def rank_items(index: DataFrame, items: list[tuple[int, np.ndarray]], weights: np.ndarray,
               documents: int, total_terms: int, k: int, shard_docs: int) -> DataFrame:
    """Each item's best ``k`` documents within every partition of the index."""
    sets = list(item_sets(items))

    def run(batches):
        leaders = [Leaders(len(together), k) for _, together in sets]
        for table in shards(batches, shard_docs):
            n = table.column("n_terms").to_numpy()
            m = 10 + 90 * n * documents // total_terms
            lists = table.column("terms").combine_chunks()
            codes, times = lists.flatten().to_numpy(), table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            rows = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy(zero_copy_only=False))
            parts = weights[codes] * (1_000_000_000 * times // (1_000 * times + 8 * m[rows]))
            for best, (held, together) in zip(leaders, sets):
                place = np.full(len(weights), -1)
                place[held] = np.arange(len(held))
                own = np.flatnonzero(place[codes] >= 0)
                if not len(own):
                    continue
                docs, first = np.unique(rows[own], return_index=True)
                shard = Shard(table.column("doc_id").to_numpy()[docs], np.append(first, len(own)), place[codes[own]],
                              parts[own], len(held))
                search(shard, [place[item] for _, item in together], best)
        for best, (_, together) in zip(leaders, sets):
            for number, (item_id, _) in enumerate(together):
                count = len(best.ids[number])
                if count:
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(count, item_id)), pa.array(best.ids[number]),
                                                      pa.array(best.scores[number])], schema=FOUND)

    return index.mapInArrow(run, "item_id long, doc_id long, score long")


def shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of a partition, at least ``size`` at a time but for the last."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= size:
            yield pa.Table.from_batches(held)
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held)


def term_weights(index: DataFrame, documents: int, count: int) -> np.ndarray:
    """The weight of each of ``count`` terms, by the number of documents that hold it."""
    held = np.zeros(count, np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[term] = n
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)


def ranked_pass(docs: DataFrame, rows: list[Row], k: int, shard_docs: int) -> DataFrame | None:
    """The best documents of the items in ``rows`` by partition, or none if no document holds any term."""
    spark = docs.sparkSession
    numbers: dict[bytes, int] = {}
    items = [(row.item_id, np.array(sorted({numbers.setdefault(t, len(numbers)) for t in terms(row.text.encode())}), np.int64))
             for row in rows]
    items = [item for item in items if len(item[1])]
    path = fresh_checkpoint_path(spark, "ranked-search")
    index_documents(docs, numbers).write.parquet(path)
    index = spark.read.schema(INDEX).parquet(path)
    documents, total_terms = index.agg(F.count("*"), F.sum("n_terms")).first()
    if not items or not documents:
        return None
    return rank_items(index, items, term_weights(index, documents, len(numbers)), documents, total_terms, k, shard_docs)


def ranked_search(items: DataFrame, docs: DataFrame, k: int = 10, item_id: str = "item_id", item_text: str = "text",
                  doc_id: str = "doc_id", doc_text: str = "text", shard_docs: int = SHARD_DOCS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of every item, equal scores by smaller id.

    Only documents with a score above 0 count; an item with fewer of them gets
    them all.  Items and documents without an id are left out, and null texts
    hold no terms.  Of items sharing an id, the smallest text counts; repeated
    documents are ranked one by one.  Empty tables give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(doc_text).cast("string").alias("text")).where("doc_id is not null")
    items = (items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).cast("string").alias("text"))
             .where("item_id is not null and text is not null").groupBy("item_id").agg(F.min("text").alias("text")))
    passes = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / PASS_CHARS))
    found = []
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        found.append(ranked_pass(docs, rows, k, shard_docs))
    found = [f for f in found if f is not None] or [spark.createDataFrame([], "item_id long, doc_id long, score long")]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read(spark, tables_dir, "benchmark"), read(spark, tables_dir, "documents"))
