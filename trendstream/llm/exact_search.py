"""Exact top-k search over integer vectors by inner product.

Every query is scored against every candidate.  Both sides are dealt into
blocks of bounded size, and each (query block, candidate block) pair is one
unit of work.  Inside a pair, candidates are held as postings by term (a
vector's dimension): a query adds its weighted postings, term by term, to a
dense array of scores, whose best entries are selected by partitioning.  The
blocks' best entries are then merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.llm.words import read

QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 4096

PARTIAL = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """``(id, weights)`` with each component x as floor(scale * x).

    Rows without an id, and vectors that are null or hold null or non-finite
    components, are left out.  Of rows sharing an id, the smallest vector
    (component by component) counts.
    """
    finite = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(finite)
            .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("weights"))
            .groupBy("id").agg(F.min("weights").alias("weights")))


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 5,
                query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both inputs hold ``id`` (unique) and ``weights`` (array of long).  A
    candidate with the query's own id is left out; vectors of different
    length are compared as if the shorter one ended in zeros; ties go to the
    smaller id.  Returns ``query_id, rank, vec_id, score``; a query with
    fewer than ``k`` candidates gets them all, and empty inputs give no rows.
    """
    query_blocks = max(1, math.ceil(queries.count() / query_block))
    candidate_blocks = max(1, math.ceil(candidates.count() / candidate_block))

    def blocks(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))))

    left = blocks(queries, "query_block", query_blocks, "candidate_block", candidate_blocks)
    right = blocks(candidates, "candidate_block", candidate_blocks, "query_block", query_blocks)
    keys = ["query_block", "candidate_block"]
    partial = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda q, c: best_of_block(q, c, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def entries(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's ids in ascending order, and row, term and weight of its non-zero components."""
    block = block.sort_by("id").combine_chunks()
    lists = block.column("weights").combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    weights = lists.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    held = weights != 0
    return block.column("id").to_numpy(), rows[held], terms[held], weights[held]


def best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best candidates within one pair of blocks."""
    if not queries.num_rows or not candidates.num_rows:
        return PARTIAL.empty_table()
    ids, rows, terms, weights = entries(candidates)
    by_term = np.argsort(terms, kind="stable")
    cuts = np.flatnonzero(np.diff(terms[by_term])) + 1
    postings = {}
    for part in np.split(by_term, cuts) if len(by_term) else []:
        # A term that every candidate holds needs no list of rows.
        postings[int(terms[part[0]])] = (slice(None) if len(part) == len(ids) else rows[part], weights[part])

    query_ids, query_rows, query_terms, query_weights = entries(queries)
    bounds = np.searchsorted(query_rows, np.arange(len(query_ids) + 1))
    found = []
    for i, query_id in enumerate(query_ids):
        scores = np.zeros(len(ids), np.int64)
        for j in range(bounds[i], bounds[i + 1]):
            if posting := postings.get(int(query_terms[j])):
                scores[posting[0]] += query_weights[j] * posting[1]
        others = np.flatnonzero(ids != query_id)
        best = others[top_rows(scores[others], k)]
        found.append((np.full(len(best), query_id), ids[best], scores[best]))
    return pa.table([np.concatenate(x) for x in zip(*found)], schema=PARTIAL)


def top_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; ties go to the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every embedding whose ``vec_id`` is divisible by 50."""
    vectors = integer_vectors(read(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return exact_top_k(vectors.where(F.col("id") % 50 == 0), vectors, k=5)
