"""Mines hard negatives: rows of another label that an anchor scores almost as high as a positive.

Scores are inner products of integer vectors.  An anchor's positives are its
best rows of the same label.  For each of them, negatives are the best rows
of other labels whose score lies in a window below the positive's score.

Rows are dealt into blocks, and each pair of an anchor block and a candidate
block is one unit of work:

1. *Tree.*  The anchors of a block form a minimum spanning tree by distance.
2. *Bound.*  A child anchor's score of a candidate is its parent's score, plus
   or minus the length of the edge times the norm of the candidate.  Bounds
   thus pass down the tree from anchor to anchor.
3. *Rescore.*  Only candidates whose bounds reach a window (or, for positives,
   the best ``k`` so far) are scored; their exact scores bound the next child.

Close anchors give tight bounds.  Where anchors lie far apart, most candidates
are scored, and the result is the same.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstream.session import fresh_checkpoint_path

ANCHOR_BLOCK = 2048
CANDIDATE_BLOCK = 4096

POSITIVES = 5
NEGATIVES = 3
#: A negative's score in hundredths of the positive's score.
WINDOW = (50, 95)

PARTIAL_POSITIVES = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])
PARTIAL_NEGATIVES = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                               ("negative_id", pa.int64()), ("negative_score", pa.int64())])
TREE = "anchor_block int, place int, parent int, id long, label long, weights array<long>"


def labelled_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", scale: int = 256) -> DataFrame:
    """``(id, label, weights)`` with each component x as floor(scale * x).

    Rows without an id or label, and vectors that are null or hold null or
    non-finite components, are left out.  Of rows sharing an id, the one with
    the smallest label, then the smallest vector, counts.
    """
    finite = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("v"))
            .where("id is not null and label is not null and v is not null").where(finite)
            .select("id", F.struct("label", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("weights")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))


def matrix(block: pa.Table) -> np.ndarray:
    """The block's weights, one row per vector; shorter vectors end in zeros.

    Floats hold these integers and their inner products exactly where they
    stay below 2**53, and multiply much faster.
    """
    lists = block.column("weights").combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0))
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    largest = int(np.abs(values).max(initial=0))
    return out.astype(np.float64) if largest ** 2 * width < 1 << 53 else out


def aligned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with the same number of columns and the same type."""
    width, kind = max(a.shape[1], b.shape[1]), np.int64 if np.int64 in (a.dtype, b.dtype) else np.float64
    widen = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1]))).astype(kind, copy=False)
    return widen(a), widen(b)


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A minimum spanning tree by distance: rows in visiting order, and each one's parent as a place in that order.

    A subtree is visited as a whole, the largest one of a parent last, so that
    only a few parents (the logarithm of the number of rows) are waiting for
    a further child at any time.
    """
    count = len(points)
    x = points.astype(np.float64)
    squares = (x ** 2).sum(axis=1)
    parent, least = np.full(count, -1), np.full(count, np.inf)
    joined, now, order = np.zeros(count, bool), 0, []
    for _ in range(count):
        joined[now] = True
        order.append(now)
        distance = squares + squares[now] - 2 * (x @ x[now])
        closer = ~joined & (distance < least)
        least[closer], parent[closer] = distance[closer], now
        now = int(np.argmin(np.where(joined, np.inf, least)))
    size = np.ones(count, np.int64)
    children = [[] for _ in range(count)]
    for row in reversed(order[1:]):
        size[parent[row]] += size[row]
        children[parent[row]].append(row)
    visit, stack, places = [], [0] if count else [], np.full(count + 1, -1)
    while stack:
        row = stack.pop()
        places[row] = len(visit)
        visit.append(row)
        stack += sorted(children[row], key=lambda c: -size[c])
    visit = np.array(visit, np.int64)
    return visit, places[parent[visit]]


def anchor_trees(anchors: DataFrame, block: int) -> DataFrame:
    """The anchors' rows in blocks, each with its place in its block's tree and its parent's place."""
    blocks = max(1, math.ceil(anchors.count() / block))

    def tree(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id").combine_chunks()
        visit, parents = spanning_tree(matrix(rows))
        rows = rows.take(pa.array(visit))
        return pa.table({"anchor_block": pa.array([key[0].as_py()] * len(visit), pa.int32()),
                         "place": pa.array(np.arange(len(visit)), pa.int32()), "parent": pa.array(parents, pa.int32()),
                         "id": rows.column("id"), "label": rows.column("label"), "weights": rows.column("weights")})

    return (anchors.select("id", "label", "weights", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("anchor_block"))
            .groupBy("anchor_block").applyInArrow(tree, TREE))


def tree_scores(anchors: np.ndarray, parents: np.ndarray, candidates: np.ndarray,
                wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor in visiting order: positions and exact scores of the candidates that ``wanted`` picks.

    ``wanted(anchor, low, high)`` gets bounds on the score of every candidate.
    """
    anchors, candidates = aligned(anchors, candidates)
    norms, lengths = (np.sqrt((m.astype(np.float64) ** 2).sum(axis=1)) for m in (candidates, anchors))
    children = np.bincount(parents[parents >= 0], minlength=len(parents))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for i, parent in enumerate(parents):
        if parent < 0:
            picked = np.arange(len(candidates))
            low = high = np.zeros(len(candidates))
        else:
            edge = anchors[i].astype(np.float64) - anchors[parent]
            # The small terms make up for rounding.
            reach = (np.sqrt(edge @ edge) * (1 + 1e-9) + 1e-12 * lengths[i]) * norms + 1e-6
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
            picked = np.flatnonzero(wanted(i, low, high))
        # A product of most rows costs less than picking them out first.
        if 2 * len(picked) > len(candidates):
            scores = (candidates @ anchors[i])[picked]
        else:
            scores = candidates[picked] @ anchors[i]
        if children[i]:
            low, high = low.copy(), high.copy()
            low[picked] = high[picked] = scores
            bounds[i] = low, high
        yield i, picked, scores.astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first; ties go to smaller ids."""
    if len(scores) > k:
        held = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        held = np.arange(len(scores))
    return held[np.lexsort((ids[held], -scores[held]))[:k]]


def positives_of_block(anchors: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Each anchor's best ``k`` rows of its own label within one pair of blocks."""
    if not anchors.num_rows or not candidates.num_rows:
        return PARTIAL_POSITIVES.empty_table()
    anchors = anchors.sort_by("place")
    anchor_ids, anchor_labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
    ids, labels = candidates.column("id").to_numpy(), candidates.column("label").to_numpy()

    def own(i: int) -> np.ndarray:
        return (labels == anchor_labels[i]) & (ids != anchor_ids[i])

    def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        alike = own(i)
        count = np.count_nonzero(alike)
        if count <= k:
            return alike
        return alike & (high >= np.partition(low[alike], count - k)[count - k])

    found = []
    for i, picked, scores in tree_scores(matrix(anchors), anchors.column("parent").to_numpy(), matrix(candidates), wanted):
        alike = own(i)[picked]
        picked, scores = picked[alike], scores[alike]
        top = best(scores, ids[picked], k)
        found.append((np.full(len(top), anchor_ids[i]), ids[picked[top]], scores[top]))
    return pa.table([np.concatenate(x) for x in zip(*found)], schema=PARTIAL_POSITIVES)


def negatives_of_block(anchors: pa.Table, candidates: pa.Table, k: int, window: tuple[int, int]) -> pa.Table:
    """For each anchor and positive, the best ``k`` rows of other labels in its window, within one pair of blocks."""
    if not anchors.num_rows or not candidates.num_rows:
        return PARTIAL_NEGATIVES.empty_table()
    anchors = anchors.sort_by("place")
    anchor_ids, anchor_labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
    positives = anchors.column("positives").to_pylist()
    ids, labels = candidates.column("id").to_numpy(), candidates.column("label").to_numpy()
    least, most = window

    def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        reached = np.zeros(len(low), bool)
        for positive in positives[i]:
            score = positive["positive_score"]
            reached |= (100 * high >= least * score) & (100 * low <= most * score)
        return reached & (labels != anchor_labels[i])

    found = []
    for i, picked, scores in tree_scores(matrix(anchors), anchors.column("parent").to_numpy(), matrix(candidates), wanted):
        other = labels[picked] != anchor_labels[i]
        picked, scores = picked[other], scores[other]
        for positive in positives[i]:
            score = positive["positive_score"]
            inside = np.flatnonzero((least * score <= 100 * scores) & (100 * scores <= most * score))
            top = inside[best(scores[inside], ids[picked[inside]], k)]
            found.append((np.full(len(top), anchor_ids[i]), np.full(len(top), positive["positive_id"]),
                          np.full(len(top), score), ids[picked[top]], scores[top]))
    if not found:
        return PARTIAL_NEGATIVES.empty_table()
    return pa.table([np.concatenate(x) for x in zip(*found)], schema=PARTIAL_NEGATIVES)


def first_ranks(rows: DataFrame, group: list[str], score: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: F.Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, anchor_block: int = ANCHOR_BLOCK,
                   candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id`` (unique), ``label`` and ``weights`` (see
    ``labelled_vectors``; a hundred times any score must fit a long); ``is_anchor`` is a condition on them.  ``window``
    gives the least and the highest score of a negative in hundredths of the
    positive's score, both inclusive.  Higher scores come first, ties by
    smaller id.  An anchor without positives, and a positive without rows in
    its window, give no rows; so does an empty table.
    """
    spark = vectors.sparkSession
    path = fresh_checkpoint_path(spark, "hard-negatives")
    vectors.write.parquet(f"{path}/vectors")
    vectors = spark.read.parquet(f"{path}/vectors")
    anchor_trees(vectors.where(is_anchor), anchor_block).write.parquet(f"{path}/trees")
    trees = spark.read.parquet(f"{path}/trees")

    anchor_blocks = 1 + (trees.agg(F.max("anchor_block")).first()[0] or 0)
    candidate_blocks = max(1, math.ceil(vectors.count() / candidate_block))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    keys = ["anchor_block", "candidate_block"]
    candidates = (vectors.withColumn("candidate_block", F.pmod(F.xxhash64("id"), F.lit(candidate_blocks)).cast("int"))
                  .withColumn("anchor_block", every(anchor_blocks)).groupBy(*keys))

    found = (trees.withColumn("candidate_block", every(candidate_blocks)).groupBy(*keys).cogroup(candidates)
             .applyInArrow(lambda a, c: positives_of_block(a, c, positives),
                           "anchor_id long, positive_id long, positive_score long"))
    chosen = (first_ranks(found, ["anchor_id"], "positive_score", "positive_id", positives)
              .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    # Anchors without positives stay, as their children's bounds pass through them.
    guided = trees.join(chosen, "id", "left").withColumn("positives", F.coalesce("positives", F.array()))
    found = (guided.withColumn("candidate_block", every(candidate_blocks)).groupBy(*keys).cogroup(candidates)
             .applyInArrow(lambda a, c: negatives_of_block(a, c, negatives, window),
                           "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"))
    return (first_ranks(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
