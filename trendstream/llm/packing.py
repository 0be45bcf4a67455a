"""Packs documents into training batches with little padding.

Documents are cut into sequences of at most ``max_tokens`` words.  Sequences
of similar length share a bucket and are padded to the bucket's length.  The
histogram of all sequence lengths has at most ``max_tokens + 1`` bars, so
dynamic programming on one machine finds the bucket lengths that need the
least padding overall.  Inside a bucket, a batch takes as many sequences as
fit its token budget.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.llm.words import WORD, read, texts

MAX_TOKENS = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536
#: Sequences numbered in one task; each such slice of a bucket ends in one batch that may not be full.
SLICE_SEQUENCES = 20_000

WORD_BYTES = re.compile(WORD.encode())


def length_histogram(docs: DataFrame, max_tokens: int) -> np.ndarray:
    """How many sequences there are of each length from 0 to ``max_tokens``."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("words")
    last = F.when((F.col("words") % max_tokens == 0) & (F.col("words") > 0), max_tokens).otherwise(F.col("words") % max_tokens)
    bars = (docs.select(words).select(last.alias("length"), F.ceil(F.col("words") / max_tokens).alias("pieces"))
            .groupBy("length").agg(F.count("*").alias("sequences"), F.sum(F.greatest(F.col("pieces") - 1, F.lit(0))).alias("full"))).collect()
    histogram = np.zeros(max_tokens + 1, np.int64)
    for bar in bars:
        histogram[bar.length] += bar.sequences
        histogram[max_tokens] += bar.full
    return histogram


def bucket_lengths(histogram: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` lengths, the last being the longest sequence's, with the least total padding."""
    lengths = np.flatnonzero(histogram)
    if not len(lengths):
        return []
    count = np.concatenate([[0], np.cumsum(histogram[lengths])])
    # cost[i, j]: tokens in lengths i..j-1 when all are padded to the longest of them.
    cost = np.full((len(lengths) + 1, len(lengths) + 1), np.inf)
    for j in range(1, len(lengths) + 1):
        cost[:j, j] = lengths[j - 1] * (count[j] - count[:j]).astype(float)
    best, choices = cost[0].copy(), []
    best[0] = 0
    for _ in range(min(buckets, len(lengths)) - 1):
        total = best[:, None] + cost
        total[0, 0] = 0
        choices.append(total.argmin(axis=0))
        best = total.min(axis=0)
    end, bounds = len(lengths), []
    for choice in reversed(choices):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = int(choice[end])
    return sorted({*bounds, *([int(lengths[end - 1])] if end else [])})


def sequences(docs: DataFrame, max_tokens: int) -> DataFrame:
    """``(doc_id, piece, n_tokens, text)``: each document's text cut before every ``max_tokens``-th word."""
    def run(batches):
        for batch in batches:
            rows, pieces, sizes, parts = [], [], [], []
            for row, text in enumerate(texts(batch.column("text"))):
                count = len(text.split())
                cuts = [0, len(text)]
                if count > max_tokens:
                    starts = [m.start() for i, m in enumerate(WORD_BYTES.finditer(text)) if i % max_tokens == 0]
                    cuts = [0, *starts[1:], len(text)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    sizes.append(min(max_tokens, count - piece * max_tokens))
                    parts.append(text[a:b])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(sizes, pa.int32()),
                 pa.array(parts, pa.binary()).cast(pa.string())], ["doc_id", "piece", "n_tokens", "text"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, n_tokens int, text string")


def pack(docs: DataFrame, max_tokens: int = MAX_TOKENS, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS,
         slice_sequences: int = SLICE_SEQUENCES) -> DataFrame:
    """``batch_id, padded_length, doc_id, piece, n_tokens, text``: one row per sequence.

    Joining a document's pieces in order gives its text back.  A document
    without words, or with a null text, is one sequence of length zero.
    ``batch_tokens`` must hold a sequence of ``max_tokens``.
    """
    if batch_tokens < max_tokens:
        raise ValueError("batch_tokens must be at least max_tokens")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    histogram = length_histogram(docs, max_tokens)
    bounds = bucket_lengths(histogram, buckets) or [0]
    sizes = np.diff([0, *np.cumsum(histogram)[bounds]])
    slices = [max(1, int(np.ceil(n / slice_sequences))) for n in sizes]
    as_array = lambda values: F.array(*map(F.lit, values))
    dealt = (sequences(docs, max_tokens)
             .withColumn("bucket", F.size(F.filter(as_array(bounds), lambda b: b < F.col("n_tokens"))))
             .withColumn("padded_length", F.get(as_array(bounds), "bucket"))
             .withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.get(as_array(slices), "bucket"))))
    place = F.row_number().over(Window.partitionBy("bucket", "slice").orderBy(F.xxhash64("piece", "doc_id"), "doc_id")) - 1
    number = F.floor(place / F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1))))
    return dealt.withColumn("number", number).select(
        F.concat_ws("-", "padded_length", "slice", "number").alias("batch_id"), "padded_length", "doc_id", "piece", "n_tokens", "text")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed."""
    return pack(read(spark, tables_dir, "documents"))
