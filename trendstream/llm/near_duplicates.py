"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if more than half of the document's shingle hashes
have it.  Documents whose fingerprints differ in at most two bits are linked,
and links chain into components.

Links are found by multi-index hashing.  In each index, one segment of the
fingerprint is replaced by the codes of a small Hamming ball around it (its
value with at most one bit flipped) while the other segments stay.  Two
fingerprints within two bits meet at a code that each reaches by one flip, so
matches on the code give every link, and the complete distance is verified.
A code is reached by at most 65 different fingerprints, whatever the data, so
no bucket grows with a group of near copies.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.words import read, texts
from trendstream.operators.components import connected_components
from trendstream.session import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Hashes whose bits are counted at once, to bound memory on very long texts.
COUNT_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's shingles, repeats included; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = itertools.chain((0,), (ends[:-1] + 1).tolist())
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)), np.uint64, len(stops))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNT_BLOCK):
        octets = hashes[i:i + COUNT_BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, code)`` for every row, the fingerprint as a signed 64-bit integer."""
    def run(batches):
        for batch in batches:
            codes = np.fromiter((fingerprint(t, shingle_words) for t in texts(batch.column(1))), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, code long"))


def close_pairs(codes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all different ``code`` values within ``max_distance`` (1 or 2) bits.

    Of the codes that meet, each is linked to the smallest one rather than to
    every other, which leaves the components the same.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    # flip is the bit that was flipped to get from a code to the key, -1 for none.
    met = (codes.select("code", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("flip"))
           .select(F.expr("if(flip < 0, code, code ^ shiftleft(1L, flip))").alias("key"), "flip")
           .groupBy("key").agg(F.expr("bit_or(if(flip < 0, 0L, shiftleft(1L, flip)))").alias("flips"),
                               (F.min("flip") < 0).alias("itself"))
           .where(F.expr("bit_count(flips) + if(itself, 1, 0) > 1")))
    if max_distance == 1:  # codes two flips apart meet too, but not at one of themselves
        met = met.where("itself")
    members = F.expr("concat(if(itself, array(key), cast(array() as array<bigint>)), "
                     "transform(filter(sequence(0, 63), i -> getbit(flips, i) = 1), i -> key ^ shiftleft(1L, i)))")
    links = (met.select("key", members.alias("members"))
             .select(F.explode("members").alias("a"), (F.array_min("members") if max_distance == 2 else F.col("key")).alias("b")))
    return links.where(F.expr(f"a != b and bit_count(a ^ b) <= {max_distance}")).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    links.  A null text counts as empty, and all texts without words share
    fingerprint zero.  Rows without an id keep their row; they link documents
    but never name a component (null if no member has an id).
    """
    coded = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    least = cut_lineage(coded.groupBy("code").agg(F.min("doc_id").alias("least")))
    roots = connected_components(close_pairs(least.select("code"), max_distance)).toDF("code", "root")
    named = least.join(roots, "code", "left").select("code", F.coalesce("root", "code").alias("root"), "least")
    groups = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return (coded.join(named.join(groups, "root").select("code", "component_id"), "code")
            .select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: one row with the smallest ``doc_id`` of each group stays."""
    # Ids may repeat or be missing, so rows are told apart by a number that is stored with them.
    rows = cut_lineage(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    groups = near_duplicate_groups(rows.select("number", "row.text"), "number").select(F.col("doc_id").alias("number"), "component_id")
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "number")
    first = (rows.select("number", order.alias("order")).join(groups, "number")
             .groupBy("component_id").agg(F.min("order").alias("order")).select("order.number"))
    return rows.join(first, "number", "left_semi").select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))
