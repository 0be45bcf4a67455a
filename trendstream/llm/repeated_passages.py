"""Removes passages that occur more than once in a collection of documents.

A passage recurs if a window of ``window`` consecutive words starts in more
than one place, in one document or in several; every word that such a window
covers is removed.

1. *Confirm.*  The least hash among a window's phrases (runs of
   ``PHRASE_WORDS`` words) picks the same phrase in equal windows, so windows
   are compared only where their phrase occurs again.  That leaves one row
   per phrase picked, about a twelfth of the number of words.
2. *Compile.*  Documents travel with their recurring windows, and each shard
   of documents compiles its recurring passages into an Aho-Corasick
   automaton over words.
3. *Locate.*  Every document of the shard streams through the automaton,
   which marks each occurrence of a passage.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.llm.words import read, run_hashes, texts
from trendstream.session import cut_lineage

WINDOW_WORDS = 35
PHRASE_WORDS = 12
#: Words whose passages share one automaton; bounds its memory.
SHARD_WORDS = 500_000


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    least = values
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[:len(values) - width + 1], least[width - size:])


def picked_phrases(docs: DataFrame, window: int) -> DataFrame:
    """One row per phrase picked: text key, phrase, its first window, and the hashes of its windows."""
    def run(batches):
        for batch in batches:
            keys, phrases, first, hashes, sizes = [], [], [], [], []
            for key, text in enumerate(texts(batch.column("text"))):
                words = text.split()
                if len(words) < window:
                    continue
                by_phrase, by_window = run_hashes(words, PHRASE_WORDS, window)
                least = sliding_min(by_phrase, window - PHRASE_WORDS + 1)
                # A long run of one phrase is cut, so that its windows fit the 64 bits of a mask.
                at = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
                at = np.concatenate([np.arange(a, b, 64) for a, b in zip(at, np.append(at[1:], len(least)))])
                keys.append(np.full(len(at), key))
                phrases.append(least[at])
                first.append(at)
                hashes.append(by_window)
                sizes.append(np.diff(np.append(at, len(least))))
            if keys:
                rows = pa.array(np.concatenate(keys))
                offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(rows), batch.column("check").take(rows),
                     pa.array(np.concatenate(phrases).view(np.int64)), pa.array(np.concatenate(first).astype(np.int32)),
                     pa.ListArray.from_arrays(offsets, np.concatenate(hashes).view(np.int64))],
                    ["key", "check", "phrase", "first", "windows"])

    return docs.mapInArrow(run, "key long, check int, phrase long, first int, windows array<long>")


def recurring_windows(docs: DataFrame, window: int) -> DataFrame:
    """``(key, check, marks)``: where recurring windows start, 64 starts to a mask.

    All steps group by the phrase, or by the phrase and more, so the rows are
    dealt out once.
    """
    again = F.count("*").over(Window.partitionBy("phrase"))
    # A slogan that repeats within one stretch of text may pick its phrase in a single row.
    within = F.size(F.array_distinct("windows")) < F.size("windows")
    same = F.count("*").over(Window.partitionBy("phrase", "hash"))
    return (picked_phrases(docs, window).withColumn("times", again).where((F.col("times") > 1) | within)
            .select("key", "check", "phrase", "first", F.posexplode("windows").alias("at", "hash"))
            .withColumn("times", same).where("times > 1")
            .groupBy("phrase", "key", "check", "first").agg(F.expr("bit_or(shiftleft(1L, at))").alias("mask"))
            .groupBy("key", "check").agg(F.collect_list(F.struct("first", "mask")).alias("marks")))


def passages(marks: list[dict], window: int) -> list[tuple[int, int]]:
    """Word ranges covered by windows that start where ``marks`` says, overlapping ones joined."""
    first = np.array([m["first"] for m in marks], np.int64)
    masks = np.array([m["mask"] for m in marks], np.int64).astype("<i8").view(np.uint8).reshape(-1, 8)
    row, bit = np.nonzero(np.unpackbits(masks, axis=1, bitorder="little"))
    starts = np.unique(first[row] + bit)
    cuts = np.flatnonzero(np.diff(starts) > window) + 1
    return [(int(part[0]), int(part[-1]) + window) for part in np.split(starts, cuts)]


def without_passages(shard: list[tuple[list[bytes], list[dict] | None]], window: int) -> list[np.ndarray]:
    """For each document of a shard, which of its words stay."""
    numbers: dict[bytes, int] = {}
    coded = [tuple([numbers.setdefault(w, len(numbers)) for w in words]) for words, _ in shard]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for codes, (_, marks) in zip(coded, shard):
        for start, end in passages(marks, window) if marks else ():
            automaton.add_word(codes[start:end], end - start)
    stays = [np.ones(len(codes), bool) for codes in coded]
    if len(automaton):
        automaton.make_automaton()
        for codes, stay in zip(coded, stays):
            for last, length in automaton.iter(codes) if codes else ():
                stay[last + 1 - length:last + 1] = False
    return stays


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every document.

    ``kept_text`` holds the remaining words joined by single spaces.  A null
    text counts as empty; texts shorter than a window stay whole; repeated
    rows are repeats like any other.
    """
    if not PHRASE_WORDS < window < PHRASE_WORDS + 64:
        raise ValueError(f"window must be {PHRASE_WORDS + 1} to {PHRASE_WORDS + 63} words")
    # What recurs in a text follows from the text alone, so copies share a key.
    keyed = (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
             .withColumn("key", F.xxhash64("text")).withColumn("check", F.hash("text")))

    def run(batches):
        for batch in batches:
            marks, start, size, shard = batch.column("marks"), 0, 0, []
            for row, text in enumerate(texts(batch.column("text"))):
                shard.append((text.split(), marks[row].as_py()))
                size += len(shard[-1][0])
                if size < SHARD_WORDS and row + 1 < batch.num_rows:
                    continue
                stays = without_passages(shard, window)
                kept = [b" ".join([w for w, s in zip(words, stay) if s] if not stay.all() else words)
                        for (words, _), stay in zip(shard, stays)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(shard)), pa.array([len(s) for s in stays], pa.int64()),
                     pa.array([len(s) - int(s.sum()) for s in stays], pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"])
                start, size, shard = row + 1, 0, []

    kind = keyed.schema["doc_id"].dataType.simpleString()
    # Stored first, so that Spark can split the copies of one text, which share a key, in the join.
    recurring = cut_lineage(recurring_windows(keyed.select("key", "check", "text"), window))
    return (keyed.join(recurring, ["key", "check"], "left")
            .select("doc_id", "text", "marks")
            .mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept_text string"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages that recur, as counts and a digest."""
    kept = remove_repeated_passages(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
