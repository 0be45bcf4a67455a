"""Continuously maintained top-k rankings.

Token counts are a streaming aggregation.  In the default ``update`` mode
each trigger emits only the totals that changed; they are merged with the
previous trigger's top k, stored per batch id, which is exact because
totals only rise: a token outside the old top k whose total did not change
cannot enter the new one.  The work per trigger is proportional to the
changed tokens, not to the vocabulary.  ``complete`` mode (every total on
every trigger, then a top k) is kept for small vocabularies.

Where there are many rankings, as one for every hour, a trigger reads, writes
and publishes only those that it changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.operators.ranking import TOP_K, top_k
from trendstream.sources.layers import LayeredState
from trendstream.streaming.runner import BatchState, StreamSettings, start_foreach_batch

Publisher = Callable[[DataFrame, int], None]


class RunningTopK:
    """``foreachBatch`` handler: merge changed totals into the stored top k."""

    def __init__(self, state: BatchState, group: list[str], k: int = TOP_K,
                 publishers: list[Publisher] | None = None, mode: str = "update"):
        self.state = state
        self.group = group
        self.k = k
        self.publishers = publishers or []
        self.mode = mode

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        idle = changed.isEmpty()
        cand = changed.select(*self.group, "token", F.col("count").cast("bigint").alias("frequency"))
        if self.mode == "update":
            prev = self.state.read(spark, batch_id - 1)
            if prev is None and batch_id > 0:
                raise RuntimeError(f"stored top-k of batch {batch_id - 1} is missing")
            if prev is not None:
                cand = cand.unionByName(prev.select(*self.group, "token", "frequency"))
            cand = best_totals(cand, self.group)
        ranked = top_k(cand, k=self.k, group=self.group or None).select(
            *self.group, "rank", "token", "frequency")
        current = self.state.write(ranked, batch_id)
        if idle:
            return
        for publish in self.publishers:
            publish(current, batch_id)


def best_totals(rows: DataFrame, group: list[str]) -> DataFrame:
    """Each token's newest total, which is the highest."""
    return rows.groupBy(*group, "token").agg(F.max("frequency").alias("frequency"))


class ManyTopK:
    """``foreachBatch`` handler for many rankings: only those with changed totals are read and written.

    With ``section`` (a column derived from the group's columns, with few
    values per trigger) the rankings are stored by its values, and the others
    are passed over when they are read.
    """

    def __init__(self, path: str, group_schema: str, k: int = TOP_K, publishers: list[Publisher] | None = None,
                 section: F.Column | None = None):
        self.group = [c.split()[0] for c in group_schema.split(", ")]
        self.k = k
        self.publishers = publishers or []
        self.section = F.lit("all") if section is None else section.cast("string")
        self.state = LayeredState(path, f"section STRING, {group_schema}, rank BIGINT, token STRING, frequency BIGINT",
                                  self.ranked, partition_by=["section"])

    def ranked(self, totals: DataFrame) -> DataFrame:
        group = ["section", *self.group]
        return top_k(best_totals(totals, group), k=self.k, group=group).select(*group, "rank", "token", "frequency")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        totals = changed.select(self.section.alias("section"), *self.group, "token",
                                F.col("count").cast("bigint").alias("frequency"))
        groups = totals.select("section", *self.group).distinct()
        sections = [row.section for row in groups.select("section").distinct().collect()]
        stored = self.state.before(changed.sparkSession, batch_id).where(F.col("section").isin(sections)).drop("rank")
        current = self.state.write(self.ranked(totals.unionByName(stored.join(groups, ["section", *self.group], "left_semi"))), batch_id)
        if sections:
            for publish in self.publishers:
                publish(current.drop("section"), batch_id)


def start_many_top_k(tokens: DataFrame, group_schema: str, settings: StreamSettings, name: str,
                     publishers: list[Publisher] | None = None, k: int = TOP_K, section: F.Column | None = None):
    """Start the streaming count and a ranking per group; returns (query, state).

    ``publishers`` get the rankings that a trigger changed.
    """
    handler = ManyTopK(settings.path(f"{name}-top-k"), group_schema, k, publishers, section)
    counts = tokens.groupBy(*handler.group, "token").count()
    return start_foreach_batch(counts, settings, name, "update", handler), handler.state


def start_running_top_k(tokens: DataFrame, group: list[str], settings: StreamSettings, name: str,
                        publishers: list[Publisher] | None = None, k: int = TOP_K,
                        mode: str = "update"):
    """Start the streaming count and one or a few rankings; returns (query, state)."""
    counts = tokens.groupBy(*group, "token").count()
    state = BatchState(settings.path(f"{name}-top-k"), bounded=True)
    handler = RunningTopK(state, group, k, publishers, mode)
    return start_foreach_batch(counts, settings, name, mode, handler), state
