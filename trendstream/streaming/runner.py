"""Starting streaming queries and keeping small per-batch state.

Every query checkpoints offsets and state below its own folder, so a
restarted query resumes where it stopped.  Work that needs the previous
batch's result (the current top k, running counts) stores that result in
a folder keyed by batch id; a replayed batch writes a newer version there,
which replaces the earlier one for every reader, so replays are harmless.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendstream.sources import versioned

# Catch up on everything available, then stop (tests, replays, backfills).
AVAILABLE_NOW = {"availableNow": True}


def every(seconds: int) -> dict:
    """A processing-time trigger."""
    return {"processingTime": f"{seconds} seconds"}


@dataclass
class StreamSettings:
    """Checkpoint folder and trigger of one streaming job."""

    checkpoint: str
    trigger: dict = field(default_factory=lambda: dict(AVAILABLE_NOW))

    def path(self, name: str) -> str:
        return f"{self.checkpoint.rstrip('/')}/{name}"


def persisted(handler):
    """Run a batch handler on a persisted micro-batch.

    A handler makes several passes over its micro-batch (checks, state,
    publishing); persisting it for the handler's duration keeps the
    micro-batch from being computed again for each pass.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def start_foreach_batch(stream: DataFrame, settings: StreamSettings, name: str,
                        output_mode: str, handler, keep: bool = True) -> StreamingQuery:
    """Start ``handler`` on every micro-batch; without ``keep`` it reads its batch only once."""
    return (stream.writeStream.queryName(name)
            .outputMode(output_mode)
            .option("checkpointLocation", settings.path(f"{name}-offsets"))
            .foreachBatch(persisted(handler) if keep else handler).trigger(**settings.trigger).start())


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait until a query has processed everything available, then stop it.

    An available-now query stops by itself; a query on a processing-time
    trigger is stopped once all data present when this is called has been
    processed.  A failure of the query is raised.
    """
    try:
        if query.isActive:
            query.processAllAvailable()
    finally:
        if query.isActive:
            query.stop()
        else:
            query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


class BatchState:
    """Small results stored per batch id below a folder.

    Each write is a new version (see ``sources.versioned``); reading a batch
    takes its newest complete version, so a replayed batch replaces its
    earlier result without any file being removed.
    """

    BATCH_PREFIX = "batch_id="

    def __init__(self, path: str, bounded: bool = False, partition_by: list[str] | None = None):
        """``bounded`` marks results whose size does not grow with the data
        (a top k per group, a count per topic); they are written as one file
        per batch instead of one per partition.  ``partition_by`` names columns
        that become folders within a batch."""
        self.path = path.rstrip("/")
        self.bounded = bounded
        self.partition_by = partition_by

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{self.BATCH_PREFIX}{batch_id}"

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if batch_id < 0:
            return None
        return versioned.read_latest(spark, self.batch_path(batch_id))

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's result as a new version and read it back."""
        path = versioned.write_version(df.coalesce(1) if self.bounded else df, self.batch_path(batch_id),
                                       self.partition_by)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def batch_ids(self, spark: SparkSession) -> list[int]:
        names = versioned.list_dirs(spark, self.path, self.BATCH_PREFIX)
        return sorted(int(n[len(self.BATCH_PREFIX):]) for n in names)

    def latest(self, spark: SparkSession) -> DataFrame | None:
        """The result of the newest stored batch."""
        for batch_id in reversed(self.batch_ids(spark)):
            df = self.read(spark, batch_id)
            if df is not None:
                return df
        return None

    def read_all(self, spark: SparkSession, before: int | None = None, schema: str | None = None) -> DataFrame | None:
        """Every batch's newest result, with its ``batch_id``, as one scan.

        ``before`` leaves out that batch and later ones.  With ``schema``
        (needed where a batch may hold no row in any file) nothing is inferred.
        """
        paths = [versioned.latest_version(spark, self.batch_path(b)) for b in self.batch_ids(spark)
                 if before is None or b < before]
        paths = [p for p in paths if p is not None]
        if not paths:
            return None
        return versioned.read_paths(spark, self.path, paths, schema and f"{schema}, batch_id BIGINT")
