"""Results that add up over micro-batches, kept so that old ones cost little.

A micro-batch stores only what it adds.  Every ``FANOUT`` batches are merged
into one block, every ``FANOUT`` of these blocks into a larger one, and so on.
What was stored before a batch is thus read from a few blocks per level, and
their places follow from the batch's number: no folder that grows with the age
of the job is ever listed.  A block is a new folder (see ``sources.versioned``);
the smaller blocks in it are not read again and may be pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from trendstream.sources import versioned

FANOUT = 8


class LayeredState:
    """Rows stored per micro-batch, merged by ``merge`` as they age.

    ``merge`` turns the rows of several batches into fewer rows with the same
    columns that say the same; merging merged rows must give the same as
    merging all at once.  Columns in ``partition_by`` become folders, so that
    readers who filter on them pass over the rest.
    """

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame],
                 partition_by: list[str] | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.partition_by = partition_by

    def _folder(self, level: int, index: int) -> str:
        return f"{self.path}/level={level}/block={index}"

    def _blocks_before(self, batch_id: int) -> Iterator[tuple[int, int]]:
        """``(level, index)`` of the largest blocks that hold all batches before ``batch_id``."""
        level = 0
        while batch_id:
            batch_id, rest = divmod(batch_id, FANOUT)
            yield from ((level, batch_id * FANOUT + i) for i in range(rest))
            level += 1

    def _read(self, spark: SparkSession, blocks: list[tuple[int, int]]) -> DataFrame:
        paths = []
        for level, index in blocks:
            path = versioned.latest_version(spark, self._folder(level, index))
            if path is None:
                raise RuntimeError(f"stored results are missing: {self._folder(level, index)}")
            paths.append(path)
        if not paths:
            return spark.createDataFrame([], self.schema)
        return versioned.read_paths(spark, self.path, paths, self.schema).drop("level", "block")

    def write(self, added: DataFrame, batch_id: int) -> DataFrame:
        """Store what a micro-batch adds, merge the blocks that it completes, and read its own rows back.

        A repeated batch writes newer versions of the same blocks.
        """
        spark = added.sparkSession
        versioned.write_version(added, self._folder(0, batch_id), self.partition_by)
        level, index = 0, batch_id
        while (index + 1) % FANOUT == 0:
            parts = [(level, i) for i in range(index + 1 - FANOUT, index + 1)]
            level, index = level + 1, index // FANOUT
            versioned.write_version(self.merge(self._read(spark, parts)), self._folder(level, index), self.partition_by)
        return self._read(spark, [(0, batch_id)])

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Everything stored before a batch: rows of several blocks, not merged with each other."""
        return self._read(spark, list(self._blocks_before(batch_id)))

    def batches(self, spark: SparkSession) -> int:
        """How many batches are stored, found from the largest blocks down."""
        stored = lambda level, index: versioned.latest_version(spark, self._folder(level, index)) is not None
        level = 0
        while stored(level + 1, 0):
            level += 1
        index = 0
        while True:
            while stored(level, index):
                index += 1
            if not level:
                return index
            level, index = level - 1, index * FANOUT

    def latest(self, spark: SparkSession) -> DataFrame:
        """The merged rows of all batches."""
        return self.merge(self.before(spark, self.batches(spark)))
