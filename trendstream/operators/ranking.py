"""Top-k rankings with a full tie-break.

Rows are ordered by a count descending, then by the key descending in
code-point order (Spark compares strings by their UTF-8 bytes, which is
code-point order).  A global top-k plans as ``TakeOrderedAndProject``
(each partition keeps its own k rows, so there is no full sort), and a
per-group top-k as a window with ``WindowGroupLimit``, which keeps k rows
per group on the map side before the shuffle, so a hot group never gathers
more than k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 10


def top_k(df: DataFrame, k: int = TOP_K, count_col: str = "frequency", key_col: str = "token",
          group: list[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """The k best rows (per group), with a BIGINT ``rank`` from 1."""
    order = [F.col(count_col).desc(), F.col(key_col).desc()]
    if group:
        w = Window.partitionBy(*group).orderBy(*order)
        return (df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
                .where(F.col(rank_col) <= k))
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
