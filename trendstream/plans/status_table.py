"""The table of statuses that may still be shown.

The table has one row per status id: the ``first`` record delivered for it,
and whether a deletion notice has ``withdrawn`` it.  A notice leaves a row
even for an id that has not been seen, so a status that arrives (again) after
its notice stays out.  Tables of different parts of the log merge into the
table of the whole, in any order.

``StoredStatuses`` keeps the table in a folder.  Each part of the log adds its
own rows, which replace or mark what is stored, and ``current_statuses`` can be
continued from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions import json as J
from trendstream.plans.sql_common import OWN_ID, STATUSES
from trendstream.session import fresh_checkpoint_path
from trendstream.sources import intake
from trendstream.sources.tables import STATUS_WIRE, read_table
from trendstream.sources.layers import LayeredState

TABLE_SCHEMA = ("status_id BIGINT, first STRUCT<wire_offset: BIGINT, arrived_at: TIMESTAMP, author: STRING, text: STRING, "
                "repost_of: BIGINT>, withdrawn BOOLEAN")


def merged(tables: DataFrame) -> DataFrame:
    """One row per status id from the rows of one or more status tables."""
    return tables.groupBy("status_id").agg(F.min_by("first", "first.wire_offset").alias("first"),
                                           F.bool_or("withdrawn").alias("withdrawn"))


def statuses_and_notices(raw: DataFrame) -> DataFrame:
    """Records that are a status or a deletion notice, with the ``status_id`` that either is about.

    A notice has no ``text``.  Records without an id are left out.
    """
    doc = F.col(intake.DOC)
    rows = (intake.decode_records(raw, ["wire_offset", "arrived_at"]).where("is_object")
            .select("wire_offset", "arrived_at", J.json_string(doc, "$.user.screen_name").alias("author"),
                    J.json_string(doc, "$.text").alias("text"),
                    J.json_integer(doc, "$.retweeted_status.id").alias("repost_of"),
                    intake.FIELD_EXPRS["own_id"](doc).alias("own_id"),
                    J.json_integer(doc, "$.delete.status.id").alias("deleted_id")))
    status_id = F.when(F.col("text").isNotNull(), F.col("own_id")).otherwise(F.col("deleted_id"))
    return rows.withColumn("status_id", status_id).drop("own_id", "deleted_id").where("status_id is not null")


def status_table(raw: DataFrame) -> DataFrame:
    """The status table of intake records."""
    is_status = F.col("text").isNotNull()
    return merged(statuses_and_notices(raw).select(
        "status_id", F.when(is_status, F.struct("wire_offset", "arrived_at", "author", "text", "repost_of")).alias("first"),
        (~is_status).alias("withdrawn")))


def shown(table: DataFrame) -> DataFrame:
    """The statuses of a status table that neither are withdrawn nor repost a withdrawn one."""
    gone = table.where("withdrawn").select(F.col("status_id").alias("gone_id"))
    rows = table.where("first is not null and not withdrawn").select("status_id", "first.*")
    # A status that is no repost looks up itself, which spreads the rows and finds nothing.
    return (rows.join(gone, F.coalesce("repost_of", "status_id") == F.col("gone_id"), "left_anti")
            .select("status_id", "wire_offset", "arrived_at", "author", "text"))


class StoredStatuses:
    """The status table below ``path``."""

    def __init__(self, path: str):
        self.layers = LayeredState(path, TABLE_SCHEMA, merged)

    def add(self, raw: DataFrame, batch_id: int | None = None) -> None:
        """Add a part of the log.

        A stream passes the number of its micro-batch, so that a repeated one
        replaces what it stored.  Records added twice change nothing.
        """
        self.layers.write(status_table(raw), self.layers.batches(raw.sparkSession) if batch_id is None else batch_id)

    def shown(self, spark: SparkSession) -> DataFrame:
        """The statuses that may be shown now."""
        return shown(self.layers.latest(spark))


def current_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status once, without those that deletion notices withdraw, or reposts of them."""
    table = StoredStatuses(fresh_checkpoint_path(spark, "current-statuses"))
    table.add(read_table(spark, tables_dir, STATUS_WIRE))
    return table.shown(spark)


# Cross-check SQL (DuckDB).
CURRENT_STATUSES_SQL = "WITH " + STATUSES + f""",
ids AS (SELECT *, {OWN_ID} AS status_id FROM statuses),
firsts AS (SELECT * FROM ids WHERE status_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY wire_offset) = 1),
gone AS (SELECT CAST(json_extract(s, '$.delete.status.id') AS BIGINT) AS id FROM objects
         WHERE coalesce(json_type(s, '$.text'), '') <> 'VARCHAR' AND json_type(s, '$.delete.status.id') IN ('BIGINT', 'UBIGINT'))
SELECT status_id, wire_offset, arrived_at,
  CASE WHEN json_type(s, '$.user.screen_name') = 'VARCHAR' THEN json_extract_string(s, '$.user.screen_name') END AS author, text
FROM firsts WHERE NOT EXISTS (SELECT 1 FROM gone WHERE id = status_id)
  AND NOT EXISTS (SELECT 1 FROM gone WHERE json_type(s, '$.retweeted_status.id') IN ('BIGINT', 'UBIGINT')
                  AND id = TRY_CAST(json_extract(s, '$.retweeted_status.id') AS BIGINT))"""
