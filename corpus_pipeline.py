"""Turns raw documents into packed training batches.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage
before it kept.  Its result is stored in the shared checkpoint folder, so a
lost executor never sends the work back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstream.llm.boilerplate import without_boilerplate
from trendstream.llm.decontamination import without_leaks
from trendstream.llm.near_duplicates import first_of_each_group
from trendstream.llm.packing import pack
from trendstream.llm.toxicity import without_toxic
from trendstream.llm.words import read
from trendstream.session import fresh_checkpoint_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects toxic documents."""
    return without_toxic(docs, read(spark, tables_dir, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes lines that many sites share out of the texts."""
    return without_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects documents that hold a benchmark item."""
    return without_leaks(docs, read(spark, tables_dir, "benchmark").select("item_id", "text"))


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs what is left into batches of similar length."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_checkpoint_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
