"""Removes boilerplate: lines that many sites carry on different pages.

A line is boilerplate if it appears on at least ``min_sites`` different sites
and in at least as many different texts.  Menus, licence notes and share
buttons do, as single lines and as blocks; the lines of one copied document
don't, however many sites carry it.

Every line hash gets HyperLogLog sketches of its sites and of its texts;
partial sketches merge in the aggregation, so a line that is everywhere
costs no more than others.  Where an estimate is near the threshold, the
line's values are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.words import read
from trendstream.session import cut_lineage

MIN_SITES = 10
#: Standard error of the sketches; values within five of them count as near.
ERROR = 0.1


def line_hash(line: str) -> str:
    """SQL for the hash of a line without outer blanks."""
    return f"xxhash64(trim(BOTH ' \\t\\r' FROM {line}))"


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``(line)``: the boilerplate among ``lines(key, site, line)``, where ``key`` stands for the text."""
    sketched = lines.groupBy("line").agg(
        F.count("*").alias("times"), F.approx_count_distinct("site", ERROR).alias("sites"),
        F.approx_count_distinct("key", ERROR).alias("texts"))
    fewer = F.least("sites", "texts")
    likely = sketched.where((F.col("times") >= min_sites) & (fewer >= (1 - 5 * ERROR) * min_sites))
    likely = cut_lineage(likely.select("line", (fewer >= (1 + 5 * ERROR) * min_sites).alias("clear")))
    near = likely.where("not clear").select("line")
    counted = (lines.join(near, "line").groupBy("line")
               .agg(F.countDistinct("site").alias("sites"), F.countDistinct("key").alias("texts"))
               .where(fewer >= min_sites))
    return likely.where("clear").select("line").union(counted.select("line"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``row`` (the whole input row), ``clean_text`` and ``lines_removed`` for every document.

    Lines are compared without outer blanks, and blank lines stay.  A null
    text stays null; a null site is no site.
    """
    # Which lines go from a text follows from the text alone, so copies share a key.
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"), F.col(site_col).cast("string").alias("site"))
    keyed = rows.withColumn("key", F.xxhash64("text"))
    hashes = F.expr(f"transform(split(text, '\\n'), l -> {line_hash('l')})")
    lines = cut_lineage(keyed.select("key", "site", F.explode(hashes).alias("line")).where(f"line != {line_hash(repr(''))}"))
    gone = (lines.select("key", "line").join(boilerplate_lines(lines, min_sites), "line")
            .groupBy("key").agg(F.collect_set("line").alias("gone")))
    # Stored first, so that Spark can split the copies of one text, which share a key, in the join.
    gone = cut_lineage(gone)
    kept = F.expr(f"filter(split(text, '\\n'), l -> not array_contains(gone, {line_hash('l')}))")
    return (keyed.join(gone, "key", "left")
            .withColumn("kept", F.when(F.col("gone").isNotNull(), kept))
            .select("row", F.coalesce(F.array_join("kept", "\n"), "text").alias("clean_text"),
                    F.coalesce(F.size(F.split("text", "\n")) - F.when(F.col("kept").isNotNull(), F.size("kept")), F.lit(0)).alias("lines_removed")))


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``n_chars``, if there is one, set to match."""
    fields = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("clean_text")}
    if "n_chars" in fields:
        fields["n_chars"] = F.when(F.col("lines_removed") > 0, F.length("clean_text")).otherwise(fields["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return remove_boilerplate(docs).select(*[value.alias(c) for c, value in fields.items()])


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their remaining text and the number of lines removed."""
    return remove_boilerplate(read(spark, tables_dir, "documents")).select("row.doc_id", F.col("clean_text").alias("text"), "lines_removed")
