"""Published messages decode back to exactly the text they carry."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendstream.functions.text import clean_to_ascii_line
from trendstream.plans import ingest
from trendstream.sources.tables import read_table


def test_relay_objects_round_trip(spark, sf001):
    routed = ingest.routed_statuses(read_table(spark, sf001, "status_wire"))
    value = ingest.text_object_message(F.col("text"))
    back = routed.select("text", F.try_variant_get(F.try_parse_json(value), "$.text", "string").alias("back"))
    assert back.count() > 0
    assert back.where(~F.col("text").eqNullSafe(F.col("back"))).count() == 0


def test_fulltext_strings_round_trip(spark, sf001):
    cleaned = ingest.ingest_clean_statuses(spark, sf001)
    value = ingest.json_string_message(F.col("text"))
    back = cleaned.select("text", F.try_variant_get(F.try_parse_json(value), "$", "string").alias("back"))
    assert back.count() > 0
    assert back.where(~F.col("text").eqNullSafe(F.col("back"))).count() == 0


def test_cleaned_text_is_ascii_on_one_line_and_stable(spark, sf001):
    cleaned = ingest.ingest_clean_statuses(spark, sf001)
    assert cleaned.where(F.col("text").rlike("[^\\x00-\\x7F]") | F.col("text").contains("\n")).count() == 0
    assert cleaned.where(clean_to_ascii_line(F.col("text")) != F.col("text")).count() == 0
