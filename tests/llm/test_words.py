"""Samples that teach the classifiers, at sizes from a few rows to far more than a test can hold."""

from pyspark.sql import functions as F

from trendstream.llm.words import bounded_sample


def test_sample_is_bounded_and_never_empty(spark):
    rows = spark.range(20_000)
    assert bounded_sample(rows, "id", 20_000).count() == 20_000
    assert 800 < bounded_sample(rows, "id", 1_000).count() <= 1_000
    # As if these were some of 100 billion rows, of which 50 million are wanted.
    assert 2 <= bounded_sample(rows, "id", 50_000_000, count=100_000_000_000).count() <= 25


def test_a_key_in_a_third_of_all_rows_keeps_the_bound(spark):
    rows = spark.range(9_000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("id"))
    for key in range(5):
        assert 300 < bounded_sample(rows.withColumn("id", F.col("id") + key * 100_000), "id", 500).count() <= 500
