"""The forecast of a withheld day against simple ones."""

from conftest import data_dir
from pyspark.sql import functions as F

from trendstream.plans.forecast import expectations, forecast, forecast_hashtags, hourly_counts
from trendstream.sources.tables import read_table


def test_a_withheld_day_is_forecast_better_than_by_simple_means(spark):
    counts, day = hourly_counts(read_table(spark, data_dir("sf0.1"), "status_wire"))
    expected = forecast(counts.where(F.col("day") < day), day)
    rows = expectations(counts, day).withColumn("hour", F.timestamp_seconds((F.lit(day * 24) + F.col("hour")) * 3600))
    both = rows.join(expected, ["token", "hour"])
    assert both.count() == rows.count() == expected.count()
    error = lambda name: F.sum((F.col(name) - F.col("actual")) ** 2).alias(name)
    errors = both.agg(*map(error, ["expected", "same_hour", "hour_average", "average"])).first()
    assert errors.expected < min(errors.same_hour, errors.hour_average, errors.average), errors
    assert both.where("expected is null or expected < 0").count() == 0


def test_every_token_has_the_24_hours_of_the_next_day(spark, sf0001, tmp_path):
    rows = forecast_hashtags(spark, sf0001)
    per_token = rows.groupBy("token").agg(F.count_distinct("hour").alias("n"), F.min("hour").alias("first"), F.max("hour").alias("last"))
    assert {(r.n, r.first.hour, r.last.hour) for r in per_token.collect()} == {(24, 0, 23)}
    spark.read.parquet(f"{sf0001}/status_wire.parquet").limit(0).write.parquet(str(tmp_path / "status_wire.parquet"))
    assert forecast_hashtags(spark, str(tmp_path)).collect() == []
