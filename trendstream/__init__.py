"""trendstream: trend detection over a social-post feed, built on Spark.

The library reads raw intake records (JSON status documents carried as bytes
on a message log), keeps the statuses that are usable, extracts hashtags and
mentions with exact token rules, keeps running totals, and publishes top-k
rankings.  Every job is a DataFrame or Structured Streaming plan; the same
row-level operators accept batch and streaming input.

Packages:

- ``functions``: column expressions (JSON decoding, text cleaning, tokens).
- ``sources``: reading the log tables, decoding records, publishing to topics.
- ``operators``: reusable DataFrame -> DataFrame steps (counts, top-k,
  subscriptions, snapshots, replay, sketches, deduplication).
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: the continuously running forms of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
