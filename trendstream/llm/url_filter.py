"""Decides which URLs to crawl, by rules and by a classifier for the rest.

A rule names a host and a path prefix.  It fits the host with all its
subdomains, and the longest rule that fits decides.  URLs without a rule are
judged by gradient-boosted trees on lexical features, trained from labelled
URLs: those that the rules decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.boosting import BoostedTrees
from trendstream.llm.words import bounded_sample, read

#: (verdict, host, path prefix)
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
#: Labelled URLs to learn from at most; they are picked by a hash of the URL.
TRAINING_URLS = 20_000

FEATURES = ["length", "host_length", "host_labels", "path_depth", "digit_ratio", "parameters", "entropy", "suffix_share",
            "suffix_hosts"]


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``(verdict, rule)`` of the longest rule that fits, or null."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule"))) for v, h, p in longest_first]
    return F.coalesce(*fits)


def lexical(url: pd.Series, host: pd.Series, path: pd.Series) -> np.ndarray:
    """The features that a URL alone gives, in the order of ``FEATURES``."""
    def entropy(text: str) -> float:
        counts = np.unique(list(text), return_counts=True)[1] if text else np.ones(1)
        return float(-(counts / counts.sum() * np.log2(counts / counts.sum())).sum())

    url = url.fillna("")
    size = url.str.len()
    return np.column_stack([size, host.str.len(), host.str.count(r"\.") + 1, path.str.count("/"),
                            url.str.count("[0-9]") / size.clip(lower=1), url.str.count(r"[?&][^=&#]*="), url.map(entropy)]).astype(float)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, block_probability`` for every row of ``pages``.

    ``rule`` is null where no rule fits and the classifier decides
    (``block_probability``, null otherwise).  A null URL or one without
    ``://`` has an empty host and path.  Without labelled URLs the classifier
    has no ground to block and allows.
    """
    url = F.col("url")
    rows = (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
            .select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
            .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("suffix", F.substring_index("host", ".", -2)))
    # Suffix statistics over all pages: how common a suffix is and how many hosts share it.
    total = max(1, pages.count())
    suffixes = (rows.groupBy("suffix").agg(F.count("*").alias("urls"), F.approx_count_distinct("host").alias("hosts"))
                .select("suffix", F.log(F.col("urls") / total).alias("suffix_share"), F.log1p("hosts").alias("suffix_hosts")))
    rows = rows.join(suffixes, "suffix")

    labelled = rows.where("fit is not null")
    sample = bounded_sample(labelled, "page_id", TRAINING_URLS).toPandas()
    x = np.column_stack([lexical(sample.url, sample.host, sample.path), sample.suffix_share, sample.suffix_hosts]).astype(float)
    model = BoostedTrees().fit(x, np.array([f["verdict"] == "block" for f in sample.fit], float))

    @F.pandas_udf("double")
    def block_probability(url: pd.Series, host: pd.Series, path: pd.Series, share: pd.Series, hosts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.column_stack([lexical(url, host, path), share, hosts]).astype(float)))

    judged = rows.withColumn("p", block_probability("url", "host", "path", "suffix_share", "suffix_hosts"))
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", F.when(F.col("p") > 0.5, "block").otherwise("allow")).alias("verdict"),
                         F.when(F.col("fit").isNull(), F.col("p")).alias("block_probability"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(read(spark, tables_dir, "pages"))
