"""Rules against a plain reading of them, and the classifier on held-out URLs."""

import re

import numpy as np

from trendstream.llm.boosting import BoostedTrees
from trendstream.llm.url_filter import RULES, judge_urls


def plain(url):
    if not url or "://" not in url:
        return "", "", None
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, default=None)


def test_rules_decide(spark):
    urls = ["http://a.example.net/en/1", "https://EXAMPLE.net/EN/", "http://example.net", "http://notexample.com/de/", "x://example.com/de/?a=/b",
            "http://www.example.com/de/#t", "ftp://q.org/fr/x://y", "org/fr/", None, "", "http://é.org/en/1\n2", "://net/", "http://net?x=1"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    rows = judge_urls(pages).collect()
    assert len(rows) == len(urls) * 2
    for row in rows:
        host, path, fit = plain(urls[row.page_id % len(urls)])
        assert (row.host, row.path, row.rule) == (host, path, fit and fit[1])
        assert row.verdict == fit[2] if fit else row.verdict in ("allow", "block")


def test_no_rules_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    assert judge_urls(pages, rules=[("block", "org", "/")]).first().verdict == "allow"
    assert judge_urls(pages.limit(0)).collect() == []


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = BoostedTrees().fit(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
