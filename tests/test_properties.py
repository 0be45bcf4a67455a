"""Property tests: the Spark expressions agree with the plain-Python rules on random texts."""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce as B
from trendstream.functions.text import clean_to_ascii_line, json_escape_ascii
from trendstream.operators.tokens import token_array

# Random texts built from the characters the token rules care about.
ALPHABET = st.sampled_from(list("ab#@ \t\n\r\"\\é😀日,.") + ["\x01", "\x7f", "#a", "@b"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=30)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(texts=TEXTS)
def test_top_level_tokens_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.t for r in df.select("i", token_array(F.col("text"), ("#", "@"), 3).alias("t")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == [t for t in text.split(" ") if t[:1] in "#@" and len(t) >= 3]


@SETTINGS
@given(texts=TEXTS)
def test_cleaning_and_wire_form_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    cleaned = df.select("i", clean_to_ascii_line(F.col("text")).alias("c"))
    rows = cleaned.select("i", "c", json_escape_ascii(F.col("c")).alias("w")).collect()
    for r in rows:
        assert r.c == B.clean(texts[r.i])
        assert '"' + r.w + '"' == json.dumps(B.clean(texts[r.i]))


@SETTINGS
@given(texts=TEXTS, seed=st.integers(0, 1000))
def test_totals_ignore_row_order_and_split(spark, texts, seed):
    import random
    from trendstream.operators.tokens import explode_tokens, token_totals
    shuffled = texts[:]
    random.Random(seed).shuffle(shuffled)
    expected = Counter(t for text in texts for t in B.tokens(text, "#", 3))
    df = spark.createDataFrame([(t,) for t in shuffled], "text string").repartition(3)
    got = {r.token: r.frequency for r in token_totals(explode_tokens(df, "text", ("#",), 3)).collect()}
    assert got == dict(expected)
