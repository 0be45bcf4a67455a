"""Literal records exercising the token and text rules.

The records below are made up for the tests.  Each is a status document
as delivered on the intake log; the expectations follow the two text rules:
top-level text with ``#`` and ``@`` tokens of at least three code points,
and resolved full text, cleaned to ASCII on one line, with ``#`` tokens of
any length (also in its JSON-encoded wire form).
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendstream.plans.trends import cleaned_full_text, top_level_tokens, wire_quoted_totals
from trendstream.operators.tokens import explode_tokens

U = {"screen_name": "u"}

CASES = {
    "C1": ({"text": "go #aa #aa #Aa", "user": U}, ["#aa", "#aa", "#Aa"], ["#aa", "#aa", "#Aa"], ["#aa", "#aa", '#Aa"']),
    "C2": ({"text": "# #a #ab @ @b @bc", "user": U}, ["#ab", "@bc"], ["#", "#a", "#ab"], ["#a", "#ab"]),
    "C3": ({"text": "#aa, (#bb) #cc#dd x@yz.example", "user": U}, ["#aa,", "#cc#dd"], ["#aa,", "#cc#dd"], ["#cc#dd"]),
    "C4": ({"text": "one\n#aa #bb\n#cc", "user": U}, ["#bb\n#cc"], ["#aa", "#bb", "#cc"], ["#aa", "#bb", '#cc"']),
    "C5": ({"text": "#café #😀 #日本語", "user": U}, ["#café", "#日本語"], ["#caf", "#", "#"], ["#", '#"']),
    "C6": ({"text": "#aa  #bb\t#cc", "user": U}, ["#aa", "#bb\t#cc"], ["#aa", "#bb\t#cc"], ['#bb\\t#cc"']),
    "C7": ({"text": "cut #sh…", "extended_tweet": {"full_text": "cut #short #tail"}, "user": U},
           ["#sh…"], ["#short", "#tail"], ["#short", '#tail"']),
    "C8": ({"text": "RT @orig: hi #aa", "retweeted_status": {"text": "hi #aa"}, "user": U},
           ["#aa", "@orig:"], ["#aa"], ['#aa"']),
    "C9": ({"text": "RT @orig: hi…", "retweeted_status": {"text": "hi…", "extended_tweet": {"full_text": "hi #deep"}},
            "user": U}, ["@orig:"], ["#deep"], ['#deep"']),
    "C10": ({"text": "#tt", "extended_tweet": {"full_text": "#own"}, "retweeted_status": {"text": "#theirs"}, "user": U},
            ["#tt"], ["#own"], []),
    "C11": ({"text": "😀#aa end", "user": U}, [], ["#aa"], []),
    "C12": ({"text": "#first mid #last", "user": U}, ["#first", "#last"], ["#first", "#last"], ['#last"']),
    "C13": ({"text": "#anon"}, ["#anon"], [], []),
}
# Raw values that are not statuses at all, made up for the test (some deliberately corrupted).
RAW = {"C14": b'{"limit":{"track":1}}', "C15": b'{"text": "#broken', "C16": b'{"text":null,"user":{"screen_name":"u"}}',
       "C17": b"\xff\xfe#bad", "C18": b"[1, 2]", "C19": b'"#just a string"', "C20": b'{"text": 42, "user": {"screen_name": "u"}}',
       "C22": b'{"text": "#tail"},"end"] trailing', "C23": b'["#x"] ]x', "C24": b'  {"text": "#ok"}\r\n'}


@pytest.fixture(scope="module")
def wire(spark):
    rows = []
    at = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
    for i, (name, case) in enumerate(sorted(CASES.items())):
        rows.append((i, 0, at, "statuses", None, json.dumps(case[0], ensure_ascii=False).encode("utf-8"), name))
    for j, (name, raw) in enumerate(sorted(RAW.items())):
        rows.append((100 + j, 0, at, "statuses", None, raw, name))
    rows.append((200, 0, at, "statuses", None, None, "C21"))
    schema = ("wire_offset bigint, partition_id int, arrived_at timestamp, topic string, msg_key binary, "
              "value binary, name string")
    return spark.createDataFrame(rows, schema)


def _by_case(df, names):
    got = {}
    for r in df.collect():
        got.setdefault(names[r.wire_offset], []).append(r.token)
    return got


def _names(wire):
    return {r.wire_offset: r.name for r in wire.collect()}


def test_top_level_rule(wire):
    got = _by_case(top_level_tokens(wire, keep=["wire_offset"]), _names(wire))
    expected = {k: v[1] for k, v in CASES.items() if v[1]}
    # A document surrounded by JSON whitespace is still a status.
    expected["C24"] = ["#ok"]
    assert {k: Counter(v) for k, v in got.items()} == {k: Counter(v) for k, v in expected.items()}


def test_full_text_rule(wire):
    cleaned = cleaned_full_text(wire, keep=["wire_offset"])
    got = _by_case(explode_tokens(cleaned, "text", ("#",), 1, keep=["wire_offset"]), _names(wire))
    expected = {k: v[2] for k, v in CASES.items() if v[2]}
    assert {k: Counter(v) for k, v in got.items()} == {k: Counter(v) for k, v in expected.items()}


def test_wire_quoted_rule(wire):
    cleaned = cleaned_full_text(wire, keep=["wire_offset"])
    totals = wire_quoted_totals("text", cleaned, keep=["wire_offset"])
    occurrences = totals.select("wire_offset", F.explode(F.expr("array_repeat(token, int(frequency))")).alias("token"))
    got = _by_case(occurrences, _names(wire))
    expected = {k: v[3] for k, v in CASES.items() if v[3]}
    assert {k: Counter(v) for k, v in got.items()} == {k: Counter(v) for k, v in expected.items()}


def test_json_escapes_in_wire_form(spark):
    from pyspark.sql import functions as F
    from trendstream.functions.text import json_escape_ascii
    text = 'a"b\\c\td\re\x01f\x7fg\x0bh'
    got = spark.range(1).select(json_escape_ascii(F.lit(text))).first()[0]
    assert '"' + got + '"' == json.dumps(text)


def test_reasons(spark, wire):
    from trendstream.plans.ingest import classified_records
    names = _names(wire)
    got = {names[r.wire_offset]: r.reason for r in classified_records(wire).collect()}
    assert got["C14"] == "notice"
    assert got["C15"] == "invalid_json"
    assert got["C16"] == "no_text"
    assert got["C17"] == "invalid_utf8"
    assert got["C18"] == "not_object"
    assert got["C19"] == "not_object"
    assert got["C20"] == "no_text"
    assert got["C21"] == "null_value"
    assert got["C22"] == "invalid_json"
    assert got["C23"] == "invalid_json"
    assert got["C24"] is None
    assert all(got[k] is None for k in CASES)


def test_typed_fields_keep_types_apart(spark):
    from trendstream.plans.ingest import typed_statuses
    at = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up documents with fields of unexpected JSON types.
    docs = [b'{"id": "12", "text": 5, "lang": "EN", "coordinates": {"coordinates": [1.5, 2]}}',
            b'{"id": 7, "text": "x", "coordinates": {"coordinates": [1.5]}, "user": {"screen_name": 3}}']
    wire = spark.createDataFrame([(i, 0, at, "statuses", None, d) for i, d in enumerate(docs)],
                                 "wire_offset bigint, partition_id int, arrived_at timestamp, topic string, "
                                 "msg_key binary, value binary")
    rows = {r.wire_offset: r for r in typed_statuses(wire).collect()}
    assert rows[0].status_id is None and rows[0].text is None and rows[0].lang == "EN"
    assert (rows[0].lon, rows[0].lat) == (1.5, 2.0)
    assert rows[1].status_id == 7 and rows[1].text == "x" and rows[1].lon is None and rows[1].screen_name is None


def test_ranking_ties_go_by_token_descending(spark):
    from trendstream.operators.ranking import top_k
    rng = random.Random(11)
    tokens = {"#" + "".join(rng.choices("aAzZ9é_", k=3)) for _ in range(200)}
    counts = [(token, rng.randrange(1, 4)) for token in tokens]
    got = [(r.token, r.frequency) for r in top_k(spark.createDataFrame(counts, "token string, frequency bigint")).orderBy("rank").collect()]
    assert got == sorted(counts, key=lambda c: (c[1], c[0]), reverse=True)[:10]


def test_a_value_is_exactly_one_document(spark):
    from trendstream.functions.json import parse_document
    values = {'{"text":"#aa"} {"text":"#bb"}': False, "5 x": False, "true false": False, '"a" "b"': False, "1,2": False, "[1],[2": False,
              "": False, ' {"a": [1, 2]}\n': True, "null": True, "[]": True, '"end"': True}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", parse_document(F.col("v")).isNotNull().alias("ok"))
    assert {r.v: r.ok for r in rows.collect()} == values
