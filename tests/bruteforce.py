"""Plain-Python statements of the feed's rules, for brute-force comparisons.

Records are decoded with the standard ``json`` module, one by one, over
tables read with pyarrow.  Slow but independent of Spark and DuckDB.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def decode(value):
    """(reason, document): reason is None for a usable JSON value."""
    if value is None:
        return "null_value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        return None, json.loads(text)
    except ValueError:
        return "invalid_json", None


def status_reason(value):
    reason, doc = decode(value)
    if reason:
        return reason
    if not isinstance(doc, dict):
        return "not_object"
    if isinstance(doc.get("text"), str):
        return None
    if "limit" in doc or "delete" in doc:
        return "notice"
    return "no_text"


def statuses(tables_dir: str):
    for r in rows(tables_dir, "status_wire"):
        if status_reason(r["value"]) is None:
            yield r, json.loads(r["value"].decode("utf-8"))


def full_text(doc):
    """The resolved full text of an authored status, or None."""
    user = doc.get("user")
    if not isinstance(user, dict) or not isinstance(user.get("screen_name"), str):
        return None
    ext, rt = doc.get("extended_tweet"), doc.get("retweeted_status")
    if isinstance(ext, dict):
        text = ext.get("full_text")
    elif isinstance(rt, dict):
        rt_ext = rt.get("extended_tweet")
        text = rt_ext.get("full_text") if isinstance(rt_ext, dict) else rt.get("text")
    else:
        text = doc.get("text")
    return text if isinstance(text, str) else None


def clean(text: str) -> str:
    return text.encode("ascii", "ignore").decode("ascii").replace("\n", " ")


def tokens(text: str, marker: str, min_length: int) -> list[str]:
    return [t for t in text.split(" ") if t.startswith(marker) and len(t) >= min_length]


def ranked(counter: Counter, k: int = 10) -> list[tuple]:
    by_token = sorted(counter.items(), key=lambda kv: kv[0], reverse=True)
    best = sorted(by_token, key=lambda kv: -kv[1])[:k]
    return [(i + 1, t, n) for i, (t, n) in enumerate(best)]
