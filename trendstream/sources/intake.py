"""Decoding raw intake records into statuses.

A record's value is parsed exactly once.  The parse sits behind a generator
(``inline`` of a one-element array) so that Catalyst cannot copy the parse
into filters it pushes down; every later field is a cheap lookup into the
parsed VARIANT.  An object, array or string document must also end with
its own closing character, so text after a complete document is not
silently ignored.

Record classes, in order of precedence:

``null_value``    the value is null
``invalid_utf8``  the bytes are not valid UTF-8
``invalid_json``  not one complete JSON document (an empty value included)
``not_object``    valid JSON whose top-level value is not an object
``notice``        an object with a ``limit`` or ``delete`` member and no string ``text``
``no_text``       any other object whose ``text`` is absent, null or not a string

A record with none of these is a status with a string top-level ``text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.functions import json as J

NULL_VALUE = "null_value"
INVALID_UTF8 = "invalid_utf8"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
NOTICE = "notice"
NO_TEXT = "no_text"
REASONS = [NULL_VALUE, INVALID_UTF8, INVALID_JSON, NOT_OBJECT, NOTICE, NO_TEXT]

DOC = "doc"

def own_id(doc: Column) -> Column:
    """A status's integer ``id``, else its ``id_str`` if that is decimal digits."""
    id_str = J.json_string(doc, "$.id_str")
    return F.coalesce(J.json_integer(doc, "$.id"), F.when(id_str.rlike(r"\A[0-9]+\z"), id_str.try_cast("bigint")))


# Typed status fields: name -> expression over the parsed document.
FIELD_EXPRS = {
    "status_id": lambda d: J.json_integer(d, "$.id"),
    "own_id": own_id,
    "created_at": lambda d: J.json_string(d, "$.created_at"),
    "lang": lambda d: J.json_string(d, "$.lang"),
    "text": lambda d: J.json_string(d, "$.text"),
    "screen_name": lambda d: J.json_string(d, "$.user.screen_name"),
    "lon": lambda d: F.when(J.json_number(d, "$.coordinates.coordinates[1]").isNotNull(),
                            J.json_number(d, "$.coordinates.coordinates[0]")),
    "lat": lambda d: F.when(J.json_number(d, "$.coordinates.coordinates[0]").isNotNull(),
                            J.json_number(d, "$.coordinates.coordinates[1]")),
    "full_text": lambda d: J.json_string(d, "$.extended_tweet.full_text"),
    "rt_text": lambda d: J.json_string(d, "$.retweeted_status.text"),
    "rt_full_text": lambda d: J.json_string(d, "$.retweeted_status.extended_tweet.full_text"),
}


def decode_records(raw: DataFrame, keep: list[str], value_col: str = "value") -> DataFrame:
    """Add ``utf8_ok``, ``is_object``, ``is_string`` and the parsed ``doc``.

    ``keep`` lists the input columns to carry along.  The value column itself
    is not carried unless it is listed.
    """
    text = F.col(value_col).cast("string")
    valid = F.is_valid_utf8(text)
    first = J.first_json_char(text)
    doc = F.when(valid, J.parse_document(text))
    parsed = F.struct(
        valid.alias("utf8_ok"),
        doc.alias(DOC),
        first.alias("first_char"),
    )
    out = raw.select(*keep, F.inline(F.array(parsed)))
    parsed_ok = F.col(DOC).isNotNull()
    return out.select(*keep, "utf8_ok", DOC,
                      (parsed_ok & (F.col("first_char") == "{")).alias("is_object"),
                      (parsed_ok & (F.col("first_char") == '"')).alias("is_string"))


def with_fields(decoded: DataFrame, names: list[str]) -> DataFrame:
    doc = F.col(DOC)
    return decoded.select("*", *[FIELD_EXPRS[n](doc).alias(n) for n in names])


def record_reason(value: Column, text: Column) -> Column:
    """Why a decoded record is not a status (null when it is one)."""
    doc = F.col(DOC)
    is_notice = J.has_member(doc, "$.limit") | J.has_member(doc, "$.delete")
    return (F.when(value.isNull(), F.lit(NULL_VALUE))
            .when(~F.col("utf8_ok"), F.lit(INVALID_UTF8))
            .when(doc.isNull(), F.lit(INVALID_JSON))
            .when(~F.col("is_object"), F.lit(NOT_OBJECT))
            .when(text.isNull() & is_notice, F.lit(NOTICE))
            .when(text.isNull(), F.lit(NO_TEXT)))


def statuses(raw: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """Records that are JSON objects with a string top-level ``text``.

    Every delivered record counts, redeliveries included.  ``fields`` are
    typed status fields to extract; ``text`` is always present.
    """
    keep = keep if keep is not None else ["wire_offset", "arrived_at"]
    names = ["text"] + [f for f in fields if f != "text"]
    decoded = with_fields(decode_records(raw, keep), names)
    return decoded.where(F.col("is_object") & F.col("text").isNotNull()).select(*keep, *names)


# Where a status's full text comes from.
OWN_EXTENDED = "own_extended"
REPOST_EXTENDED = "repost_extended"
REPOST = "repost"
OWN = "own"


def full_text_source(doc: Column) -> Column:
    ext = J.is_object_at(doc, "$.extended_tweet")
    rt = J.is_object_at(doc, "$.retweeted_status")
    rt_ext = J.is_object_at(doc, "$.retweeted_status.extended_tweet")
    return (F.when(ext, F.lit(OWN_EXTENDED))
            .when(rt & rt_ext, F.lit(REPOST_EXTENDED))
            .when(rt, F.lit(REPOST))
            .otherwise(F.lit(OWN)))


def resolved_text(source: Column, doc: Column) -> Column:
    """The text chosen by the source; null when that field is not a string."""
    return (F.when(source == OWN_EXTENDED, J.json_string(doc, "$.extended_tweet.full_text"))
            .when(source == REPOST_EXTENDED,
                  J.json_string(doc, "$.retweeted_status.extended_tweet.full_text"))
            .when(source == REPOST, J.json_string(doc, "$.retweeted_status.text"))
            .otherwise(J.json_string(doc, "$.text")))


def authored(raw: DataFrame, keep: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Objects with a string ``user.screen_name``, with their full-text source.

    Adds ``author``, ``source`` and ``full_text`` (the resolved text, null
    when the chosen field is missing or not a string).
    """
    keep = keep if keep is not None else ["wire_offset", "arrived_at"]
    decoded = decode_records(raw, keep)
    doc = F.col(DOC)
    out = (decoded
           .select(*keep, DOC, J.json_string(doc, "$.user.screen_name").alias("author"),
                   *[FIELD_EXPRS[n](doc).alias(n) for n in (extra or [])])
           .where(F.col("author").isNotNull())
           .withColumn("source", full_text_source(doc)))
    return out.withColumn("full_text", resolved_text(F.col("source"), doc)).drop(DOC)


def full_text_statuses(raw: DataFrame, keep: list[str] | None = None,
                       extra: list[str] | None = None) -> DataFrame:
    """Authored statuses whose resolved full text exists (others are dropped)."""
    keep = keep if keep is not None else ["wire_offset", "arrived_at"]
    return (authored(raw, keep, extra).where(F.col("full_text").isNotNull())
            .select(*keep, "author", "full_text", *(extra or [])))
