"""JSON decoding as column expressions.

Records arrive as bytes that are meant to hold UTF-8 JSON.  A record is
decoded once into a VARIANT (``try_parse_json``), which keeps the JSON type of
every value, so a numeric ``text`` or a string ``id`` can be told apart from
the expected type instead of being coerced.  All helpers here are built-in
expressions and stay inside whole-stage code generation where Spark allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters JSON allows around a document.
JSON_WHITESPACE = " \t\n\r"


def lossy_utf8(binary: Column) -> Column:
    """The bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def parse_document(text: Column) -> Column:
    """VARIANT of a JSON document, or null unless the text is exactly one.

    The parser stops after the first document, so the text is parsed as the
    first of two elements of an array.  The second one is the text's own hash,
    which no text can contain by plan or by chance.
    """
    mark = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = lambda w: F.try_variant_get(w, "$[1]", "bigint") == mark
    # transform() gives the parsed array a name, so that it is parsed once.
    return F.get(F.transform(F.array(wrapped), lambda w: F.when(alone(w), F.variant_get(w, "$[0]", "variant"))), F.lit(0))


def first_json_char(text: Column) -> Column:
    """The first character after leading JSON whitespace."""
    return F.substring(F.ltrim(text, F.lit(JSON_WHITESPACE)), 1, 1)


def member(doc: Column, path: str) -> Column:
    """The VARIANT at a path; SQL null when absent, variant null for JSON null."""
    return F.variant_get(doc, path, "variant")


def json_type(doc: Column, path: str) -> Column:
    """Type name of the value at a path (``STRING``, ``BIGINT``, ``OBJECT<..>``...)."""
    return F.schema_of_variant(member(doc, path))


def json_string(doc: Column, path: str) -> Column:
    """The string at a path, or null if it is absent, JSON null or not a string."""
    return F.when(json_type(doc, path) == F.lit("STRING"),
                  F.variant_get(doc, path, "string"))


def json_integer(doc: Column, path: str) -> Column:
    """The integer at a path as BIGINT, or null for any other type."""
    return F.when(json_type(doc, path) == F.lit("BIGINT"),
                  F.variant_get(doc, path, "bigint"))


def json_number(doc: Column, path: str) -> Column:
    """The number (integer or fraction) at a path as DOUBLE, else null."""
    return F.when(json_type(doc, path).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"),
                  F.variant_get(doc, path, "double"))


def is_object_at(doc: Column, path: str) -> Column:
    """True when the value at a path is a (non-null) JSON object.

    Only an object casts to a map, so the cast is the test; it is cheaper
    than naming the type, which walks the whole nested value.
    """
    return F.try_variant_get(doc, path, "map<string,variant>").isNotNull()


def has_member(doc: Column, path: str) -> Column:
    """True when the member exists, whatever its value (JSON null included)."""
    return member(doc, path).isNotNull()


def ordered_entries(text: Column) -> Column:
    """A JSON object's entries as an ordered MAP<STRING, VARIANT>.

    Unlike a VARIANT, whose object keys are stored sorted, the map keeps the
    entries in written order; values keep their JSON type.
    """
    return F.from_json(text, "map<string,variant>")
