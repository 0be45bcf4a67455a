"""Text rules: cleaning, splitting into tokens and keyword words.

Tokens follow the feed's exact rules: only the space character U+0020
separates tokens (tab, CR and LF stay inside a token), and case, punctuation
and Unicode are kept, so ``#aa``, ``#AA`` and ``#aa,`` are three tokens.
Lengths are counted in code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHTAG = "#"
MENTION = "@"
KIND_OF_MARKER = {HASHTAG: "hashtag", MENTION: "mention"}

# A keyword word is a maximal run of letters, digits and underscore.
NON_WORD_PATTERN = r"[^\p{L}\p{N}_]+"
NON_ASCII_PATTERN = r"[^\x00-\x7F]"


def split_on_space(text: Column) -> Column:
    """Split on U+0020 only, keeping empty strings between adjacent spaces."""
    return F.split(text, " ", -1)


def strip_non_ascii(text: Column) -> Column:
    """Delete every code point above U+007F, leaving nothing in its place."""
    return F.regexp_replace(text, NON_ASCII_PATTERN, "")


def flatten_newlines(text: Column) -> Column:
    """Turn each LF into one space; CR and tab stay."""
    return F.translate(text, "\n", " ")


def clean_to_ascii_line(text: Column) -> Column:
    """The full-text cleaning: ASCII only, then LF to space."""
    return flatten_newlines(strip_non_ascii(text))


def is_token(token: Column, marker: str, min_length: int) -> Column:
    """A token counts when it starts with the marker and is long enough."""
    cond = token.startswith(marker)
    if min_length > 1:
        cond = cond & (F.char_length(token) >= min_length)
    return cond


def kind_of_token(token: Column) -> Column:
    """``mention`` for a token starting with ``@``, otherwise ``hashtag``."""
    return F.when(token.startswith(MENTION), F.lit("mention")).otherwise(F.lit("hashtag"))


# Characters a JSON string encoder escapes with a short form.
SHORT_ESCAPES = [("\\", "\\\\"), ('"', '\\"'), ("\b", "\\b"), ("\f", "\\f"),
                 ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")]


def json_escape_ascii(text: Column) -> Column:
    """Escape ASCII text as inside a JSON string literal.

    Backslash and quote get a backslash, the five usual control characters
    their short forms, and every other control character and DEL the form
    backslash-u-00xx with lower-case hex.  The input is already ASCII.
    """
    out = text
    for raw, escaped in SHORT_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    short = {raw for raw, _ in SHORT_ESCAPES}
    for code in list(range(0x20)) + [0x7F]:
        ch = chr(code)
        if ch not in short:
            out = F.replace(out, F.lit(ch), F.lit("\\u%04x" % code))
    return out


def keyword_words(text: Column) -> Column:
    """Distinct lower-cased words of a text, for keyword matching."""
    words = F.transform(F.split(text, NON_WORD_PATTERN, -1), lambda w: F.lower(w))
    return F.array_distinct(F.filter(words, lambda w: w != F.lit("")))


def normalize_language(lang: Column) -> Column:
    """Language codes compare trimmed and lower-cased."""
    return F.lower(F.trim(lang))
