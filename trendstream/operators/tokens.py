"""Tokens and their counts.

Tokens are taken from a text column by splitting on U+0020, keeping those
that start with a marker and are long enough.  The array is filtered before
it is exploded, so only matching tokens become rows, and counts are
aggregated with Spark's partial (map-side) aggregation, which also absorbs
hot tags before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.functions.text import KIND_OF_MARKER, is_token, split_on_space


def token_array(text: Column, markers: tuple[str, ...], min_length: int) -> Column:
    """The counted tokens of a text, in order, repeats included."""
    words = split_on_space(text)
    return F.filter(words, lambda t: _any_marker(t, markers, min_length))


def _any_marker(token: Column, markers: tuple[str, ...], min_length: int) -> Column:
    cond = None
    for m in markers:
        c = is_token(token, m, min_length)
        cond = c if cond is None else (cond | c)
    return cond


def marker_prefilter(text: Column, markers: tuple[str, ...]) -> Column:
    """Cheap test that a text can hold a token at all."""
    cond = None
    for m in markers:
        c = text.contains(m)
        cond = c if cond is None else (cond | c)
    return cond


def explode_tokens(df: DataFrame, text_col: str, markers: tuple[str, ...] = ("#",),
                   min_length: int = 1, keep: list[str] | None = None) -> DataFrame:
    """One row per counted token occurrence, with its ``kind``.

    ``keep`` lists columns to carry along (for example a batch or group key).
    """
    keep = keep or []
    text = F.col(text_col)
    rows = (df.where(marker_prefilter(text, markers))
            .select(*keep, F.explode(token_array(text, markers, min_length)).alias("token")))
    if len(markers) == 1:
        kind = F.lit(KIND_OF_MARKER.get(markers[0], markers[0]))
    else:
        kind = F.when(F.col("token").startswith("@"), F.lit("mention")).otherwise(F.lit("hashtag"))
    return rows.select(*keep, kind.alias("kind"), "token")


def token_totals(tokens: DataFrame, group: list[str] | None = None,
                 name: str = "frequency") -> DataFrame:
    """Occurrences per token (and group)."""
    group = group or []
    return tokens.groupBy(*group, "kind", "token").agg(F.count(F.lit(1)).alias(name))
