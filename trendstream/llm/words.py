"""Words of a text, and how the operators of this package read documents.

A word is a run of characters other than space, tab, LF, VT, FF and CR.  On
UTF-8 bytes that is exactly what ``bytes.split()`` yields, and
``bytes.lower()`` lower-cases A-Z alone, so the Python tasks work on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The same words for Java's and Python's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

# An odd number and its inverse modulo 2**64, for hashes of runs of words.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as one Parquet file or as a folder of them."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of a string column, row by row; null is empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


#: ASCII letters in lower case, digits and all bytes above 0x7F stay; any other byte becomes a space.
TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def terms(text: bytes) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters of a text, A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


def bounded_sample(rows: DataFrame, key: str, most: int, count: int | None = None) -> DataFrame:
    """About ``most`` of the ``rows``, and never more, picked by a hash of their ``key``; all rows if there are no more.

    ``count`` is the number of rows, if it is known.  A key that many rows share
    is picked or left with all of them, and the bound still holds.
    """
    count = rows.count() if count is None else count
    if count <= most:
        return rows
    # 63 bits of the hash tell apart far more rows than any table holds.
    place = F.shiftrightunsigned(F.xxhash64(key), 1)
    return rows.where(place < (most << 63) // count).orderBy(place).limit(most)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes whose every bit depends on every bit of ``values``."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def run_hashes(words: list[bytes], *lengths: int) -> list[np.ndarray]:
    """Hashes of all runs of consecutive words, for each of ``lengths``."""
    count = len(words)
    values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, count)
    powers = np.full(count, BASE, np.uint64)
    inverse = np.full(count, INVERSE, np.uint64)
    powers[:1] = inverse[:1] = 1
    np.cumprod(powers, out=powers)
    np.cumprod(inverse, out=inverse)
    sums = np.zeros(count + 1, np.uint64)
    np.cumsum(values * powers, out=sums[1:])
    return [mixed((sums[n:] - sums[:-n]) * inverse[:count - n + 1]) for n in lengths]
