"""Versioned outputs: replace a result by writing a newer version, never by deleting.

A result (one batch's ranking, one batch of published records) is written
to a new folder ``v=<version>`` below its key folder.  Spark's committer
marks a finished write with a ``_SUCCESS`` file; readers take, per key, the
newest version carrying that marker.  A replayed batch therefore replaces
its earlier result for every reader, a write that died half-way is never
read, and no existing file is removed or overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
SUCCESS = "_SUCCESS"


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version below ``folder``; returns its path."""
    path = f"{folder.rstrip('/')}/{VERSION_PREFIX}{new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_dirs(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``folder`` starting with ``prefix``."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder, so that a stream can wait for files in it."""
    fs, hpath = _fs(spark, folder)
    fs.mkdirs(hpath)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the write of ``path`` finished (it carries the success marker)."""
    fs, hpath = _fs(spark, f"{path.rstrip('/')}/{SUCCESS}")
    return bool(fs.exists(hpath))


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version below ``folder``, if any."""
    for name in reversed(list_dirs(spark, folder, VERSION_PREFIX)):
        path = f"{folder.rstrip('/')}/{name}"
        if is_complete(spark, path):
            return path
    return None


def read_latest(spark: SparkSession, folder: str) -> DataFrame | None:
    path = latest_version(spark, folder)
    return None if path is None else spark.read.parquet(path)


def read_paths(spark: SparkSession, base: str, paths: list[str], schema: str | None = None) -> DataFrame:
    """Read several versions below ``base`` in one scan.

    Key folders (``name=value``) between ``base`` and each version become
    columns; the version column itself is dropped.
    """
    reader = spark.read.option("basePath", base)
    df = (reader.schema(schema) if schema else reader).parquet(*paths)
    return df.drop(VERSION_PREFIX.rstrip("="))
