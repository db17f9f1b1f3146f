"""Small file-system queries through Hadoop's FileSystem API.

They work for any scheme the cluster supports (local, HDFS, object stores),
which Python's ``os`` module does not.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty if it is missing."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def names_holding(spark: SparkSession, path: str, pattern: str, file: str) -> list[str]:
    """Names of the folders inside ``path`` that match ``pattern`` and hold ``file``."""
    plain = re.sub(r"([\\\[\]{}*?])", r"\\\1", path)
    p, fs = _path(spark, f"{plain}/{pattern}/{file}")
    return sorted(s.getPath().getParent().getName() for s in fs.globStatus(p) or [])


def read_text(spark: SparkSession, path: str) -> str:
    """A small UTF-8 file's content."""
    p, fs = _path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; fails if it already exists."""
    p, fs = _path(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
