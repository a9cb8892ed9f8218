"""Small file-system helpers over the Hadoop FileSystem API (any Hadoop path).

Outputs are never replaced by deleting: a job that "replaces" a folder writes a
new version beside the old ones, and readers take the newest complete version
(one with a ``_SUCCESS`` marker). Old versions stay until an operator prunes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path`` (0 when missing)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getLength())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (it left a _SUCCESS marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def child_folders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Full paths of the sub-folders of ``path`` whose names start with ``prefix``, sorted."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = [s.getPath() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(f"{path.rstrip('/')}/{p.getName()}" for p in found
                  if p.getName().startswith(prefix))


def new_version(out: str) -> str:
    """A fresh, time-ordered version folder under ``out``."""
    return f"{out.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, out: str) -> str | None:
    """The newest complete version folder under ``out``, or None."""
    for path in reversed(child_folders(spark, out, "version=")):
        if is_complete(spark, path):
            return path
    return None


def new_attempt(folder: str) -> str:
    """A fresh attempt folder for one unit of work (such as one micro-batch)."""
    return f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex}"


def completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first complete attempt folder under ``folder``, or None."""
    for path in child_folders(spark, folder, "attempt="):
        if is_complete(spark, path):
            return path
    return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file (creating parent folders), failing if it exists."""
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
