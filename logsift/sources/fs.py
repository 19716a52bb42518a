"""File-system checks through the Hadoop API of the running session.

Report jobs refuse an output folder that already exists and publish their
files by renaming a staging folder they created themselves, so a failed run
leaves nothing at the output path and a rerun writes the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jpath, fs


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _path_and_fs(spark, path)
    return bool(fs.exists(jpath))


def staging_path(path: str) -> str:
    """A unique sibling of ``path`` for one run's uncommitted output."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}.{name}.staging-{uuid.uuid4().hex}"


def rename(spark: SparkSession, src: str, dst: str) -> None:
    jsrc, fs = _path_and_fs(spark, src)
    jdst, _ = _path_and_fs(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created (never a user-given path)."""
    jpath, fs = _path_and_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the session's process delete a folder that this run created when it ends."""
    jpath, fs = _path_and_fs(spark, path)
    fs.deleteOnExit(jpath)


def refuse_existing(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
