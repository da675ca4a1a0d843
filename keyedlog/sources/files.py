"""Small files next to a job's tables, on whatever storage Spark reads."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """Hadoop's path and file system of ``path``."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if it doesn't exist."""
    path, system = _located(spark, folder)
    return [status.getPath().getName() for status in system.listStatus(path)] if system.exists(path) else []


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Make a file appear with all of its ``text`` at once; a file already there stays."""
    draft, system = _located(spark, f"{path}.{uuid.uuid4().hex[:8]}.draft")
    out = system.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    final, _ = _located(spark, path)
    if system.exists(final) or not system.rename(draft, final):
        system.delete(draft, False)
        if not system.exists(final):
            raise OSError(f"can't write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    found, system = _located(spark, path)
    stream = system.open(found)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Make ``path`` unless it is there."""
    found, system = _located(spark, path)
    system.mkdirs(found)


def remove_folder(spark: SparkSession, path: str) -> None:
    found, system = _located(spark, path)
    system.delete(found, True)
