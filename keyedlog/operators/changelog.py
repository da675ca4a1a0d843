"""Changelog operators: the latest record per key, and the table it describes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(log: DataFrame, order: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Each non-null key's record with the greatest ``order``, tombstones included.

    A max_by aggregate: partial results are combined before the shuffle, and
    landed copies cannot change a maximum, so no copy removal is needed.
    """
    rest = [c for c in log.columns if c != "key"]
    latest = F.max_by(F.struct(*rest), F.struct(*order))
    return log.where(F.col("key").isNotNull()).groupBy("key").agg(latest.alias("_latest")).select("key", "_latest.*")


def restore_table(changelog: DataFrame, order: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The key-value table a changelog describes: latest value per key, tombstones deleting."""
    return latest_per_key(changelog, order).where(F.col("value").isNotNull())
