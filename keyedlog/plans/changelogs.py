"""Jobs over a key-value store's changelog: restore the table, or compact the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedlog.operators.changelog import latest_per_key, restore_table
from keyedlog.sources.logs import read_named_log

CHANGELOG = "store_changelog"
COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


def latest_by_key(changelog: DataFrame) -> DataFrame:
    """The store's table: latest value per key, keys whose latest record is a tombstone deleted."""
    return restore_table(changelog.select(*COLUMNS)).select(*COLUMNS)


def compact_changelog(changelog: DataFrame) -> DataFrame:
    """The compacted log: each key's latest record, tombstones kept."""
    return latest_per_key(changelog.select(*COLUMNS)).select(*COLUMNS)


def latest_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore the balance store from its changelog."""
    return latest_by_key(read_named_log(spark, tables_dir, CHANGELOG))


def compact_changelog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the balance store's changelog."""
    return compact_changelog(read_named_log(spark, tables_dir, CHANGELOG))
