"""Ingest of a landed log that drops redelivered copies of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedlog.operators.records import drop_copies
from keyedlog.sources.logs import read_named_log

COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def idempotent_ingest(log: DataFrame) -> DataFrame:
    """One row per record identity, all columns unchanged; equal payloads at other offsets stay."""
    return drop_copies(log.select(*COLUMNS))


def idempotent_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction log without landed copies."""
    return idempotent_ingest(read_named_log(spark, tables_dir, "bank_transactions"))
