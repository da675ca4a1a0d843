"""Strict runs: a job that stops at the first record it can't use, as a processor without a quarantine does.

Each log partition is read in offset order, so a job gets as far as the lowest offset that it can't use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions.transactions import classify_transactions
from keyedlog.functions.votes import invalid_reason
from keyedlog.operators.records import sized_broadcast
from keyedlog.plans import colours, ledger, readings, text
from keyedlog.sources.logs import read_named_log, read_seeds, table_path

PARTITION = ["topic", "partition"]


class UnusableRecordError(ValueError):
    """A strict job came to a record that it can't use."""

    def __init__(self, topic: str, partition: int, offset: int, reason: str) -> None:
        super().__init__(f"stopped at {topic}, partition {partition}, offset {offset}: {reason}")
        self.topic, self.partition, self.offset, self.reason = topic, partition, offset, reason


def _with(reason: Callable[[Column], Column]) -> Callable[[DataFrame], DataFrame]:
    return lambda log: log.withColumn("reason", reason(F.col("value")))


def _unusable_transactions(log: DataFrame) -> DataFrame:
    """Transactions with the reason to stop; those without key or value are skipped, not unusable."""
    reason = F.when(~F.col("reason").isin("null_key", "null_value"), F.col("reason"))
    return classify_transactions(log).withColumn("reason", reason)


# Per log, how its job finds the reason why it can't use a record (null if it can).
REASONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    text.TEXT_LOG: _with(lambda value: F.when(value.isNull(), "null_value")),
    colours.VOTE_LOG: _with(invalid_reason),
    ledger.LEDGER_LOG: _unusable_transactions,
    readings.READINGS_LOG: lambda log: log.withColumn("reason", readings.reject_reason()),
}

# Strict jobs: the log that each reads and what it makes of it.
STRICT_JOBS: dict[str, tuple[str, Callable[[DataFrame, str], DataFrame]]] = {
    "line_split": (text.TEXT_LOG, lambda log, tables: text.line_tokens(log)),
    "word_count": (text.TEXT_LOG, lambda log, tables: text.word_counts(log)),
    "colour_counts": (colours.VOTE_LOG, lambda log, tables: colours.colour_counts(log)),
    "bank_balance": (ledger.LEDGER_LOG, lambda log, tables: ledger.balances(log)),
    "keyed_max_final": (
        readings.READINGS_LOG,
        lambda log, tables: readings.keyed_max(log, read_seeds(log.sparkSession, table_path(tables, readings.SEED_TABLE))),
    ),
}


def first_unusable(log: DataFrame, name: str) -> DataFrame:
    """Per partition with such a record, the first that the job of log ``name`` can't use: topic, partition, halt_offset, reason.

    Copies don't change a minimum, so they needn't be dropped.
    """
    bad = REASONS[name](log.select("key", "value", *PARTITION, "offset", "timestamp")).where(F.col("reason").isNotNull())
    return bad.groupBy(*PARTITION).agg(F.min("offset").alias("halt_offset"), F.min_by("reason", "offset").alias("reason"))


def halt_point(log: DataFrame, name: str) -> DataFrame:
    """Every partition of a log with its first unusable record and the records before it and from it on."""
    records = log.select(*PARTITION, "offset").distinct()
    # One row per log partition.
    placed = records.join(sized_broadcast(first_unusable(log, name)), PARTITION, "left")
    blocked = F.col("offset") >= F.col("halt_offset")
    return placed.groupBy(*PARTITION).agg(
        F.first("halt_offset").alias("halt_offset"),
        F.first("reason").alias("reason"),
        F.count_if(~F.coalesce(blocked, F.lit(False))).alias("processed"),
        F.count_if(blocked).alias("blocked"),
    )


def halt_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where strict runs over the four logs would stop."""
    text_log, *others = [halt_point(read_named_log(spark, tables_dir, name), name) for name in REASONS]
    for other in others:
        text_log = text_log.unionByName(other)
    return text_log


def run_strictly(spark: SparkSession, job: str, tables_dir: str, output_dir: str) -> None:
    """Run a job over each partition's records before its first unusable one, write the result, and raise an error that names it.

    Of several partitions that stop, the error names the one that comes first.
    """
    name, result = STRICT_JOBS[job]
    log = read_named_log(spark, tables_dir, name)
    halts = first_unusable(log, name)
    before = log.join(sized_broadcast(halts.drop("reason")), PARTITION, "left").where("halt_offset is null or offset < halt_offset")
    result(before.select(*log.columns), tables_dir).write.mode("errorifexists").parquet(output_dir)
    for halt in halts.orderBy(*PARTITION).limit(1).collect():
        raise UnusableRecordError(*halt)
