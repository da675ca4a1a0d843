"""Streaming balance jobs: exactly-once balances, per-transaction updates and ingest.

Balances are a streaming aggregate without a watermark, so late transactions
count and the time never moves back. Per-transaction updates scan each micro-batch in
log order and carry (count, balance, time) per account from batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedlog.functions.times import epoch_millis
from keyedlog.functions.transactions import classify_transactions, from_halves
from keyedlog.plans.ledger import balance_store, balance_text, running_totals
from keyedlog.sources.logs import STRING_LOG, read_log_stream, table_path
from keyedlog.sources.tables import KeyedTable
from keyedlog.streaming.ingest import ingested, start_ingest
from keyedlog.streaming.runner import (
    RunDirs,
    await_done,
    batch_folder,
    fresh_run,
    keep_updates,
    read_batches,
    read_state,
    start_options,
    stream_path,
)

LEDGER_LOG = "bank_transactions"
BALANCE_COLUMNS = ["key", "count", "balance", "time", "value"]


def classified_stream(records: DataFrame) -> DataFrame:
    """Transaction records, each once, classified and typed."""
    return classify_transactions(records.select("key", "value", "topic", "partition", "offset", "timestamp"))


def start_rejects(records: DataFrame, run: RunDirs, trigger: dict | None = None) -> StreamingQuery:
    """Append unusable transactions with their reasons to the quarantine log."""
    rejects = classified_stream(records).where(F.col("reason").isNotNull()).select(
        "key", "value", "partition", "offset", "reason"
    )
    writer = rejects.writeStream.format("parquet").option("path", run.output("rejects")).outputMode("append")
    return start_options(writer, run.checkpoint("rejects"), trigger, run.name("rejects")).start()


def balances(spark: SparkSession, run: RunDirs) -> KeyedTable:
    """The balance store that a run keeps current."""
    return balance_store(spark, run.output("current"))


def start_balances(records: DataFrame, run: RunDirs, trigger: dict | None = None) -> StreamingQuery:
    """Keep (count, balance, last time) per account as named state; log changed balances and merge them into the balance store.

    An account whose sum leaves 64 bits gets a null balance; the others are unaffected.
    """
    usable = classified_stream(records).where(F.col("reason").isNull())
    totals = usable.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.try_sum("amount").alias("balance"),
        F.max(epoch_millis(F.col("time"))).alias("last_ms"),
    )
    keep = keep_updates(run.output("balances"), balances(records.sparkSession, run), balance_text)
    writer = totals.writeStream.outputMode("update").foreachBatch(keep)
    return start_options(writer, run.checkpoint("balances"), trigger, run.name("balances")).start()


def balances_from_state(spark: SparkSession, run: RunDirs) -> DataFrame:
    """Current balances read from the streaming aggregate's state."""
    state = read_state(spark, run.checkpoint("balances"))
    fields = state.select(F.col("key.key").alias("key"), "value.*")
    # The sum keeps beside it whether it is still without amounts.
    renamed = fields.toDF("key", "count", "balance", "unused", "last_ms")
    return balance_text(renamed).select(*BALANCE_COLUMNS)


TOTALS = "key string, count bigint, high bigint, low bigint, last_ms bigint"


def start_running_balances(records: DataFrame, run: RunDirs, trigger: dict | None = None) -> StreamingQuery:
    """Write one balance update per usable transaction, exactly once.

    A micro-batch applies its transactions in (partition, offset) order by a blocked
    scan, so that a busy account spreads over many tasks, and adds the totals that the
    batches before it left. Only the totals of its own accounts are written anew.
    """
    usable = classified_stream(records).where(F.col("reason").isNull()).select(
        "key", "partition", "offset", "amount", epoch_millis(F.col("time")).alias("ms")
    )
    spark = records.sparkSession
    totals = KeyedTable(spark, run.output("totals"), TOTALS, ["key"])
    earlier = {name: f"before_{name}" for name in totals.columns if name != "key"}

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = totals.read(batch_id).withColumnsRenamed(earlier)
        summed = {name: F.col(name) + F.coalesce(f"before_{name}", F.lit(0)) for name in ("count", "high", "low")}
        updates = running_totals(batch).join(before, "key", "left").withColumns(summed)
        updates = updates.withColumn("last_ms", F.greatest("last_ms", "before_last_ms")).drop(*earlier.values())
        out = batch_folder(run.output("running"), batch_id)
        updates.write.mode("overwrite").parquet(out)
        last = F.max_by(F.struct("count", "high", "low", "last_ms"), "count").alias("last")
        totals.write(batch_id, spark.read.schema(updates.schema).parquet(out).groupBy("key").agg(last).select("key", "last.*"))

    return start_options(usable.writeStream.foreachBatch(apply), run.checkpoint("running"), trigger, run.name("running")).start()


def running_updates(spark: SparkSession, run: RunDirs) -> DataFrame:
    """All updates of :func:`start_running_balances`: key, partition, offset, count, balance, time and value."""
    updates = read_batches(spark, run.output("running")).withColumn("balance", from_halves(F.col("high"), F.col("low")))
    return balance_text(updates).select("key", "partition", "offset", "count", "balance", "time", "value")


def ledger_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed transaction log read as a stream with its declared schema."""
    return read_log_stream(spark, stream_path(table_path(tables_dir, LEDGER_LOG)), STRING_LOG, max_files_per_trigger)


def _balance_run(spark: SparkSession, tables_dir: str) -> RunDirs:
    """The balance job with its quarantine, run to the end of the transaction log."""
    run = fresh_run(spark, "balance-stream")
    records = ingested(ledger_stream(spark, tables_dir), run)
    await_done(start_balances(records, run), start_rejects(records, run))
    return run


def bank_balance_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed balances, from the balance store; the quarantine is written beside it."""
    return balances(spark, _balance_run(spark, tables_dir)).read()


def ledger_rejects_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine log that the streaming balance job writes next to its balances."""
    run = _balance_run(spark, tables_dir)
    return spark.read.parquet(run.output("rejects")).select("key", "value", "partition", "offset", "reason")


def bank_balance_per_record_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed per-transaction balance updates."""
    run = fresh_run(spark, "running-balance-stream")
    await_done(start_running_balances(ingested(ledger_stream(spark, tables_dir), run), run))
    return running_updates(spark, run)


def idempotent_ingest_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed ingest of the transaction log without copies."""
    run = fresh_run(spark, "ingest-stream")
    await_done(start_ingest(ledger_stream(spark, tables_dir), run))
    return spark.read.parquet(run.output("log")).select("key", "value", "topic", "partition", "offset", "timestamp")
