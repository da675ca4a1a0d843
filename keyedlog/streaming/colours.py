"""The streaming vote job: a side log of clean votes, rejects, and running colour counts.

Two queries read the same clean log, each with its own checkpoint: one appends
clean votes (and the rejects) per micro-batch, the other keeps the counts as
state and logs changed counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedlog.functions.votes import classify_votes, invalid_reason
from keyedlog.sources.logs import STRING_LOG, read_log_stream, table_path
from keyedlog.sources.tables import KeyedTable
from keyedlog.streaming.ingest import ingested
from keyedlog.streaming.runner import (
    RunDirs,
    await_done,
    fresh_run,
    keep_updates,
    start_options,
    stream_path,
)

VOTE_LOG = "colour_votes"


def start_vote_logs(records: DataFrame, run: RunDirs, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's clean votes to the side log and its invalid votes to rejects."""
    votes = classify_votes(records.select("value", "topic", "partition", "offset"))
    votes = votes.withColumn("reason", invalid_reason(F.col("value")))
    side_log = run.output("votes")
    rejects = run.output("rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where("clean").select("user", "colour", "partition", "offset").write.mode("overwrite").parquet(
                f"{side_log}/batch_id={batch_id}"
            )
            batch.where(F.col("reason").isNotNull()).select("value", "partition", "offset", "reason").write.mode(
                "overwrite"
            ).parquet(f"{rejects}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = votes.writeStream.outputMode("append").foreachBatch(write)
    return start_options(writer, run.checkpoint("votes"), trigger, run.name("votes")).start()


def colour_store(spark: SparkSession, run: RunDirs) -> KeyedTable:
    """The current count of every colour."""
    return KeyedTable(spark, run.output("colours"), "colour string, count bigint", ["colour"], buckets=1)


def start_colour_counts(records: DataFrame, run: RunDirs, trigger: dict | None = None) -> StreamingQuery:
    """Keep clean votes per colour as state and log changed counts per micro-batch."""
    votes = classify_votes(records.select("value", "topic", "partition", "offset"))
    counts = votes.where("clean").groupBy("colour").count()
    writer = counts.writeStream.outputMode("update").foreachBatch(keep_updates(run.output("counts"), colour_store(records.sparkSession, run)))
    return start_options(writer, run.checkpoint("counts"), trigger, run.name("colour_counts")).start()


def vote_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed vote log read as a stream with its declared schema."""
    return read_log_stream(spark, stream_path(table_path(tables_dir, VOTE_LOG)), STRING_LOG)


def colour_counts_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both vote queries to the end of the input; return the latest count per colour."""
    run = fresh_run(spark, "colour-stream")
    votes = ingested(vote_stream(spark, tables_dir), run)
    await_done(start_vote_logs(votes, run), start_colour_counts(votes, run))
    return colour_store(spark, run).read()
