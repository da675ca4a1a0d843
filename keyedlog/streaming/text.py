"""Streaming text jobs: copy, token split and word counts with queryable state.

They stream a clean log, as :mod:`keyedlog.streaming.ingest` makes it, in which each record stands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedlog.functions.text import lower_case, tokenize
from keyedlog.plans.text import word_store
from keyedlog.sources.logs import STRING_LOG, read_log_stream, table_path
from keyedlog.sources.tables import KeyedTable
from keyedlog.streaming.ingest import ingested, start_ingest
from keyedlog.streaming.runner import (
    RunDirs,
    await_done,
    fresh_run,
    keep_updates,
    read_batches,
    read_state,
    start_options,
    stream_path,
)

TEXT_LOG = "text_lines"
PIPE_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


def start_line_split(records: DataFrame, run: RunDirs, trigger: dict | None = None) -> StreamingQuery:
    """Append the token records of every non-null record to the output log."""
    records = records.where(F.col("value").isNotNull())
    tokens = records.select("key", F.posexplode(tokenize(F.col("value"))).alias("pos", "token"), "partition", "offset")
    tokens = tokens.select("key", "token", F.col("pos").cast("int").alias("pos"), "partition", "offset")
    writer = tokens.writeStream.format("parquet").option("path", run.output()).outputMode("append")
    return start_options(writer, run.checkpoint(), trigger, run.name("tokens")).start()


def word_counts(spark: SparkSession, run: RunDirs) -> KeyedTable:
    """The word store that a run keeps current."""
    return word_store(spark, run.output("counts"))


def start_word_count(records: DataFrame, run: RunDirs, trigger: dict | None = None) -> StreamingQuery:
    """Keep all-time word counts as named state; log each micro-batch's changed counts and merge them into the word store."""
    lowered = records.where(F.col("value").isNotNull()).select(lower_case(F.col("value")).alias("text"))
    counts = lowered.select(F.explode(tokenize(F.col("text"))).alias("word")).groupBy("word").count()
    writer = counts.writeStream.outputMode("update").foreachBatch(keep_updates(run.output(), word_counts(records.sparkSession, run)))
    return start_options(writer, run.checkpoint(), trigger, run.name("word_counts")).start()


def word_count_updates(spark: SparkSession, run: RunDirs) -> DataFrame:
    """The update log: (batch_id, word, count) for every word changed in each micro-batch."""
    return read_batches(spark, run.output()).select("batch_id", "word", "count")


def word_counts_from_state(spark: SparkSession, run: RunDirs) -> DataFrame:
    """Current counts read straight from the query's state store."""
    state = read_state(spark, run.checkpoint())
    return state.select(F.col("key.word").alias("word"), F.col("value.count").alias("count"))


def text_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed text log read as a stream with its declared schema."""
    return read_log_stream(spark, stream_path(table_path(tables_dir, TEXT_LOG)), STRING_LOG, max_files_per_trigger)


# Jobs over a folder of landed tables: run to the end of the input, return the result.


def pipe_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed copy of the text log, read back from its output log."""
    run = fresh_run(spark, "pipe-stream")
    await_done(start_ingest(text_stream(spark, tables_dir), run))
    return spark.read.parquet(run.output("log")).select(*PIPE_COLUMNS)


def line_split_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed token records of the text log."""
    run = fresh_run(spark, "line-split-stream")
    await_done(start_line_split(ingested(text_stream(spark, tables_dir), run), run))
    return spark.read.parquet(run.output()).select("key", "token", "pos", "partition", "offset")


def word_count_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed word counts, from the word store."""
    run = fresh_run(spark, "word-count-stream")
    await_done(start_word_count(ingested(text_stream(spark, tables_dir), run), run))
    return word_counts(spark, run).read()


def word_count_changelog_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coalesced per-micro-batch updates of the streamed word counts."""
    run = fresh_run(spark, "word-count-updates")
    await_done(start_word_count(ingested(text_stream(spark, tables_dir), run, max_files_per_trigger=8), run))
    return word_count_updates(spark, run)
