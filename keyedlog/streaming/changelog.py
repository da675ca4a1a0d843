"""Keeping a key-value table current from a changelog stream.

Each micro-batch merges its upserts and tombstones into a keyed table that holds one row per key. A
record only replaces a key's row if it is later in the log, so a late-arriving older record never
overwrites a newer one. For that the table remembers the position of a deleted key's tombstone, as a row
without a value that readers don't see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedlog.operators.changelog import latest_per_key
from keyedlog.sources.logs import STRING_LOG, read_log_stream, table_path
from keyedlog.sources.tables import KeyedTable
from keyedlog.streaming.runner import RunDirs, await_done, batch_folder, fresh_run, start_options, stream_path

COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


def _store(spark: SparkSession, run: RunDirs) -> KeyedTable:
    # One layer, so that every read finds one row per key.
    schema = "key string, value string, partition int, offset bigint, timestamp timestamp"
    return KeyedTable(spark, run.output("table"), schema, ["key"], layers=1)


def start_table_updates(stream: DataFrame, run: RunDirs, trigger: dict | None = None) -> StreamingQuery:
    """Merge upserts and tombstones per key each micro-batch; log the changed keys.

    Copies change nothing, so the log needs no cleaning first.
    """
    spark = stream.sparkSession
    table = _store(spark, run)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch.select(*COLUMNS))
        known = table.read(batch_id, near=latest).select("key", F.struct("partition", "offset").alias("known"))
        later = F.col("known").isNull() | (F.struct("partition", "offset") > F.col("known"))
        out = batch_folder(run.output(), batch_id)
        latest.join(known, "key", "left").where(later).select(*COLUMNS).write.mode("overwrite").parquet(out)
        table.write(batch_id, spark.read.schema(latest.schema).parquet(out))

    return start_options(stream.writeStream.foreachBatch(merge), run.checkpoint(), trigger, run.name("table")).start()


def current_table(spark: SparkSession, run: RunDirs) -> DataFrame:
    """The table now, without deleted keys."""
    return _store(spark, run).read().where(F.col("value").isNotNull()).select(*COLUMNS)


def latest_by_key_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the store changelog into a keyed table; return the table."""
    run = fresh_run(spark, "table-stream")
    stream = read_log_stream(spark, stream_path(table_path(tables_dir, "store_changelog")), STRING_LOG)
    await_done(start_table_updates(stream, run))
    return current_table(spark, run)
