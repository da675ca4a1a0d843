"""Running streaming jobs: source paths, exactly-once update logs, state reads.

Every streaming job keeps its progress and state in a checkpoint folder, so a
stopped query restarted with the same folder continues without loss or double
counting. Append outputs use the file sink, whose own commit log makes each
micro-batch visible exactly once. Update outputs (changed aggregates) are
written by ``foreachBatch`` into one folder per batch id, overwritten if Spark
replays that batch, which makes the write idempotent.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedlog.session import new_run_dir, use_rocksdb_state
from keyedlog.sources.tables import KeyedTable

# Seconds between looks at whether one of several queries has failed.
POLL_S = 1


@dataclass(frozen=True)
class RunDirs:
    """Folders of one streaming job: checkpoints per query and outputs per sink."""

    root: str

    def checkpoint(self, name: str = "main") -> str:
        return f"{self.root}/checkpoints/{name}"

    def output(self, name: str = "main") -> str:
        return f"{self.root}/outputs/{name}"

    def name(self, query: str) -> str:
        """A query's name, which no other run shares: the run's folder and what the query keeps."""
        return f"{self.root.rstrip('/').rsplit('/', 1)[-1]}/{query}"


def fresh_run(spark: SparkSession, job: str) -> RunDirs:
    """Folders for a new run of ``job`` under the shared root; state stores in RocksDB."""
    use_rocksdb_state(spark)
    return RunDirs(new_run_dir(spark, job))


def stream_path(path: str) -> str:
    """A file-source path for ``path``: a folder as is, or a glob matching just that one file.

    Landed logs are folders that receive new files; a single landed file is
    streamed through a pattern, since the file source watches folders.
    """
    if path.endswith("/") or os.path.isdir(path):
        return path
    folder, name = os.path.split(path)
    return f"{folder}/[{name[0]}]{name[1:]}"


def start_options(writer, checkpoint: str, trigger: dict | None, name: str | None):
    """Apply the checkpoint, trigger (default: all available input, then stop) and name."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.queryName(name) if name else writer


def await_done(*queries: StreamingQuery) -> None:
    """Wait until all queries have ended, however long they take.

    If one fails, the others are stopped and its failure is raised.
    """
    try:
        waiting = list(queries)
        while waiting:
            waiting = [query for query in waiting if not query.awaitTermination(POLL_S)]
    except Exception:
        for query in queries:
            query.stop()
        raise


def batch_folder(path: str, batch_id: int) -> str:
    """Where the micro-batch ``batch_id`` writes below ``path``; -1 is the state before the first."""
    return f"{path}/batch_id={batch_id}"


def batch_folder_writer(path: str, transform=None):
    """foreachBatch function writing each micro-batch to ``path/batch_id=N``, replacing a replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write


def keep_updates(log: str, table: KeyedTable, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that writes each micro-batch's changed rows to an update log and merges them into ``table``."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        changed = transform(batch).select(*table.columns)
        changed.write.mode("overwrite").parquet(batch_folder(log, batch_id))
        table.write(batch_id, table.spark.read.schema(changed.schema).parquet(batch_folder(log, batch_id)))

    return keep


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All micro-batches written by :func:`batch_folder_writer`, with their ``batch_id``."""
    return spark.read.parquet(path)


def state_operator_id(spark: SparkSession, checkpoint: str, operator_name: str) -> int:
    """Id of the first stateful operator called ``operator_name`` in a query's checkpoint."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    rows = meta.where(F.col("operatorName") == operator_name).orderBy("operatorId").limit(1).collect()
    if not rows:
        raise ValueError(f"no {operator_name} state in {checkpoint}")
    return int(rows[0]["operatorId"])


def read_state(spark: SparkSession, checkpoint: str, operator_name: str = "stateStoreSave", **options) -> DataFrame:
    """The current content of a query's keyed state, read from its checkpoint."""
    reader = spark.read.format("statestore").option("operatorId", state_operator_id(spark, checkpoint, operator_name))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(checkpoint)


def start_kafka_sink(
    stream: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append a stream's key and value to a Kafka topic as UTF-8 bytes (needs Spark's Kafka connector).

    Kafka's sink delivers at least once; consumers that need exactly-once
    results drop copies by record identity, as the ingest job does.
    """
    rows = stream.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
    writer = rows.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    return start_options(writer, checkpoint, trigger, None).start()
