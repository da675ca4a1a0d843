"""Putting a log whose files land out of order back into offset order.

Each log partition is released from offset 0 up to its first gap; records behind the gap are held until it is filled.
What a micro-batch releases follows from counting: if as many records lie between the released end and
a record as there are offsets, none is missing. The count is taken in blocks of offsets, so no task
reads a whole partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyedlog.operators.records import sized_broadcast
from keyedlog.operators.scan import Running, running_aggregates
from keyedlog.sources.logs import MIRRORED_LOG, read_log_stream, table_path
from keyedlog.sources.tables import KeyedTable
from keyedlog.streaming.runner import RunDirs, await_done, batch_folder, fresh_run, read_batches, start_options, stream_path

MIRRORED_TABLE = "mirrored_readings"
RELEASED = T.StructType([*MIRRORED_LOG.fields, T.StructField("released_file", T.LongType())])
PARTITION = ["topic", "partition"]


def held_records(spark: SparkSession, run: RunDirs) -> KeyedTable:
    """Records behind a gap, by (topic, partition, offset)."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in MIRRORED_LOG)
    return KeyedTable(spark, run.output("held"), schema, [*PARTITION, "offset"])


def released_ends(spark: SparkSession, run: RunDirs) -> KeyedTable:
    """Per log partition, the first offset not yet released and the greatest file up to it."""
    return KeyedTable(spark, run.output("ends"), "topic string, partition int, next bigint, file bigint", PARTITION, buckets=1)


def start_ordered_release(stream: DataFrame, run: RunDirs, trigger: dict | None = None) -> StreamingQuery:
    """Write each record once, with its ``released_file``, when it and all lower offsets have landed.

    Copies are dropped: of released records by their offset, of held ones by their identity. All that a
    micro-batch writes follows from its input and the versions before it, so that a replay gives the same.
    """
    spark = stream.sparkSession
    held, ends = held_records(spark, run), released_ends(spark, run)

    def with_end(rows: DataFrame, reached: DataFrame) -> DataFrame:
        return rows.join(sized_broadcast(reached), PARTITION, "left").withColumn("next", F.coalesce("next", F.lit(0)))

    def apply(batch: DataFrame, batch_id: int) -> None:
        waiting, before = held.read(batch_id), ends.read(batch_id)
        columns = waiting.columns
        open_rows = with_end(batch.select(*columns).unionByName(waiting), before).where("offset >= next")
        counted = running_aggregates(
            open_rows,
            keys=PARTITION,
            order=["offset"],
            split_on="offset",
            measures=[Running("below", "count", inclusive=False), Running("newest", "max", "landed_file")],
            distinct=True,
        )
        released = counted.where("offset - next = below").withColumn("released_file", F.greatest("newest", "file"))
        out = batch_folder(run.output("released"), batch_id)
        released.select(*RELEASED.names).write.mode("overwrite").parquet(out)
        moved = spark.read.schema(RELEASED).parquet(out)
        ends.write(batch_id, moved.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("next"), F.max("released_file").alias("file")))
        after = ends.read(batch_id + 1)
        new = with_end(batch.select(*columns).distinct(), after).where("offset >= next").select(*columns, F.lit(False).alias("deleted"))
        gone = with_end(waiting, after).where("offset < next").select(*columns, F.lit(True).alias("deleted"))
        held.write(batch_id, new.unionByName(gone))

    return start_options(stream.writeStream.foreachBatch(apply), run.checkpoint("release"), trigger, run.name("release")).start()


def ordered_release_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mirrored readings in offset order, as far as their files have landed."""
    run = fresh_run(spark, "ordered-release")
    stream = read_log_stream(spark, stream_path(table_path(tables_dir, MIRRORED_TABLE)), MIRRORED_LOG)
    await_done(start_ordered_release(stream, run))
    return read_batches(spark, run.output("released")).select(*RELEASED.names)
