"""Publishing a table as a keyed log with a chosen number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.operators.scan import Running, running_aggregates
from keyedlog.sources.logs import read_named_log

DEFAULT_PARTITIONS = 8


def publish(log: DataFrame, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Assign every record a partition of the new log and a dense offset in it.

    A non-null key always maps to the same partition (a hash of the key); null
    keys are spread by record identity. Offsets run 0, 1, 2, ... per partition in
    (source_partition, source_offset) order, so one key's records keep their
    order. Numbering is a blocked running count, so no partition of the new log
    is numbered by a single task.
    """
    rows = log.select(
        "key",
        "value",
        "timestamp",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    by_key = F.pmod(F.xxhash64("key"), F.lit(partitions))
    by_identity = F.pmod(F.xxhash64("source_partition", "source_offset"), F.lit(partitions))
    rows = rows.withColumn("partition", F.when(F.col("key").isNotNull(), by_key).otherwise(by_identity).cast("int"))
    numbered = running_aggregates(
        rows,
        keys=["partition"],
        order=["source_partition", "source_offset"],
        split_on="source_offset",
        measures=[Running("position", "count")],
        distinct=True,
    )
    return numbered.select(
        "key",
        "value",
        "timestamp",
        "source_partition",
        "source_offset",
        "partition",
        (F.col("position") - 1).cast("long").alias("offset"),
    )


def write_published(published: DataFrame, path: str) -> None:
    """Write a published log as one folder per partition, in files of consecutive offsets.

    Ranges of offsets go to different tasks, so that a large partition isn't written by one.
    """
    ranges = published.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    ranges.write.mode("overwrite").partitionBy("partition").parquet(path)


def publish_records_job(spark: SparkSession, tables_dir: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """The text log published into ``partitions`` partitions."""
    return publish(read_named_log(spark, tables_dir, "text_lines"), partitions)
