"""Readers for keyed record logs landed as Parquet, and for their side tables.

Every log uses one envelope, named after Spark's Kafka source so that a file
landing and a live topic decode the same way::

    key STRING, value STRING|BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP

A record's identity is (topic, partition, offset). Landed copies of a record are
identical rows, so any operator that counts records drops copies first, while
operators whose result does not change under repetition (max, latest) skip that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedlog.functions.codecs import decode_long

IDENTITY = ["topic", "partition", "offset"]


def log_schema(value_type: T.DataType = T.StringType()) -> T.StructType:
    """The declared envelope schema of a log whose values have ``value_type``."""
    return T.StructType(
        [
            T.StructField("key", T.StringType(), True),
            T.StructField("value", value_type, True),
            T.StructField("topic", T.StringType(), True),
            T.StructField("partition", T.IntegerType(), True),
            T.StructField("offset", T.LongType(), True),
            T.StructField("timestamp", T.TimestampType(), True),
        ]
    )


STRING_LOG = log_schema(T.StringType())
BINARY_LOG = log_schema(T.BinaryType())

# Readings copied by several writers; landed_file is the number of the file that brought the row.
MIRRORED_LOG = T.StructType([*BINARY_LOG.fields, T.StructField("landed_file", T.LongType(), True)])

SEED_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType(), True), T.StructField("value", T.LongType(), True)]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("committed_offset", T.LongType(), True),
        T.StructField("commit_time", T.TimestampType(), True),
        T.StructField("metadata", T.StringType(), True),
    ]
)

# The landed logs and the value type each one carries.
LOG_TABLES = {
    "text_lines": STRING_LOG,
    "colour_votes": STRING_LOG,
    "bank_transactions": STRING_LOG,
    "number_readings": BINARY_LOG,
    "store_changelog": STRING_LOG,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one landed table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str, schema: T.StructType = STRING_LOG) -> DataFrame:
    """Read a landed log with its declared schema (no inference, scan pruned by Catalyst)."""
    return spark.read.schema(schema).parquet(path)


def read_log_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = STRING_LOG,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landed log folder as a stream of newly arriving files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_named_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known logs from a folder of tables."""
    return read_log(spark, table_path(tables_dir, name), LOG_TABLES[name])


def read_seeds(spark: SparkSession, path: str) -> DataFrame:
    """Initial keyed state: one (key, value) row per key."""
    return spark.read.schema(SEED_SCHEMA).parquet(path)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Consumer-group commit history."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def decode_envelope(raw: DataFrame, value_type: T.DataType = T.StringType()) -> DataFrame:
    """Records with binary key and value, as Kafka delivers them, in the envelope.

    Keys are UTF-8 text. Values become text, 8-byte integers (``LongType``; null if they have another
    length) or stay as they are (``BinaryType``), which keeps unusable ones for a job that sets them aside.
    """
    value = F.col("value")
    if isinstance(value_type, T.LongType):
        value = decode_long(value)
    elif not isinstance(value_type, T.BinaryType):
        value = value.cast(value_type)
    return raw.select(F.col("key").cast("string"), value.alias("value"), "topic", "partition", "offset", "timestamp")


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    value_type: T.DataType = T.StringType(),
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A Kafka topic as a stream in the envelope, its values decoded by :func:`decode_envelope`.

    A first run starts from ``starting_offsets`` (the whole history by
    default); a restarted query continues from its checkpoint. Needs Spark's
    Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return decode_envelope(reader.load(), value_type)
