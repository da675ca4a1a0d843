"""Each meter's periods of activity, kept current from the readings stream.

A session is a stretch of a key's readings without a gap above a limit. A micro-batch takes its own readings and the
stored sessions of their keys as intervals of time, and joins those that lie close enough. A late
reading may so join two sessions, whose rows the joined one replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedlog.operators.scan import BUSY_ROWS, Running, busy_keys, running_aggregates
from keyedlog.sources.logs import BINARY_LOG, read_log_stream, table_path
from keyedlog.sources.tables import KeyedTable
from keyedlog.streaming.ingest import ingested
from keyedlog.streaming.readings import READINGS_LOG, usable_readings
from keyedlog.streaming.runner import RunDirs, await_done, fresh_run, start_options, stream_path

DEFAULT_GAP_MS = 6 * 3_600_000
SESSIONS = "key string, session_start timestamp, session_end timestamp, readings bigint, value bigint"


def join_sessions(intervals: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Sessions (key, session_start, session_end, readings, value) joined wherever at most ``gap_ms`` lies between them.

    A single reading is a session that ends when it starts. Intervals that start no more than the gap apart always belong
    together, so those in one stretch of that length are combined first, before they are shuffled. That leaves a
    key few intervals, however many readings it has. Keys that still have many are scanned in blocks of time.
    """
    joined = [
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("readings").alias("readings"), F.max("value").alias("value"),
    ]
    stretch_micros = gap_ms * 1000 + 1
    starts = F.unix_micros("session_start")
    combined = intervals.groupBy("key", (starts - F.pmod(starts, F.lit(stretch_micros))).alias("stretch")).agg(*joined).drop("stretch")
    timed = combined.withColumns({"starts": starts, "ends": F.unix_micros("session_end")})
    order = {"keys": ["key"], "order": ["starts", "ends"], "split_on": "starts"}
    order |= {"block_offsets": BUSY_ROWS * stretch_micros, "busy": busy_keys(combined)}
    reached = running_aggregates(timed, **order, measures=[Running("before", "max", "ends", inclusive=False)])
    opens = F.col("before").isNull() | (F.col("starts") - F.col("before") > gap_ms * 1000)
    # Intervals with equal times must be in one session whatever their order, so only one of them can open it.
    numbered = running_aggregates(reached.withColumn("opens", opens.cast("long")), **order, measures=[Running("session", "sum", "opens")])
    return numbered.groupBy("key", "session").agg(*joined).drop("session")


def sessions(spark: SparkSession, run: RunDirs) -> KeyedTable:
    """The sessions that a run keeps current."""
    return KeyedTable(spark, run.output("sessions"), SESSIONS, ["key", "session_start"])


def start_sessions(records: DataFrame, run: RunDirs, trigger: dict | None = None, gap_ms: int = DEFAULT_GAP_MS) -> StreamingQuery:
    """Keep the session table current from a clean log of readings."""
    spark = records.sparkSession
    table = sessions(spark, run)

    def apply(batch: DataFrame, batch_id: int) -> None:
        at = F.col("timestamp")
        one = F.lit(1).cast("long").alias("readings")
        new = usable_readings(batch).select("key", at.alias("session_start"), at.alias("session_end"), one, "value")
        stored = table.read(batch_id).join(new.select("key").distinct(), "key", "left_semi")
        joined = join_sessions(new.unionByName(stored), gap_ms).withColumn("deleted", F.lit(False))
        replaced = stored.join(joined, ["key", "session_start"], "left_anti").withColumn("deleted", F.lit(True))
        table.write(batch_id, joined.unionByName(replaced))

    return start_options(records.writeStream.foreachBatch(apply), run.checkpoint("sessions"), trigger, run.name("sessions")).start()


def reading_sessions_stream_job(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Sessions of all readings."""
    run = fresh_run(spark, "reading-sessions")
    stream = read_log_stream(spark, stream_path(table_path(tables_dir, READINGS_LOG)), BINARY_LOG)
    await_done(start_sessions(ingested(stream, run), run, gap_ms=gap_ms))
    return sessions(spark, run).read()
