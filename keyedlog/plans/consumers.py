"""Consumer-group positions over the landed logs: resume points, lag and pending records.

A group's position in a partition is its commit with the latest commit time
(ties: the larger offset); a reset to a lower offset wins if it is the latest.
A partition the group never committed starts at offset 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedlog.operators.records import drop_copies, sized_broadcast
from keyedlog.operators.scan import Running, running_aggregates
from keyedlog.sources.logs import LOG_TABLES, read_commits, read_named_log, table_path

COMMITS = "consumer_offsets"
DEFAULT_GROUP = "ledger-app"


def resume_positions(commits: DataFrame) -> DataFrame:
    """Latest commit per (group_id, topic, partition): committed_offset and commit_time."""
    latest = F.max_by(F.struct("committed_offset", "commit_time"), F.struct("commit_time", "committed_offset"))
    return (
        commits.groupBy("group_id", "topic", "partition")
        .agg(latest.alias("_c"))
        .select("group_id", "topic", "partition", "_c.committed_offset", "_c.commit_time")
    )


def union_logs(logs: list[DataFrame], columns: list[str]) -> DataFrame:
    """The given columns of several logs as one frame (values of differing types left out)."""
    return reduce(DataFrame.unionByName, [log.select(*columns) for log in logs])


def log_ends(logs: DataFrame) -> DataFrame:
    """Per (topic, partition): one past the greatest offset, the next offset to be written."""
    return logs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def replay_audit(commits: DataFrame, logs: DataFrame) -> DataFrame:
    """Per committed (group, topic, partition): rewinds, and the records read, read again, and read beyond the first time.

    A group reads from each position to the next, starting at 0; a rewind reads nothing itself. Its positions cut a partition into
    stretches that were read equally often. The records below each position are counted in
    blocks of offsets, as a log may lack some.
    """
    part = ["group_id", "topic", "partition"]
    moves = Window.partitionBy(*part).orderBy("commit_time", "committed_offset")
    distinct = commits.select(*part, "commit_time", "committed_offset").distinct()
    steps = distinct.withColumn("start", F.coalesce(F.lag("committed_offset").over(moves), F.lit(0)))
    rewinds = steps.groupBy(*part).agg(F.count_if(F.col("committed_offset") < F.col("start")).alias("rewinds"))
    read = steps.where("committed_offset > start")
    ends = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("more")), F.struct(F.col("committed_offset").alias("at"), F.lit(-1).alias("more"))))
    cuts = read.select(*part, ends.alias("end")).groupBy(*part, "end.at").agg(F.sum("end.more").alias("more"))
    # How many records lie below each position: positions come before the record at their offset.
    records = logs.select("topic", "partition", F.col("offset").alias("at")).distinct().withColumn("record", F.lit(1).cast("long"))
    places = cuts.select("topic", "partition", "at").distinct().withColumn("record", F.lit(0).cast("long"))
    counted = running_aggregates(
        records.unionByName(places), keys=["topic", "partition"], order=["at", "record"], split_on="at", measures=[Running("below", "sum", "record")]
    ).where("record = 0")
    along = Window.partitionBy(*part).orderBy("at")
    upto = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = cuts.join(counted.select("topic", "partition", "at", "below"), ["topic", "partition", "at"]).select(
        *part, F.sum("more").over(upto).alias("times"), (F.lead("below").over(along) - F.col("below")).alias("records")
    )
    sums = stretches.where("records is not null").groupBy(*part).agg(
        F.sum(F.when(F.col("times") > 0, F.col("records"))).alias("consumed"),
        F.sum(F.when(F.col("times") > 1, F.col("records"))).alias("replayed"),
        F.sum(F.when(F.col("times") > 1, F.col("records") * (F.col("times") - 1))).alias("extra_reads"),
    )
    names = ("consumed", "replayed", "extra_reads")
    return rewinds.join(sums, part, "left").select(*part, "rewinds", *(F.coalesce(name, F.lit(0)).alias(name) for name in names))


def consumer_lag(commits: DataFrame, logs: DataFrame) -> DataFrame:
    """Per committed (group, topic, partition): position, log end and records behind."""
    positions = resume_positions(commits)
    ends = log_ends(logs.select("topic", "partition", "offset"))
    joined = positions.join(ends, on=["topic", "partition"], how="left")
    return joined.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def unconsumed_records(commits: DataFrame, logs: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Records the group will read on restart: at or past its position, in topics it reads.

    Positions are one row per partition of the group's topics, so they are
    broadcast after a size check; records are filtered before copies are dropped.
    """
    positions = resume_positions(commits.where(F.col("group_id") == group)).select(
        "topic", "partition", F.col("committed_offset").alias("position")
    )
    topics = positions.select("topic").distinct()
    records = logs.select("topic", "partition", "offset", "key", "timestamp")
    records = records.join(sized_broadcast(topics), on="topic", how="left_semi")
    pending = records.join(sized_broadcast(positions), on=["topic", "partition"], how="left").where(
        F.col("offset") >= F.coalesce(F.col("position"), F.lit(0))
    )
    return drop_copies(pending.select("topic", "partition", "offset", "key", "timestamp"))


def offset_audit(logs: DataFrame) -> DataFrame:
    """Per landed (topic, partition): rows, distinct records, offset range, gaps, repeats, time range.

    Copies are first combined per offset (map-side), so only one small row per
    record is shuffled for the exact distinct count.
    """
    per_offset = logs.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")
    )
    per_partition = per_offset.groupBy("topic", "partition").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("t0").alias("min_time"),
        F.max("t1").alias("max_time"),
    )
    return per_partition.select(
        "topic",
        "partition",
        "rows",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("rows") - F.col("records")).alias("repeated_rows"),
        "min_time",
        "max_time",
    )


# Jobs over a folder of landed tables -------------------------------------------------


def all_logs(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """The given columns of every landed log, as one frame."""
    return union_logs([read_named_log(spark, tables_dir, name) for name in LOG_TABLES], columns)


def resume_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each group resumes each partition."""
    return resume_positions(read_commits(spark, table_path(tables_dir, COMMITS)))


def consumer_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition: position, end and lag."""
    commits = read_commits(spark, table_path(tables_dir, COMMITS))
    return consumer_lag(commits, all_logs(spark, tables_dir, ["topic", "partition", "offset"]))


def replay_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewinds of every group and what it read again."""
    commits = read_commits(spark, table_path(tables_dir, COMMITS))
    return replay_audit(commits, all_logs(spark, tables_dir, ["topic", "partition", "offset"]))


def unconsumed_records_job(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Records the group has not yet committed past."""
    commits = read_commits(spark, table_path(tables_dir, COMMITS))
    logs = all_logs(spark, tables_dir, ["topic", "partition", "offset", "key", "timestamp"])
    return unconsumed_records(commits, logs, group)


def offset_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of every landed log partition."""
    return offset_audit(all_logs(spark, tables_dir, ["topic", "partition", "offset", "timestamp"]))


def hot_keys(logs: DataFrame, k: int = 5) -> DataFrame:
    """Per topic, the keys with the most records (null counted as one key), ties at the cut kept.

    Records are counted once per identity and counts combine per key before the
    shuffle. The rank filter lets Spark keep only each task's top k per topic
    before the final ranking, so no task holds all of a topic's keys.
    """
    records = logs.select("topic", "partition", "offset", "key").distinct()
    counts = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    by_count = Window.partitionBy("topic").orderBy(F.col("records").desc())
    ranked = counts.withColumn("rank", F.rank().over(by_count).cast("long")).where(F.col("rank") <= k)
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_total"))
    # One row per topic: topic metadata, safe to broadcast.
    return ranked.join(F.broadcast(totals), on="topic").select(
        "topic", "key", "records", (F.col("records") / F.col("_total")).alias("share"), "rank"
    )


def hot_keys_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The busiest keys of every landed log."""
    return hot_keys(all_logs(spark, tables_dir, ["topic", "partition", "offset", "key"]), k)
