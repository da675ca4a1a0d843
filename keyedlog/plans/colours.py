"""Jobs over the colour-vote log: clean votes, their counts and the job's stage trace.

Votes are ``user,colour`` text (see :mod:`keyedlog.functions.votes`); the record
key carries no meaning. Every clean vote counts, not only a user's latest.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions.votes import COLOURS, classify_votes, invalid_reason
from keyedlog.operators.records import drop_copies
from keyedlog.operators.scan import BLOCK_MICROS, Running, running_aggregates
from keyedlog.session import new_run_dir
from keyedlog.sources.logs import read_named_log

VOTE_LOG = "colour_votes"

# The stages of the vote job, in the order they are reported.
STAGES = ["read", "invalid", "no_comma", "parsed", "clean", "other_colour"]


def classified_votes(log: DataFrame) -> DataFrame:
    """Each vote record once, with its stage, user, colour and clean flag."""
    return classify_votes(drop_copies(log.select("value", "topic", "partition", "offset")))


def vote_log(log: DataFrame) -> DataFrame:
    """The side log of clean votes: (user, colour) with the record's partition and offset."""
    return classified_votes(log).where("clean").select("user", "colour", "partition", "offset")


def colour_counts(log: DataFrame) -> DataFrame:
    """Clean votes per colour."""
    return classified_votes(log).where("clean").groupBy("colour").agg(F.count(F.lit(1)).alias("count"))


def vote_rejects(log: DataFrame) -> DataFrame:
    """Votes that cannot be split into a user and a colour, with the reason."""
    records = drop_copies(log.select("value", "topic", "partition", "offset"))
    return records.select("value", "partition", "offset", invalid_reason(F.col("value")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def latest_vote_counts(log: DataFrame) -> DataFrame:
    """Users per colour by each user's latest clean vote (greatest partition, offset).

    max_by is unaffected by landed copies, so no copy removal is needed, and it
    combines partially before the shuffle, so a prolific voter costs little.
    """
    clean = classify_votes(log.select("value", "partition", "offset")).where("clean")
    latest = clean.groupBy("user").agg(F.max_by("colour", F.struct("partition", "offset")).alias("colour"))
    return latest.groupBy("colour").agg(F.count(F.lit(1)).alias("count"))


def colour_counts_per_record(log: DataFrame) -> DataFrame:
    """One running-count update per clean vote, in (partition, offset) order per colour.

    With three colours, each holds about a third of the log; the block scan
    spreads every colour across many tasks.
    """
    clean = classify_votes(log.select("value", "partition", "offset")).where("clean")
    counted = running_aggregates(
        clean.select("colour", "partition", "offset"),
        keys=["colour"],
        order=["partition", "offset"],
        split_on="offset",
        measures=[Running("count", "count")],
        distinct=True,
    )
    return counted.select("colour", "partition", "offset", F.col("count").cast("long"))


def lead_changes(log: DataFrame, colours: list[str] | None = None) -> DataFrame:
    """Every vote after which a colour leads that wasn't the last to lead, in order of time over all partitions.

    A colour leads with more votes than each other one; while the top is tied, none does. The votes so far are
    counted in blocks of time. Few votes change who leads, and only those are looked at again.
    """
    colours = colours or COLOURS
    clean = classify_votes(log.select("value", "partition", "offset", "timestamp"), colours).where("clean")
    votes = clean.select("partition", "offset", "timestamp", "colour", F.unix_micros("timestamp").alias("micros"))
    order = ["micros", "partition", "offset"]
    votes = votes.withColumns({f"is_{i}": (F.col("colour") == colour).cast("long") for i, colour in enumerate(colours)})
    counted = running_aggregates(
        votes, keys=[], order=order, split_on="micros", block_offsets=BLOCK_MICROS, distinct=True,
        measures=[Running(f"n_{i}", "sum", f"is_{i}") for i in range(len(colours))],
    )
    after = [F.col(f"n_{i}") for i in range(len(colours))]

    def leader(counts: list[Column]) -> Column:
        lead = [
            F.when(reduce(and_, (n > other for j, other in enumerate(counts) if j != i), F.lit(True)), colours[i]) for i, n in enumerate(counts)
        ]
        return F.coalesce(*lead)

    before = leader([n - F.col(f"is_{i}") for i, n in enumerate(after)])
    ahead = counted.select(*order, "timestamp", leader(after).alias("leader"), before.alias("before"), F.greatest(*after).alias("votes"))
    taken = ahead.where("leader is not null and not leader <=> before").withColumn("lead", F.struct(*order, "leader"))
    known = running_aggregates(
        taken, keys=[], order=order, split_on="micros", block_offsets=BLOCK_MICROS, measures=[Running("last", "max", "lead", inclusive=False)]
    )
    changed = known.where("not leader <=> last.leader")
    return changed.select(
        "partition", "offset", "timestamp", F.col("leader").alias("colour"), F.col("last.leader").alias("previous_colour"), "votes"
    )


def run_colour_job(votes: DataFrame, side_log_path: str, counts_path: str) -> dict[str, int]:
    """Run the vote job once: write the side log and the counts, and return stage counts.

    The stage counts are gathered by an observation on the single pass that
    writes the side log; the colours are then counted from that log.
    """
    observation = Observation("colour_stages")
    classified = classified_votes(votes)
    traced = classified.observe(
        observation,
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(F.col("stage") == "invalid", 1)).alias("invalid"),
        F.count(F.when(F.col("stage") == "no_comma", 1)).alias("no_comma"),
        F.count(F.when(F.col("stage") == "parsed", 1)).alias("parsed"),
        F.count(F.when(F.col("clean"), 1)).alias("clean"),
        F.count(F.when((F.col("stage") == "parsed") & ~F.col("clean"), 1)).alias("other_colour"),
    )
    traced.where("clean").select("user", "colour", "partition", "offset").write.mode("errorifexists").parquet(side_log_path)
    metrics = observation.get
    clean = votes.sparkSession.read.schema("colour string").parquet(side_log_path)
    clean.groupBy("colour").agg(F.count(F.lit(1)).alias("count")).write.mode("errorifexists").parquet(counts_path)
    return {stage: int(metrics.get(stage, 0)) for stage in STAGES}


# Jobs over a folder of landed tables -------------------------------------------------


def colour_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean votes per colour."""
    return colour_counts(read_named_log(spark, tables_dir, VOTE_LOG))


def colour_vote_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The side log of clean votes."""
    return vote_log(read_named_log(spark, tables_dir, VOTE_LOG))


def colour_vote_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid votes with their reasons."""
    return vote_rejects(read_named_log(spark, tables_dir, VOTE_LOG))


def colour_counts_latest_vote_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per colour by latest clean vote."""
    return latest_vote_counts(read_named_log(spark, tables_dir, VOTE_LOG))


def colour_counts_per_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vote running colour counts."""
    return colour_counts_per_record(read_named_log(spark, tables_dir, VOTE_LOG))


def colour_lead_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes that put another colour in the lead."""
    return lead_changes(read_named_log(spark, tables_dir, VOTE_LOG))


def stage_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the vote job into a fresh run folder and report its per-stage record counts."""
    run = new_run_dir(spark, "colour-job")
    stages = run_colour_job(read_named_log(spark, tables_dir, VOTE_LOG), f"{run}/votes", f"{run}/counts")
    return spark.createDataFrame([(s, stages[s]) for s in STAGES], "stage string, records bigint")
