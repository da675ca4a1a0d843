"""Accounts over time: overdrafts, restated statements, and the balance store as it stood.

Everything that follows an account's records in order runs as a blocked scan, so that one busy
account spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedlog.functions.times import epoch_millis
from keyedlog.functions.transactions import classify_transactions, from_halves, halves
from keyedlog.operators.records import drop_copies
from keyedlog.operators.scan import BLOCK_MICROS, Running, busy_keys, running_aggregates
from keyedlog.plans.ledger import BALANCE_CHANGELOG, LEDGER_LOG, balance_fields, parse_transactions, running_totals
from keyedlog.session import new_run_dir
from keyedlog.sources.logs import read_named_log


def overdraft_periods(log: DataFrame) -> DataFrame:
    """Each unbroken run of transactions after which an account is below 0.

    A period has its first record, ``since`` (that record's timestamp), ``until`` (the timestamp of the account's
    next transaction after the run; null if it is still overdrawn), the number of transactions and
    the lowest balance. Accounts start at 0.
    """
    typed = classify_transactions(log.select("key", "value", "partition", "offset", "timestamp"))
    usable = typed.where(F.col("reason").isNull()).select(
        "key", "partition", "offset", "timestamp", "amount", epoch_millis(F.col("time")).alias("ms")
    )
    high, low = halves(F.col("amount"))
    running = running_totals(usable, "timestamp", "amount").withColumns(
        {"balance": from_halves(F.col("high"), F.col("low")), "before": from_halves(F.col("high") - high, F.col("low") - low)}
    )
    # Only records below 0, and the first one after each run of them, say anything about periods.
    below, was_below = F.col("balance") < 0, F.col("before") < 0
    rows = running.where(below | was_below).withColumn("starts", (below & ~was_below).cast("long"))
    numbered = running_aggregates(
        rows.select("key", "partition", "offset", "timestamp", "balance", "starts"),
        keys=["key"],
        order=["partition", "offset"],
        split_on="offset",
        measures=[Running("period", "sum", "starts")],
    )
    first = F.min(F.when(F.col("starts") == 1, F.struct("partition", "offset", "timestamp")))
    periods = numbered.groupBy("key", "period").agg(
        first.alias("first"),
        F.max(F.when(F.col("balance") >= 0, F.col("timestamp"))).alias("until"),
        F.count_if(below).alias("transactions"),
        F.min("balance").alias("lowest"),
    )
    return periods.select(
        "key", "first.partition", "first.offset", F.col("first.timestamp").alias("since"), "until", "transactions", "lowest"
    )


def transactions_with_balance(log: DataFrame, changelog: DataFrame) -> DataFrame:
    """Every usable transaction with the state that the balance store held for its account at that time.

    The state is the account's latest changelog record at or before the transaction's timestamp. If that one deletes the account or
    can't be read, or there is none, the stored columns are null.
    """
    micros = F.unix_micros("timestamp").alias("micros")
    # Both logs' values are decoded first, so that only narrow rows are shuffled. The scan drops the transactions' copies.
    transactions = parse_transactions(log, copies=True).select("key", "partition", "offset", micros, "amount", "content")
    states = drop_copies(balance_fields(changelog.where("key is not null"), "topic", "timestamp", "partition", "offset"))
    valid = F.col("count").isNotNull() & F.col("balance").isNotNull() & F.col("last_ms").isNotNull()
    state = F.struct(
        "timestamp", "partition", "offset", F.when(valid, F.col("timestamp")).alias("stored_at"),
        F.when(valid, F.col("count")).alias("stored_count"), F.when(valid, F.col("balance")).alias("stored_balance"),
    )
    # At one time, states come before transactions.
    events = transactions.withColumn("kind", F.lit(1)).unionByName(
        states.select("key", micros, state.alias("state"), F.lit(0).alias("kind")), allowMissingColumns=True
    )
    joined = running_aggregates(
        events,
        keys=["key"],
        order=["micros", "kind"],
        split_on="micros",
        measures=[Running("held", "max", "state")],
        block_offsets=BLOCK_MICROS,
        distinct=True,
        busy=busy_keys(log.select("key").unionByName(changelog.select("key"))),
    ).where("kind = 1")
    return joined.select(
        "key", "partition", "offset", F.timestamp_micros("micros").alias("timestamp"), "amount",
        "held.stored_at", "held.stored_count", "held.stored_balance",
    )


def restated_statements(log: DataFrame) -> DataFrame:
    """Daily statements that transactions changed which arrived after the day had ended.

    ``issued_closing`` is the closing balance from what had arrived by then. A late transaction counts for each statement between its
    own day and the day before it arrived. Amounts are first summed per account and day, so that
    the running sums only read an account's days.
    """
    transactions = parse_transactions(log)
    day, arrived = (F.date_from_unix_date(F.floor(F.unix_millis(at) / F.lit(86_400_000)).cast("int")) for at in ("time", "timestamp"))
    amount = F.col("amount").cast("decimal(38,0)")
    none = F.lit(0).cast("decimal(38,0)")
    # Each transaction enters its own day's closing, and the issued one once it has arrived.
    entries = F.array(
        F.struct(day.alias("day"), F.lit(1).alias("late"), amount.alias("closing"), none.alias("issued"), F.lit(True).alias("stated")),
        F.struct(F.greatest(day, arrived).alias("day"), F.lit(-1).alias("late"), none.alias("closing"), amount.alias("issued"), F.lit(False).alias("stated")),
    )
    days = transactions.select("key", F.explode(entries).alias("entry")).select("key", "entry.*").groupBy("key", "day").agg(
        F.sum("late").alias("late"), F.sum("closing").alias("closing"), F.sum("issued").alias("issued"), F.bool_or("stated").alias("stated")
    )
    upto = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select("key", "day", "stated", *(F.sum(name).over(upto).alias(name) for name in ("late", "closing", "issued")))
    return running.where("stated and late > 0").select(
        "key", "day", F.col("late").alias("late_records"), F.col("issued").try_cast("bigint").alias("issued_closing"),
        F.col("closing").try_cast("bigint").alias("closing"),
    )


def store_history(changelog: DataFrame) -> DataFrame:
    """Each version of a key's value with the time from which and until which the store held it.

    ``valid_to`` is null for versions that still stand. Tombstones end the version before them. Versions replaced
    at the time they were written are left out, so a key has one version at any time.
    """
    records = changelog.where("key is not null").select("key", "value", "partition", "offset", "timestamp")
    # The scan runs back in time: what it has passed is what came later.
    back = records.withColumns(
        {"back": -F.unix_micros("timestamp"), "back_partition": -F.col("partition"), "back_offset": -F.col("offset")}
    )
    scanned = running_aggregates(
        back,
        keys=["key"],
        order=["back", "back_partition", "back_offset"],
        split_on="back",
        measures=[Running("next", "max", "back", inclusive=False)],
        block_offsets=BLOCK_MICROS,
        distinct=True,
    )
    versions = scanned.select(
        "key", "value", "partition", "offset", F.col("timestamp").alias("valid_from"), F.timestamp_micros(-F.col("next")).alias("valid_to")
    )
    return versions.where("value is not null and (valid_to is null or valid_to > valid_from)")


def store_as_of(history: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """The store (key, value) as it stood at a time, from its history."""
    at = at if isinstance(at, Column) else F.lit(at)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))).select("key", "value")


# Jobs over a folder of landed tables -------------------------------------------------


def overdraft_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which accounts were overdrawn."""
    return overdraft_periods(read_named_log(spark, tables_dir, LEDGER_LOG))


def transactions_with_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with the balance stored at their time."""
    return transactions_with_balance(read_named_log(spark, tables_dir, LEDGER_LOG), read_named_log(spark, tables_dir, BALANCE_CHANGELOG))


def restated_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements that late transactions changed."""
    return restated_statements(read_named_log(spark, tables_dir, LEDGER_LOG))


def store_history_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the balance store's history to a table (by default in a new folder) and return it."""
    path = output_dir or new_run_dir(spark, "store-history")
    store_history(read_named_log(spark, tables_dir, BALANCE_CHANGELOG)).write.parquet(path)
    return spark.read.parquet(path)
