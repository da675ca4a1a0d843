"""Jobs over the account-transaction log: parsing, balances and their variants.

A balance per account is the number of its usable transactions, the 64-bit sum
of their amounts and the greatest transaction time, never before the epoch. A
late transaction still counts and never moves the time back. The payload's name
is not used. See :mod:`keyedlog.functions.transactions` for what is usable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedlog.functions.times import epoch_millis, millis_to_text, parse_instant, truncate_to_millis
from keyedlog.functions.transactions import classify_transactions, from_halves, halves, parsed_once, wrap_int32
from keyedlog.operators.changelog import restore_table
from keyedlog.operators.fold import fold_by_key
from keyedlog.operators.records import drop_copies, sized_broadcast
from keyedlog.operators.scan import Running, running_aggregates
from keyedlog.operators.transforms import RecordFn, filter_records, map_records
from keyedlog.plans.consumers import resume_positions
from keyedlog.session import new_run_dir
from keyedlog.sources.logs import read_commits, read_named_log, table_path
from keyedlog.sources.tables import KeyedTable

LEDGER_LOG = "bank_transactions"
BALANCE_CHANGELOG = "store_changelog"
DEFAULT_GROUP = "ledger-app"


def classified(log: DataFrame, copies: bool = False) -> DataFrame:
    """Each transaction record once (or with its landed copies), with its reason (null when usable) and typed fields."""
    records = log.select("key", "value", "topic", "partition", "offset", "timestamp")
    return classify_transactions(records if copies else drop_copies(records))


def parse_transactions(log: DataFrame, copies: bool = False) -> DataFrame:
    """Usable transactions as typed rows: key, name, amount, time (to the millisecond).

    With ``copies``, landed copies stay in for a later step that shuffles the typed rows anyway and can drop them there.
    The column ``content``, a hash of topic and value, then tells copies from other records.
    """
    content = [F.xxhash64("topic", "value").alias("content")] if copies else []
    return classified(log, copies).where(F.col("reason").isNull()).select(
        "key", "name", "amount", "time", "partition", "offset", "timestamp", *content
    )


def transaction_rejects(log: DataFrame) -> DataFrame:
    """Unusable transaction records with the first reason that applies."""
    return classified(log).where(F.col("reason").isNotNull()).select("key", "value", "partition", "offset", "reason")


def refile_transactions(
    log: DataFrame,
    picked: Column | RecordFn | None = None,
    key: Column | RecordFn | None = None,
    value: Column | RecordFn | None = None,
) -> DataFrame:
    """Usable transactions that ``picked`` selects, with a new key and value; ``filed_under`` is the old key.

    By default these are the transactions whose payload names another account than their
    key, and they move to that account with their value unchanged. The test and the mapping may use
    the parsed fields ``name``, ``amount`` and ``time`` too.
    """
    typed = classified(log).where(F.col("reason").isNull()).withColumn("filed_under", F.col("key"))
    found = filter_records(typed, F.col("name") != F.col("key") if picked is None else picked)
    moved = map_records(found, F.col("name") if key is None else key, value)
    return moved.select("key", "value", "filed_under", "partition", "offset", "timestamp")


def typed_amounts(log: DataFrame) -> DataFrame:
    """(key, topic, partition, offset, amount, ms) of each usable transaction, copies included."""
    typed = classify_transactions(log.select("key", "value", "topic", "partition", "offset"))
    return typed.where(F.col("reason").isNull()).select(
        "key", "topic", "partition", "offset", "amount", epoch_millis(F.col("time")).alias("ms")
    )


def usable_amounts(log: DataFrame) -> DataFrame:
    """(key, topic, partition, offset, amount, ms) of each usable transaction, copies once.

    The JSON is decoded before copies are dropped, so only narrow typed rows are shuffled.
    """
    return drop_copies(typed_amounts(log))


def balance_text(df: DataFrame, count: str = "count", balance: str = "balance", last_ms: str = "last_ms") -> DataFrame:
    """Add the balance's ``time`` text (floored at the epoch) and its compact JSON ``value``."""
    with_time = df.withColumn("time", millis_to_text(F.greatest(F.col(last_ms), F.lit(0))))
    return with_time.withColumn("value", F.to_json(F.struct(F.col(count).alias("count"), F.col(balance).alias("balance"), "time")))


def balances(log: DataFrame) -> DataFrame:
    """Final balance per account: count, balance, time text and JSON value.

    An account whose sum leaves 64 bits has a null balance; the others are unaffected.
    """
    totals = usable_amounts(log).groupBy("key").agg(
        F.count(F.lit(1)).alias("count"), F.try_sum("amount").alias("balance"), F.max("ms").alias("last_ms")
    )
    return balance_text(totals).select("key", "count", "balance", "time", "value")


def balances_int32(log: DataFrame) -> DataFrame:
    """Balances with 32-bit count and balance that wrap on overflow, amounts cut to 32 bits."""
    totals = usable_amounts(log).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(wrap_int32(F.col("amount")).cast("long")).alias("total"), F.max("ms").alias("last_ms")
    )
    wrapped = totals.select("key", wrap_int32(F.col("n")).alias("count"), wrap_int32(F.col("total")).alias("balance"), "last_ms")
    return balance_text(wrapped).select("key", "count", "balance", "time", "value")


BALANCES = "key string, count bigint, balance bigint, time string, value string"


def balance_store(spark: SparkSession, path: str) -> KeyedTable:
    """The current balance of every account, as a keyed table at ``path``."""
    return KeyedTable(spark, path, BALANCES, ["key"])


def balance_lookup(store: KeyedTable, accounts: list[str]) -> DataFrame:
    """Current balance of each requested account (exact match), all null when it has none.

    Only the store's buckets of these accounts are read.
    """
    return store.lookup(store.spark.createDataFrame([(account,) for account in accounts], "key string"))


def running_totals(usable: DataFrame, *kept: str) -> DataFrame:
    """Each transaction (key, partition, offset, amount, ms) with its account's ``count``, ``high``, ``low`` and ``last_ms`` so far.

    ``high`` and ``low`` are the sums of both halves of the amounts, which stay exact whatever the balance. Columns
    named in ``kept`` stay too.
    """
    high, low = halves(F.col("amount"))
    running = running_aggregates(
        usable.select("key", "partition", "offset", *kept, "ms", high.alias("_high"), low.alias("_low")),
        keys=["key"],
        order=["partition", "offset"],
        split_on="offset",
        measures=[Running("count", "count"), Running("high", "sum", "_high"), Running("low", "sum", "_low"), Running("last_ms", "max", "ms")],
        distinct=True,
    )
    return running.select("key", "partition", "offset", *kept, F.col("count").cast("long"), "high", "low", "last_ms")


def running_balances(log: DataFrame) -> DataFrame:
    """One balance update per usable transaction, in (partition, offset) order per account.

    While a balance needs more than 64 bits it is null.
    """
    typed = classify_transactions(log.select("key", "value", "partition", "offset"))
    usable = typed.where(F.col("reason").isNull()).select(
        "key", "partition", "offset", "amount", epoch_millis(F.col("time")).alias("ms")
    )
    running = running_totals(usable).withColumn("balance", from_halves(F.col("high"), F.col("low")))
    return balance_text(running).select("key", "partition", "offset", "count", "balance", "time", "value")


def late_transactions(log: DataFrame) -> DataFrame:
    """Usable transactions whose time is before an earlier one of the same account."""
    typed = classify_transactions(log.select("key", "value", "partition", "offset"))
    usable = typed.where(F.col("reason").isNull()).select("key", "partition", "offset", epoch_millis(F.col("time")).alias("ms"))
    scanned = running_aggregates(
        usable,
        keys=["key"],
        order=["partition", "offset"],
        split_on="offset",
        measures=[Running("before_ms", "max", "ms", inclusive=False)],
        distinct=True,
    )
    late = scanned.where(F.col("ms") < F.col("before_ms"))
    return late.select(
        "key",
        "partition",
        "offset",
        F.timestamp_millis("ms").alias("time"),
        F.timestamp_millis("before_ms").alias("latest_before"),
        (F.col("before_ms") - F.col("ms")).alias("behind_ms"),
    )


def account_statements(log: DataFrame) -> DataFrame:
    """One statement per account and UTC day with usable transactions.

    A transaction belongs to the day of its payload time, however late it arrived. ``opening`` is the
    sum of all earlier days and ``closing`` adds the day's total. Amounts are summed per day
    first, so the running sum only reads an account's days. Sums that leave 64 bits are null.
    """
    day = F.date_from_unix_date(F.floor(F.col("ms") / F.lit(86_400_000)).cast("int"))
    days = usable_amounts(log).groupBy("key", day.alias("day")).agg(
        F.count(F.lit(1)).alias("count"), F.sum(F.col("amount").cast("decimal(38,0)")).alias("total")
    )
    upto = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum("total").over(upto)
    return days.withColumn("closing", closing).select(
        "key",
        "day",
        (F.col("closing") - F.col("total")).try_cast("bigint").alias("opening"),
        "count",
        F.col("total").try_cast("bigint").alias("total"),
        F.col("closing").try_cast("bigint").alias("closing"),
    )


def producer_resends(log: DataFrame) -> DataFrame:
    """Transactions that the producer sent again: an earlier record of the partition has equal key, value and timestamp.

    Each resend carries the lowest offset of its equals; nulls are equal. Balances count resends, unlike
    landed copies, which repeat an offset. Records are grouped by a hash of their
    content, and only groups with several offsets are compared in full, so few values are shuffled.
    """
    records = log.select("key", "value", "partition", "offset", "timestamp")
    content = F.xxhash64("key", "value", F.col("key").isNull(), F.col("value").isNull())
    hashed = records.withColumn("content", content)
    same = ["partition", "timestamp", "content"]
    repeated = hashed.groupBy(*same).agg(F.min("offset").alias("low"), F.max("offset").alias("high")).where("low < high")
    sent = hashed.join(repeated.select(*same), same, "left_semi").distinct()
    first = sent.groupBy(*same, "key", "value").agg(F.min("offset").alias("first_offset"))
    first = first.withColumnsRenamed({"key": "first_key", "value": "first_value"})
    equal = F.col("key").eqNullSafe(F.col("first_key")) & F.col("value").eqNullSafe(F.col("first_value"))
    return (
        sent.join(first, same)
        .where(equal & (F.col("offset") > F.col("first_offset")))
        .select("key", "partition", "offset", "timestamp", "first_offset")
    )


def _integer(v):
    """BIGINT of a VARIANT holding a JSON integer, else null."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def balance_fields(changelog: DataFrame, *kept: str) -> DataFrame:
    """(key, count, balance, last_ms) of each changelog record, and the columns ``kept``.

    A field is null if the value is no JSON object with an integer count and balance and a valid time.
    """
    parsed = parsed_once(changelog.select("key", "value", *kept), F.col("value"), "doc")
    fields = parsed.select(
        "key",
        *kept,
        F.try_variant_get("doc", "$.count", "variant").alias("c"),
        F.try_variant_get("doc", "$.balance", "variant").alias("b"),
        F.try_variant_get("doc", "$.time", "variant").alias("t"),
    )
    instant = parse_instant(F.when(F.schema_of_variant("t") == "STRING", F.try_variant_get("t", "$", "string")))
    return fields.select(
        "key",
        *kept,
        _integer(F.col("c")).alias("count"),
        _integer(F.col("b")).alias("balance"),
        epoch_millis(truncate_to_millis(instant)).alias("last_ms"),
    )


def restored_balances(changelog: DataFrame) -> DataFrame:
    """Balances restored from a balance-store changelog: (key, count, balance, last_ms).

    The latest record per key wins; a tombstone, or a value without integer
    count and balance and a valid time, restores nothing for that key.
    """
    typed = balance_fields(restore_table(changelog))
    return typed.where(F.col("count").isNotNull() & F.col("balance").isNotNull() & F.col("last_ms").isNotNull())


def add_transactions(stored: DataFrame, log: DataFrame, positions: DataFrame) -> DataFrame:
    """Balances (key, count, balance, last_ms) after the transactions at or past each partition's position.

    ``positions(topic, partition, position)`` holds the first offset to read; other partitions are read from 0.
    Accounts without new transactions have no row. A balance that leaves 64 bits is null from then on.
    """
    # Only records past the positions are shuffled to drop their copies.
    new = typed_amounts(log).join(sized_broadcast(positions), on=["topic", "partition"], how="left")
    new = drop_copies(new.where(F.col("offset") >= F.coalesce(F.col("position"), F.lit(0))).drop("position"))
    high, low = halves(F.col("amount"))
    added = new.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_new"), F.sum(high).alias("high"), F.sum(low).alias("low"), F.max("ms").alias("ms_new")
    )
    had_high, had_low = halves(F.col("balance"))
    known = F.col("count").isNotNull()
    balance = from_halves(
        F.col("high") + F.when(known, had_high).otherwise(0), F.col("low") + F.when(known, had_low).otherwise(0)
    )
    return added.join(stored, on="key", how="left").select(
        "key",
        (F.col("n_new") + F.coalesce("count", F.lit(0))).alias("count"),
        balance.alias("balance"),
        F.greatest("last_ms", "ms_new").alias("last_ms"),
    )


def committed_positions(commits: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """The group's latest position in each partition: (topic, partition, position)."""
    latest = resume_positions(commits.where(F.col("group_id") == group))
    return latest.select("topic", "partition", F.col("committed_offset").alias("position"))


def next_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Per partition, one past the last offset read; partitions with nothing new keep their position."""
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    merged = ends.join(positions, on=["topic", "partition"], how="full")
    return merged.select("topic", "partition", F.greatest("end", "position").alias("position"))


def reconciliation(changelog: DataFrame, log: DataFrame, commits: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Accounts whose stored balance isn't what the transactions below the group's positions add up to.

    A side without the account has null columns. Partitions that the group never committed count as unread.
    """
    consumed = typed_amounts(log).join(sized_broadcast(committed_positions(commits, group)), ["topic", "partition"])
    high, low = halves(F.col("amount"))
    recomputed = drop_copies(consumed.where("offset < position").drop("position")).groupBy("key").agg(
        F.count(F.lit(1)).alias("recomputed_count"), from_halves(F.sum(high), F.sum(low)).alias("recomputed_balance")
    )
    stored = restored_balances(changelog).select("key", F.col("count").alias("stored_count"), F.col("balance").alias("stored_balance"))
    same = F.col("stored_count").eqNullSafe(F.col("recomputed_count")) & F.col("stored_balance").eqNullSafe(F.col("recomputed_balance"))
    return stored.join(recomputed, "key", "full").where(~same).select(
        "key", "stored_count", "stored_balance", "recomputed_count", "recomputed_balance"
    )


POSITIONS = "topic string, partition int, position bigint"
STORED = "key string, count bigint, balance bigint, last_ms bigint"


def stored_balances(spark: SparkSession, path: str) -> KeyedTable:
    """The balances that :func:`continue_balances` keeps at ``path``; its note holds the positions they cover."""
    return KeyedTable(spark, path, STORED, ["key"])


def continue_balances(changelog: DataFrame, log: DataFrame, commits: DataFrame, path: str, group: str = DEFAULT_GROUP) -> KeyedTable:
    """Bring the balances at ``path`` up to the end of the transaction log.

    A first run restores them from the store's changelog and starts at the group's committed positions. Each
    version of the balances lists the positions up to which it has read, in the same file that makes it
    appear. The next run starts from there, so no transaction counts twice or is left out, wherever a run stops.
    """
    spark = log.sparkSession
    store = stored_balances(spark, path)
    versions = store.versions()
    if versions:
        version, stored = versions[-1] + 1, store.read()
        positions = spark.createDataFrame([tuple(row) for row in store.note()], POSITIONS)
    else:
        version, stored, positions = 0, restored_balances(changelog), committed_positions(commits, group)
    # One row per log partition. Taken first, so that records that land meanwhile wait for the next run.
    reached = [tuple(row) for row in next_positions(log, positions).collect()]
    ends = spark.createDataFrame(reached, POSITIONS).withColumnRenamed("position", "end")
    landed = log.join(F.broadcast(ends), ["topic", "partition"]).where("offset < end").drop("end")
    changed = add_transactions(stored, landed, positions)
    if not versions:
        changed = changed.unionByName(stored.join(changed, "key", "left_anti").select(*changed.columns))
    store.write(version, changed, note=reached)
    return store


# Jobs over a folder of landed tables -------------------------------------------------

# Accounts looked up when no list is given: the busiest, a regular, a case variant,
# the empty key and an unknown one.
DEFAULT_LOOKUP_ACCOUNTS = ["acct-00-hq0001", "acct-00-000000", "ACCT-00-HQ0001", "", "acct-99-999999"]


def parse_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed usable transactions."""
    return parse_transactions(read_named_log(spark, tables_dir, LEDGER_LOG))


def misfiled_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions filed under another account than their payload names, moved to that account."""
    return refile_transactions(read_named_log(spark, tables_dir, LEDGER_LOG))


def transaction_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined transactions with reasons."""
    return transaction_rejects(read_named_log(spark, tables_dir, LEDGER_LOG))


def bank_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final balance per account."""
    return balances(read_named_log(spark, tables_dir, LEDGER_LOG))


def bank_balance_int32_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final balances with 32-bit wrapping arithmetic."""
    return balances_int32(read_named_log(spark, tables_dir, LEDGER_LOG))


def balance_lookup_job(spark: SparkSession, tables_dir: str, accounts: list[str] | None = None) -> DataFrame:
    """Build the balance store from the transaction log and look up requested accounts in it."""
    store = balance_store(spark, new_run_dir(spark, "balance-store"))
    store.write(0, balances(read_named_log(spark, tables_dir, LEDGER_LOG)))
    return balance_lookup(store, DEFAULT_LOOKUP_ACCOUNTS if accounts is None else accounts)


def bank_balance_per_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-transaction running balances."""
    return running_balances(read_named_log(spark, tables_dir, LEDGER_LOG))


def late_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions behind an earlier one of their account."""
    return late_transactions(read_named_log(spark, tables_dir, LEDGER_LOG))


def account_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statements of every account."""
    return account_statements(read_named_log(spark, tables_dir, LEDGER_LOG))


def producer_resends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions sent more than once by the producer."""
    return producer_resends(read_named_log(spark, tables_dir, LEDGER_LOG))


def bank_balance_from_changelog_job(
    spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP, output_dir: str | None = None
) -> DataFrame:
    """Balances after restoring the store changelog and reading past committed offsets.

    They are kept in ``output_dir`` (by default a new folder), and a run over the same folder goes on from them.
    """
    store = continue_balances(
        read_named_log(spark, tables_dir, BALANCE_CHANGELOG),
        read_named_log(spark, tables_dir, LEDGER_LOG),
        read_commits(spark, table_path(tables_dir, "consumer_offsets")),
        output_dir or new_run_dir(spark, "restarted-balances"),
        group,
    )
    return balance_text(store.read()).select("key", "count", "balance", "time", "value")


def balance_reconciliation_job(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Differences between the stored balances and the consumed transactions."""
    return reconciliation(
        read_named_log(spark, tables_dir, BALANCE_CHANGELOG),
        read_named_log(spark, tables_dir, LEDGER_LOG),
        read_commits(spark, table_path(tables_dir, "consumer_offsets")),
        group,
    )


def _balance_step(acc: tuple, row: dict) -> tuple:
    """Fold step of the balance job: one more transaction, its amount, the later time."""
    count, balance, last_ms = acc
    return count + 1, balance + row["amount"], max(last_ms, row["ms"])


def _balance_start() -> tuple:
    """A fresh balance: no transactions, zero balance, time at the epoch."""
    return 0, 0, 0


def folded_balances(log: DataFrame) -> DataFrame:
    """Balances computed by a user fold over each account's transactions in log order.

    The step is plain Python and is never merged, as a fold given only an
    initial value and an adder would be run.
    """
    rows = usable_amounts(log).select("key", "partition", "offset", "amount", "ms")
    folded = fold_by_key(
        rows,
        key="key",
        order=["partition", "offset"],
        initial=_balance_start,
        step=_balance_step,
        finish=lambda key, acc: (key, acc[0], acc[1], acc[2]),
        schema="key string, count bigint, balance bigint, last_ms bigint",
    )
    return balance_text(folded).select("key", "count", "balance", "time", "value")


def custom_fold_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances by a user-supplied fold over the transaction log."""
    return folded_balances(read_named_log(spark, tables_dir, LEDGER_LOG))
