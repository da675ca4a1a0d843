"""Streaming jobs equal their batch results under micro-batch splits, late copies and restarts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyedlog.operators import scan
from keyedlog.plans import changelogs, colours, ingest, ledger, text
from keyedlog.sources.logs import BINARY_LOG, STRING_LOG, read_log, read_log_stream, table_path
from keyedlog.streaming import changelog as changelog_stream
from keyedlog.streaming import colours as colour_stream
from keyedlog.streaming import ledger as ledger_stream
from keyedlog.streaming import sessions
from keyedlog.streaming import text as text_stream
from keyedlog.streaming.ingest import distinct_records, ingested, start_ingest
from keyedlog.streaming.runner import RunDirs, await_done
from keyedlog.session import use_rocksdb_state
from tests.conftest import data_dir, spark_rows
from tests.logs import at_ms, be8, make_log

PARTS = 3


def land_in_parts(spark, log, folder, parts=PARTS):
    """Write ``log`` as ``parts`` files of rising offset ranges, then re-send a sample as late copies."""
    ends = log.groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
    slot = F.floor(F.col("offset") * F.lit(parts) / F.col("_end"))
    tagged = log.join(F.broadcast(ends), on="partition").withColumn("_slot", slot)
    for part in range(parts):
        tagged.where(F.col("_slot") == part).select(*log.columns).coalesce(1).write.mode("append").parquet(folder)
    late = log.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(20)) == 0)
    late.select(*log.columns).coalesce(1).write.mode("append").parquet(folder)


DATASET = "sf0.001"


@pytest.fixture(scope="module")
def landed(spark):
    """The sf0.001 logs landed as several files each, with late copies."""
    return land_all(spark, DATASET)


def land_all(spark, dataset):
    use_rocksdb_state(spark)
    root = tempfile.mkdtemp(prefix="landed-")
    folders = {}
    for name, schema in [("text_lines", STRING_LOG), ("colour_votes", STRING_LOG), ("bank_transactions", STRING_LOG),
                         ("number_readings", BINARY_LOG), ("store_changelog", STRING_LOG)]:
        folders[name] = f"{root}/{name}"
        land_in_parts(spark, read_log(spark, table_path(data_dir(dataset), name), schema), folders[name])
    return folders


def batch_log(spark, name, schema=STRING_LOG, dataset=DATASET):
    return read_log(spark, table_path(data_dir(dataset), name), schema)


def stream_of(spark, folder, schema=STRING_LOG):
    return read_log_stream(spark, folder, schema, max_files_per_trigger=1)


def records_of(spark, folder, run, schema=STRING_LOG):
    """The clean log of a landed folder, as a stream with several micro-batches."""
    return ingested(stream_of(spark, folder, schema), run, max_files_per_trigger=2)


def new_run():
    return RunDirs(tempfile.mkdtemp(prefix="stream-run-"))


def test_pipe_and_ingest_drop_late_copies(spark, landed):
    run = new_run()
    await_done(start_ingest(stream_of(spark, landed["text_lines"]), run))
    got = spark.read.parquet(run.output("log"))
    assert spark_rows(got.select(*text_stream.PIPE_COLUMNS)) == spark_rows(text.pipe(batch_log(spark, "text_lines")))
    run = new_run()
    await_done(start_ingest(stream_of(spark, landed["bank_transactions"]), run))
    got = spark.read.parquet(run.output("log")).select(*ingest.COLUMNS)
    assert spark_rows(got) == spark_rows(ingest.idempotent_ingest(batch_log(spark, "bank_transactions")))


def test_line_split_stream(spark, landed):
    run = new_run()
    await_done(text_stream.start_line_split(records_of(spark, landed["text_lines"], run), run))
    got = spark.read.parquet(run.output()).select("key", "token", "pos", "partition", "offset")
    assert spark_rows(got) == spark_rows(text.line_tokens(batch_log(spark, "text_lines")))


def test_word_count_stream_log_and_state(spark, landed):
    run = new_run()
    await_done(text_stream.start_word_count(records_of(spark, landed["text_lines"], run), run))
    expected = spark_rows(text.word_counts(batch_log(spark, "text_lines")))
    assert spark_rows(text_stream.word_counts(spark, run).read()) == expected
    assert spark_rows(text_stream.word_counts_from_state(spark, run)) == expected
    batches = text_stream.word_count_updates(spark, run).select("batch_id").distinct().count()
    assert batches >= PARTS


def test_word_count_restart_after_lost_commit(spark):
    """A run stopped between writing a batch's output and committing it replays that batch."""
    log = batch_log(spark, "text_lines")
    folder = tempfile.mkdtemp(prefix="restart-src-")
    run = new_run()
    ends = log.groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
    tagged = log.join(F.broadcast(ends), on="partition").withColumn("_slot", F.floor(F.col("offset") * 2 / F.col("_end")))
    tagged.where("_slot = 0").select(*log.columns).write.mode("append").parquet(folder)
    await_done(text_stream.start_word_count(records_of(spark, folder, run), run))
    commits = f"{run.checkpoint()}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Remove the commit (and its checksum) this test's run wrote, as if the run died before it.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    tagged.where("_slot = 1").select(*log.columns).write.mode("append").parquet(folder)
    await_done(text_stream.start_word_count(records_of(spark, folder, run), run))
    assert spark_rows(text_stream.word_counts(spark, run).read()) == spark_rows(text.word_counts(log))


def lose_last_commit(checkpoint):
    """Remove the last commit (and its checksum) that this test's run wrote, as if the run died before it."""
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def test_colour_stream(spark, landed):
    run = new_run()
    await_done(
        colour_stream.start_vote_logs(records_of(spark, landed["colour_votes"], run), run),
        colour_stream.start_colour_counts(records_of(spark, landed["colour_votes"], run), run),
    )
    votes = batch_log(spark, "colour_votes")
    side = spark.read.parquet(run.output("votes")).select("user", "colour", "partition", "offset")
    assert spark_rows(side) == spark_rows(colours.vote_log(votes))
    rejects = spark.read.parquet(run.output("rejects")).select("value", "partition", "offset", "reason")
    assert spark_rows(rejects) == spark_rows(colours.vote_rejects(votes))
    counts = spark.read.parquet(run.output("counts"))
    final = counts.groupBy("colour").agg(F.max_by("count", "batch_id").alias("count"))
    assert spark_rows(final) == spark_rows(colours.colour_counts(votes))


def test_balance_stream_log_state_and_rejects(spark, landed):
    run = new_run()
    await_done(
        ledger_stream.start_balances(records_of(spark, landed["bank_transactions"], run), run),
        ledger_stream.start_rejects(records_of(spark, landed["bank_transactions"], run), run),
    )
    log = batch_log(spark, "bank_transactions")
    expected = spark_rows(ledger.balances(log))
    assert spark_rows(ledger_stream.balances(spark, run).read()) == expected
    assert spark_rows(ledger_stream.balances_from_state(spark, run)) == expected
    rejects = spark.read.parquet(run.output("rejects")).select("key", "value", "partition", "offset", "reason")
    assert spark_rows(rejects) == spark_rows(ledger.transaction_rejects(log))


def test_per_record_balance_stream(spark, landed):
    run = new_run()
    await_done(ledger_stream.start_running_balances(records_of(spark, landed["bank_transactions"], run), run))
    got = ledger_stream.running_updates(spark, run)
    log = batch_log(spark, "bank_transactions")
    single = log.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n = 1").select("key")
    expected = ledger.running_balances(log)
    assert spark_rows(got.join(single, "key", "left_semi")) == spark_rows(expected.join(single, "key", "left_semi"))
    top = got.groupBy("key").agg(F.max_by("value", "count").alias("value"), F.max("count").alias("count"))
    assert spark_rows(top.select("key", "value")) == spark_rows(ledger.balances(log).select("key", "value"))
    assert got.count() == expected.count()


def test_changelog_table_stream_ignores_older_late_records(spark, landed):
    run = new_run()
    await_done(changelog_stream.start_table_updates(stream_of(spark, landed["store_changelog"]), run))
    expected = changelogs.latest_by_key(batch_log(spark, "store_changelog"))
    assert spark_rows(changelog_stream.current_table(spark, run)) == spark_rows(expected)


def test_state_lookups(spark, landed):
    run = new_run()
    await_done(text_stream.start_word_count(records_of(spark, landed["text_lines"], run), run))
    words = ["", "drur", "Drur", "nowhere-word"]
    counts = {row["word"]: row["count"] for row in text.word_counts(batch_log(spark, "text_lines")).collect()}
    found = text.word_count_lookup(text_stream.word_counts(spark, run), [*words, "Drur"])
    assert spark_rows(found) == Counter((word, counts.get(word)) for word in words)
    run = new_run()
    await_done(ledger_stream.start_balances(records_of(spark, landed["bank_transactions"], run), run))
    accounts = ["acct-00-hq0001", "", "nobody"]
    known = spark_rows(ledger.balances(batch_log(spark, "bank_transactions")).where(F.col("key").isin(accounts)))
    found = ledger.balance_lookup(ledger_stream.balances(spark, run), accounts)
    missing = set(accounts) - {row[0] for row in known}
    assert spark_rows(found) == known + Counter((account, None, None, None, None) for account in missing)


def test_stream_fold_equals_batch_balances(spark, landed):
    from keyedlog.streaming.fold import start_fold

    run = new_run()
    stream = ledger_stream.classified_stream(records_of(spark, landed["bank_transactions"], run))
    usable = stream.where(F.col("reason").isNull()).select(
        "key", "partition", "offset", "amount", F.unix_millis("time").alias("ms")
    )
    query = start_fold(
        usable,
        key="key",
        order=["partition", "offset"],
        initial=lambda: (0, 0, 0),
        step=lambda acc, row: (acc[0] + 1, acc[1] + row["amount"], max(acc[2], row["ms"])),
        finish=lambda key, acc: (key, acc[0], acc[1], acc[2]),
        schema="key string, count bigint, balance bigint, last_ms bigint",
        run=run,
    )
    await_done(query)
    updates = spark.read.parquet(run.output("fold"))
    final = updates.groupBy("key").agg(F.max_by(F.struct("count", "balance", "last_ms"), "batch_id").alias("s"))
    got = ledger.balance_text(final.select("key", "s.*")).select(*ledger_stream.BALANCE_COLUMNS)
    assert spark_rows(got) == spark_rows(ledger.balances(batch_log(spark, "bank_transactions")))


def test_bounded_copy_removal(spark, landed):
    """With a lateness bound that covers every copy, the bounded form drops them all too."""
    run = new_run()
    stream = distinct_records(stream_of(spark, landed["text_lines"]), copies_within="3650 days")
    out = stream.select(*text_stream.PIPE_COLUMNS)
    writer = out.writeStream.format("parquet").option("path", run.output()).outputMode("append")
    await_done(writer.option("checkpointLocation", run.checkpoint()).trigger(availableNow=True).start())
    got = spark.read.parquet(run.output())
    assert spark_rows(got) == spark_rows(text.pipe(batch_log(spark, "text_lines")))


def test_seen_offsets_take_about_a_bit_each(spark):
    """Late copies are dropped after a restart, and what the stream remembers stays small."""
    folder, run = tempfile.mkdtemp(prefix="bits-"), new_run()
    log = spark.range(200_000).selectExpr(
        "cast(id as string) key", "'v' value", "'t' topic", "cast(id % 2 as int) partition", "id div 2 as offset", "timestamp_micros(id) timestamp"
    )
    log.where("offset % 3 != 0").write.mode("append").parquet(folder)
    await_done(start_ingest(stream_of(spark, folder), run))
    log.write.mode("append").parquet(folder)
    log.where("offset % 7 = 0").write.mode("append").parquet(folder)
    await_done(start_ingest(stream_of(spark, folder), run))
    got = spark.read.parquet(run.output("log"))
    assert (got.count(), got.distinct().count(), got.exceptAll(log).count()) == (200_000, 200_000, 0)
    state = spark.read.format("statestore").load(run.checkpoint("log"))
    kept = state.select(F.sum(F.length("value.groupState.seen"))).first()[0]
    assert kept * 8 <= 200_000


def test_balances_survive_a_lost_commit(spark, landed):
    """The balance stream and its store are the same after a batch was written but not committed."""
    log = batch_log(spark, "bank_transactions")
    run = new_run()
    for _ in range(2):
        await_done(ledger_stream.start_balances(records_of(spark, landed["bank_transactions"], run), run))
        lose_last_commit(run.checkpoint("balances"))
        lose_last_commit(run.checkpoint("log"))
    await_done(ledger_stream.start_balances(records_of(spark, landed["bank_transactions"], run), run))
    assert spark_rows(ledger_stream.balances(spark, run).read()) == spark_rows(ledger.balances(log))
    assert spark_rows(ledger_stream.balances_from_state(spark, run)) == spark_rows(ledger.balances(log))


def test_update_batches_hold_changed_keys_only(spark):
    folder, run = tempfile.mkdtemp(prefix="changed-"), new_run()
    for first, lines in ((0, ["one two", "two"]), (2, ["two", "three"]), (4, ["three"])):
        make_log(spark, [(None, line) for line in lines], first_offset=first).coalesce(1).write.mode("append").parquet(folder)
        await_done(text_stream.start_word_count(ingested(stream_of(spark, folder), run), run))
    found = spark_rows(text_stream.word_count_updates(spark, run))
    assert found == Counter([(0, "one", 1), (0, "two", 2), (1, "two", 3), (1, "three", 1), (2, "three", 2)])

    folder, run = tempfile.mkdtemp(prefix="changed-"), new_run()
    batches = ([("a", "1", 0, 0, 5), ("b", "1", 0, 0, 6)], [("a", "0", 0, 0, 3), ("b", None, 0, 0, 7)], [("b", "late", 0, 0, 2), ("c", "1", 0, 0, 8)])
    for records in batches:
        make_log(spark, records).coalesce(1).write.mode("append").parquet(folder)
        await_done(changelog_stream.start_table_updates(stream_of(spark, folder), run))
    updates = spark_rows(spark.read.parquet(run.output()).select("batch_id", "key", "value"))
    assert updates == Counter([(0, "a", "1"), (0, "b", "1"), (1, "b", None), (2, "c", "1")])
    assert spark_rows(changelog_stream.current_table(spark, run).select("key", "value")) == Counter([("a", "1"), ("c", "1")])


def test_late_readings_join_sessions(spark):
    """A reading between two sessions leaves one row; results don't depend on the order of arrival or on restarts."""
    folder, run = tempfile.mkdtemp(prefix="sessions-"), new_run()
    store = sessions.sessions(spark, run)
    seen = []
    for records in ([("a", be8(1), 0, 0, 0), ("a", be8(5), 250, 0, 1), ("b", be8(9), 0, 0, 2)], [("a", be8(3), 125, 1, 0)], [("a", be8(2), 351, 0, 3), ("a", be8(7), 0, 0, 4)]):
        make_log(spark, records, binary=True).coalesce(1).write.mode("append").parquet(folder)
        for _ in range(2):
            await_done(sessions.start_sessions(ingested(stream_of(spark, folder, BINARY_LOG), run), run, gap_ms=125))
            lose_last_commit(run.checkpoint("sessions"))
        rows = store.read().select("key", F.unix_millis("session_start"), F.unix_millis("session_end"), "readings", "value")
        seen.append(sorted(tuple(row) for row in rows.collect()))
    assert seen == [
        [("a", 0, 0, 1, 1), ("a", 250, 250, 1, 5), ("b", 0, 0, 1, 9)],
        [("a", 0, 250, 3, 5), ("b", 0, 0, 1, 9)],
        [("a", 0, 351, 5, 7), ("b", 0, 0, 1, 9)],
    ]


@pytest.mark.parametrize("busy_rows", [1, 4_000])
@pytest.mark.parametrize("gap_ms", [0, 40, 1_000])
def test_joined_sessions_equal_a_walk_through_time(spark, monkeypatch, gap_ms, busy_rows):
    """Readings and longer intervals, before and after 1970, some at equal times or without one."""
    monkeypatch.setattr(scan, "BUSY_ROWS", busy_rows)
    monkeypatch.setattr(sessions, "BUSY_ROWS", busy_rows)
    places = [("ab"[n % 2], (n * 7919) % 9_001 - 4_000, n % 7 // 6 * 90, n % 3 + 1, n) for n in range(150)]
    places += [("a", -1, 0, 1, 5), ("a", gap_ms - 1, 0, 1, 6), ("a", -1, 0, 1, 7), ("", 0, 0, 1, 8)]
    expected: list[list] = []
    for key, start, length, readings_, value in sorted(places):
        last = expected[-1] if expected else [None]
        if last[0] == key and start - last[2] <= gap_ms:
            last[2:] = [max(last[2], start + length), last[3] + readings_, max(last[4], value)]
        else:
            expected.append([key, start, start + length, readings_, value])
    rows = [(key, at_ms(start), at_ms(start + length), n, value) for key, start, length, n, value in places]
    got = sessions.join_sessions(spark.createDataFrame([*rows, ("a", None, None, 1, 999)], sessions.SESSIONS), gap_ms)
    got = got.select("key", F.unix_millis("session_start"), F.unix_millis("session_end"), "readings", "value")
    assert sorted(map(list, got.collect())) == expected
