"""Queries without reference SQL, checked by laws, brute force or held-out exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyedlog.operators import scan
from keyedlog.operators.scan import Running, running_aggregates
from keyedlog.operators.topk import top_with_ties
from keyedlog.plans import account_history, colours, ledger, publishing, text
from keyedlog.sources.logs import read_commits, read_named_log, table_path
from tests.conftest import data_dir, spark_rows
from tests.logs import make_log


def test_distinct_words_estimate_within_two_percent(spark):
    for dataset in ["sf0.001", "sf0.01", "sf0.1", "odd"]:
        log = read_named_log(spark, data_dir(dataset), "text_lines")
        exact = text.word_counts(log).count()
        estimate = text.distinct_words_estimate(log)
        assert abs(estimate - exact) <= 0.02 * exact, (dataset, estimate, exact)
        if exact < 1000:
            assert estimate == exact


def test_distinct_words_exact_when_few(spark):
    log = make_log(spark, [("", "a b c"), ("", "A ... b"), ("", ""), ("", None)])
    assert text.distinct_words_estimate(log) == 4.0


def test_top_words_keeps_ties_at_the_cut(spark):
    counts = spark.createDataFrame(
        [("a", 5), ("b", 4), ("c", 4), ("d", 3), ("e", 3), ("f", 3), ("g", 1)], "word string, count bigint"
    )
    got = sorted(tuple(r) for r in top_with_ties(counts, "count", 4).select("word", "count", "rank").collect())
    assert got == [("a", 5, 1), ("b", 4, 2), ("c", 4, 2), ("d", 3, 4), ("e", 3, 4), ("f", 3, 4)]
    assert top_with_ties(counts, "count", 1).count() == 1
    assert top_with_ties(counts, "count", 100).count() == 7


def test_publish_laws(spark):
    log = read_named_log(spark, data_dir("odd"), "text_lines")
    out = publishing.publish(log, 5).cache()
    distinct_records = log.select("partition", "offset").distinct().count()
    assert out.count() == distinct_records
    assert out.where((F.col("partition") < 0) | (F.col("partition") >= 5)).count() == 0
    per_key = out.where(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    dense = out.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count(F.lit(1)).alias("n"))
    assert dense.where("lo != 0 OR hi != n - 1").count() == 0
    assert out.groupBy("partition", "offset").count().where("count > 1").count() == 0
    # Brute force: within a partition, each key's records keep their source order.
    pairs = out.where(F.col("key").isNotNull()).select("key", "partition", "offset", "source_partition", "source_offset")
    ranked = pairs.selectExpr(
        "key",
        "row_number() OVER (PARTITION BY key ORDER BY offset) AS by_new",
        "row_number() OVER (PARTITION BY key ORDER BY source_partition, source_offset) AS by_source",
        "offset",
        "source_partition",
        "source_offset",
    )
    assert ranked.where("by_new != by_source").count() == 0
    out.unpersist()


def test_user_fold_equals_built_in_balances(spark):
    for dataset in ["sf0.001", "odd"]:
        log = read_named_log(spark, data_dir(dataset), "bank_transactions")
        assert spark_rows(ledger.folded_balances(log)) == spark_rows(ledger.balances(log))


def test_stage_metrics_laws(spark):
    log = read_named_log(spark, data_dir("odd"), "colour_votes")
    stages = colours.run_colour_job(log, *(f"{spark.sparkContext.getCheckpointDir()}/stage-test/{n}" for n in ("v", "c")))
    assert stages["read"] == stages["invalid"] + stages["no_comma"] + stages["parsed"]
    assert stages["parsed"] == stages["clean"] + stages["other_colour"]
    assert stages["clean"] == colours.vote_log(log).count()
    assert stages["read"] == log.select("partition", "offset").distinct().count()


def test_blocked_scan_equals_one_window(spark):
    """Tiny blocks force many blocks per key; results equal a plain window per key."""
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), (F.col("id") % 17).cast("string"))).alias("key"),
        (F.col("id") % 4).cast("int").alias("partition"),
        F.col("id").alias("offset"),
        ((F.col("id") * 7919) % 101 - 50).alias("v"),
    )
    rows = rows.unionByName(rows.where(F.col("id") % 10 == 0))  # copies
    got = running_aggregates(
        rows,
        keys=["key"],
        order=["partition", "offset"],
        split_on="offset",
        measures=[
            Running("n", "count"),
            Running("s", "sum", "v"),
            Running("m", "max", "v", inclusive=False),
            Running("lo", "min", "v"),
        ],
        block_offsets=37,
        distinct=True,
    ).select("key", "partition", "offset", "n", "s", "m", "lo")
    distinct = rows.distinct()
    expected = distinct.selectExpr(
        "key",
        "partition",
        "offset",
        "count(1) OVER (PARTITION BY key ORDER BY partition, offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n",
        "sum(v) OVER (PARTITION BY key ORDER BY partition, offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s",
        "max(v) OVER (PARTITION BY key ORDER BY partition, offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m",
        "min(v) OVER (PARTITION BY key ORDER BY partition, offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lo",
    )
    assert spark_rows(got) == spark_rows(expected)


def test_cutting_busy_keys_alone_changes_nothing(spark):
    """Whichever keys are cut into blocks, maxima equal a plain window per key, and copies count once."""
    rows = spark.range(0, 2000).select(
        F.concat(F.lit("k"), (F.col("id") % 5 * (F.col("id") % 2)).cast("string")).alias("key"),
        F.when(F.col("id") % 50 != 7, F.col("id")).alias("at"),
        F.when(F.col("id") % 3 == 0, (F.col("id") * 7919) % 101 - 50).alias("v"),
    )
    rows = rows.unionByName(rows.where("at % 10 = 0"))  # copies
    expected = spark_rows(rows.where("at is not null").distinct().selectExpr(
        "key", "at", "v", "max(v) OVER (PARTITION BY key ORDER BY at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m",
        "min(v) OVER (PARTITION BY key ORDER BY at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lo",
    ))
    measures = [Running("m", "max", "v"), Running("lo", "min", "v", inclusive=False)]
    for busy in (None, [], ["k0"], ["k0", "k1", "k3"]):
        got = running_aggregates(rows, ["key"], ["at"], "at", measures, block_offsets=37, distinct=True, busy=busy)
        assert spark_rows(got.select("key", "at", "v", "m", "lo")) == expected


def test_busy_keys_are_few(spark, monkeypatch):
    monkeypatch.setattr(scan, "BUSY_ROWS", 3)
    monkeypatch.setattr(scan, "MOST_BUSY_KEYS", 2)
    keys = [None] * 9 + ["a"] * 3 + ["b"] * 4 + ["c"] * 6 + [""] * 5
    assert scan.busy_keys(spark.createDataFrame([(key,) for key in keys], "key string")) == ["c", ""]


def test_odd_transactions_meet_the_latest_state(spark, monkeypatch):
    """Copies go, other records that repeat an offset stay, and unusable states hide older ones."""
    def paid(n, second=1):
        return f'{{"amount":{n},"time":"2020-01-01T00:00:0{second}Z"}}'

    def held(n):
        return f'{{"count":1,"balance":{n},"time":"2020-01-01T00:00:00Z"}}'

    hour = 3_600_000
    # Made-up records; the second pair has one offset but different values.
    log = make_log(spark, [
        ("a", paid(1), 5, 0, 0), ("a", paid(1), 5, 0, 0), ("a", paid(2), 5 * hour, 0, 1), ("a", paid(2, 2), 5 * hour, 0, 1),
        ("a", paid(3), 9 * hour, 0, 2), ("", paid(4), 7, 0, 3), (None, paid(5), 7, 0, 4), ("b", None, 7, 0, 5), ("b", "", 7, 0, 6),
    ])
    changelog = make_log(spark, [("a", held(10), 5), ("a", held(10), 5, 0, 0), ("a", None, 8 * hour), ("", held(20), 8), (None, held(30), 1)])
    expected = {(0, 1, 10): 1, (1, 2, 10): 2, (2, 3, None): 1, (3, 4, None): 1}
    for busy_rows in (0, 100):
        monkeypatch.setattr(scan, "BUSY_ROWS", busy_rows)
        got = account_history.transactions_with_balance(log, changelog).select("offset", "amount", "stored_balance")
        assert spark_rows(got) == expected


def test_restarting_twice_counts_nothing_twice(spark):
    """Each run starts at the positions that the one before left with its balances."""
    import tempfile

    log = read_named_log(spark, data_dir("sf0.001"), "bank_transactions")
    changelog = read_named_log(spark, data_dir("sf0.001"), "store_changelog")
    commits = read_commits(spark, table_path(data_dir("sf0.001"), "consumer_offsets"))
    out = tempfile.mkdtemp(prefix="restart-out-") + "/job"
    expected = spark_rows(ledger.bank_balance_from_changelog_job(spark, data_dir("sf0.001")))
    ends = log.groupBy("partition").agg(F.max("offset").alias("last"))
    part = log.join(F.broadcast(ends), "partition").where("offset <= last * 0.9").select(*log.columns)
    for landed in (part, log, log):
        store = ledger.continue_balances(changelog, landed, commits, out)
    assert spark_rows(ledger.balance_text(store.read()).select("key", "count", "balance", "time", "value")) == expected
    positions = {partition: position for topic, partition, position in store.note() if topic == "ledger-transactions"}
    assert positions == {row["partition"]: row["last"] + 1 for row in ends.collect()}


def test_running_balances_beyond_64_bits(spark):
    """A balance is null while it needs more than 64 bits; other accounts and later updates are unaffected."""
    big = 2**62
    amounts = [("a", big), ("b", 1), ("a", big), ("a", -big), ("a", -big), ("a", -5), ("b", 2)]
    log = make_log(spark, [(k, '{"amount":%d,"time":"2025-01-01T00:00:00Z"}' % n) for k, n in amounts])
    found = {row["offset"]: row["balance"] for row in ledger.running_balances(log).collect()}
    assert found == {0: big, 1: 1, 2: None, 3: big, 4: 0, 5: -5, 6: 3}


def test_store_as_of_a_time(spark):
    """At each time the history gives what compacting the records up to then gives."""
    from keyedlog.operators.changelog import restore_table
    from keyedlog.plans.account_history import store_as_of, store_history

    log = read_named_log(spark, data_dir("sf0.001"), "store_changelog")
    history = store_history(log).cache()
    for days in (0, 3, 11, 40):
        at = F.lit("2025-03-01").cast("timestamp") + F.make_dt_interval(F.lit(days))
        expected = restore_table(log.where(F.col("timestamp") <= at), ("timestamp", "partition", "offset"))
        assert spark_rows(store_as_of(history, at)) == spark_rows(expected.select("key", "value"))


def test_folds_with_a_merge_equal_those_without(spark):
    from keyedlog.operators.fold import fold_by_key

    log = spark.range(3000).selectExpr("if(id % 3 = 0, 'hot', cast(id % 50 as string)) key", "cast(id % 4 as int) partition", "id as offset")
    # The order matters to this fold: it joins the last digits of the offsets.
    how = {
        "key": "key", "order": ["partition", "offset"], "initial": str, "step": lambda acc, row: acc + str(row["offset"] % 10),
        "finish": lambda key, acc: (key, acc), "schema": "key string, digits string",
    }
    plain = spark_rows(fold_by_key(log, **how))
    assert spark_rows(fold_by_key(log, **how, merge=lambda a, b: a + b, block_offsets=100)) == plain


def test_compacting_the_balance_changelog_gives_final_balances(spark):
    from keyedlog.operators.changelog import latest_per_key

    for dataset in ["sf0.01", "odd"]:
        log = read_named_log(spark, data_dir(dataset), "bank_transactions")
        changelog = ledger.running_balances(log).select("key", "value", "partition", "offset")
        compacted = latest_per_key(changelog).select("key", "value")
        assert spark_rows(compacted) == spark_rows(ledger.balances(log).select("key", "value"))


def test_hot_keys_ties_null_keys_and_copies(spark):
    from keyedlog.plans.consumers import hot_keys

    # Made-up records: key 'a' three times (one landed twice), 'b' and null twice each, 'c' once.
    rows = [("a", 0), ("a", 1), ("a", 2), ("a", 2), ("b", 3), ("b", 4), (None, 5), (None, 6), ("c", 7)]
    log = spark.createDataFrame([("t", 0, o, k) for k, o in rows], "topic string, partition int, offset bigint, key string")
    got = sorted(
        ((r["key"] or ""), r["records"], round(r["share"], 4), r["rank"]) for r in hot_keys(log, k=2).collect()
    )
    assert got == [("", 2, 0.25, 2), ("a", 3, 0.375, 1), ("b", 2, 0.25, 2)]


def test_sized_broadcast_falls_back_above_limit(spark):
    import contextlib
    import io

    from keyedlog.operators.records import sized_broadcast

    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(100).withColumnRenamed("id", "k")
    probe = spark.range(1000).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = []
        for side in (sized_broadcast(small, max_rows=50), sized_broadcast(big, max_rows=50)):
            out = io.StringIO()
            with contextlib.redirect_stdout(out):
                probe.join(side, "k").explain()
            plans.append(out.getvalue())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plans[0]
    assert "BroadcastHashJoin" not in plans[1]
