"""Plan shape: work stays in the JVM, scans are pruned, nothing funnels through one task."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from keyedlog.plans import account_history, ledger, text
from keyedlog.streaming import sessions
from tests.conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture
def static_plans(spark):
    """Plans as they would run on large inputs: no runtime re-planning, no automatic broadcasts."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_scan_reads_only_needed_columns(spark, static_plans):
    plan = plan_of(text.word_count_job(spark, data_dir("sf0.01")))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<value:string,topic:string,partition:int,offset:bigint>"}


@pytest.mark.parametrize(("lookup", "keys"), [(ledger.balance_lookup_job, ["acct-00-hq0001", ""]), (text.word_count_lookup_job, ["drur"])])
def test_lookups_read_the_buckets_of_their_keys(spark, static_plans, lookup, keys):
    """Neither the log nor the rest of the store is read, and the store's rows aren't shuffled before they are filtered."""
    found = lookup(spark, data_dir("sf0.01"), keys)
    buckets = {re.search(r"/layers/.*/table_bucket=(\d+)/", file)[1] for file in found.inputFiles()}
    assert 1 <= len(buckets) <= len(keys)
    assert re.search(r"BroadcastHashJoin LeftSemi", plan_of(found))


def test_blocked_scan_shuffles_rows_once(spark, static_plans):
    """Rows are hashed on (key, partition, block) once; the block totals reuse that shuffle.

    The other two exchanges move block rows only: one to prefix-sum per key, one
    to line the prefixes up with the rows for the join.
    """
    plan = plan_of(ledger.bank_balance_per_record_job(spark, data_dir("sf0.01")))
    blocked = re.findall(
        r"\((\d+)\) Exchange\n(?:Input[^\n]*\n)?Arguments: hashpartitioning\(key#\d+, partition#\d+, _block#\d+L, \d+\)", plan
    )
    reused = re.findall(r"ReusedExchange \[Reuses operator id: (\d+)\]", plan)
    assert len(reused) == 1 and reused[0] in blocked
    assert len(re.findall(r"\(\d+\) Exchange\n", plan)) == 3
    assert len(re.findall(r"\(\d+\) Window\n", plan)) == 2  # one over the rows, one over block totals


def test_transactions_meet_balances_as_narrow_rows(spark, static_plans):
    """The logs' JSON values are decoded where they are read: no shuffle carries them."""
    plan = plan_of(account_history.transactions_with_balance_job(spark, data_dir("sf0.01")))
    shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert shuffled and not any("value#" in columns for columns in shuffled)


def test_readings_are_combined_before_they_are_shuffled(spark, static_plans):
    """Sessions are joined from few intervals per key, which move once for each step and need no block totals."""
    # Made-up readings of one key, a second apart.
    readings_ = spark.range(100_000).select(
        F.lit("a").alias("key"), F.timestamp_seconds("id").alias("session_start"), F.timestamp_seconds("id").alias("session_end"),
        F.lit(1).cast("long").alias("readings"), F.col("id").alias("value"),
    )
    plan = plan_of(sessions.join_sessions(readings_))
    assert len(re.findall(r"\(\d+\) Exchange\n", plan)) <= 4
    assert "Join" not in plan


def test_token_counts_shuffle_texts(spark, static_plans):
    """Texts and the totals of blocks are shuffled, never a row for each token."""
    plan = plan_of(text.word_count_per_record_job(spark, data_dir("sf0.01")))
    shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert any("text#" in columns for columns in shuffled)
    assert not any("pos#" in columns for columns in shuffled)
    assert "Join" not in plan
