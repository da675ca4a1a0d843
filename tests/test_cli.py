"""The command line writes each job's outputs under the output folder."""

from __future__ import annotations

import tempfile
import time
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedlog.cli import run
from keyedlog.plans import ledger, text
from keyedlog.plans.strict import UnusableRecordError, run_strictly
from keyedlog.sources.logs import read_named_log
from keyedlog.sources.logs import decode_envelope
from keyedlog.streaming.jobs import start_job
from keyedlog.streaming.runner import RunDirs, await_done
from keyedlog.streaming.text import word_counts
from tests.conftest import data_dir, spark_rows
from tests.logs import be8, make_log


def test_cli_writes_outputs(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/out"
    tables = data_dir("sf0.001")
    run(spark, "bank_balance", tables, f"{out}/ledger")
    log = read_named_log(spark, tables, "bank_transactions")
    assert spark_rows(spark.read.parquet(f"{out}/ledger/balances")) == spark_rows(ledger.balances(log))
    assert spark_rows(spark.read.parquet(f"{out}/ledger/rejects")) == spark_rows(ledger.transaction_rejects(log))
    run(spark, "word_count", tables, f"{out}/words")
    lines = read_named_log(spark, tables, "text_lines")
    assert spark_rows(spark.read.parquet(f"{out}/words")) == spark_rows(text.word_counts(lines))
    run(spark, "publish_records", tables, f"{out}/published")
    published = spark.read.parquet(f"{out}/published")
    assert published.count() == lines.select("partition", "offset").distinct().count()


def test_colour_job_never_overwrites(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/colours"
    run(spark, "colour_counts", data_dir("sf0.001"), out)
    before = spark_rows(spark.read.parquet(f"{out}/votes"))
    with pytest.raises(AnalysisException):
        run(spark, "colour_counts", data_dir("sf0.001"), out)
    assert spark_rows(spark.read.parquet(f"{out}/votes")) == before


def test_strict_job_stops_at_the_first_unusable_record(spark):
    tables, out = tempfile.mkdtemp(prefix="strict-"), tempfile.mkdtemp(prefix="cli-")
    lines = [(None, "a b", 0, 0, 0), (None, "b", 0, 0, 2), (None, None, 0, 0, 5), (None, "never", 0, 0, 6), (None, "c", 0, 1, 0)]
    make_log(spark, lines, topic="words").write.parquet(f"{tables}/text_lines.parquet")
    with pytest.raises(UnusableRecordError, match="words, partition 0, offset 5: null_value"):
        run_strictly(spark, "word_count", tables, f"{out}/words")
    assert spark_rows(spark.read.parquet(f"{out}/words")) == Counter([("a", 1), ("b", 2), ("c", 1)])


def test_stream_runs_until_stopped_and_continues(spark):
    """Two queries that run side by side, one on the other's output, and a second run over the same folders."""
    landing, run_dirs = tempfile.mkdtemp(prefix="landing-"), RunDirs(tempfile.mkdtemp(prefix="run-"))
    make_log(spark, [(None, "a b"), (None, "b")]).write.mode("append").parquet(landing)
    queries = start_job(spark, "word_count", landing, run_dirs, {"processingTime": "1 second"})
    try:
        deadline = time.time() + 120
        while time.time() < deadline and not word_counts(spark, run_dirs).versions():
            assert not any(query.exception() for query in queries)
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()
    make_log(spark, [(None, "a b"), (None, "b"), (None, "c")]).write.mode("append").parquet(landing)
    await_done(*start_job(spark, "word_count", landing, run_dirs))
    assert spark_rows(word_counts(spark, run_dirs).read()) == Counter([("a", 1), ("b", 2), ("c", 1)])


def test_kafka_values_are_decoded(spark):
    raw = spark.createDataFrame([(b"k", be8(-7), "t", 0, 0), (None, b"odd", "t", 0, 1)], "key binary, value binary, topic string, partition int, offset bigint")
    raw = raw.withColumn("timestamp", F.timestamp_millis("offset"))
    values = {kind.typeName(): [row["value"] for row in decode_envelope(raw, kind).orderBy("offset").collect()] for kind in (T.LongType(), T.BinaryType())}
    assert values == {"long": [-7, None], "binary": [be8(-7), b"odd"]}
    assert decode_envelope(raw.where("offset = 1")).first()["value"] == "odd"


def test_block_size_setting_changes_nothing(spark):
    """The setting reaches the plan and leaves the result as it is."""
    log = read_named_log(spark, data_dir("sf0.001"), "bank_transactions")
    expected = spark_rows(ledger.running_balances(log))
    spark.conf.set("keyedlog.scan.blockOffsets", "7")
    try:
        found = ledger.running_balances(log)
        assert "div 7" in found._jdf.queryExecution().toString()
        assert spark_rows(found) == expected
    finally:
        spark.conf.unset("keyedlog.scan.blockOffsets")
