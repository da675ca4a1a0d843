"""Transactions that look right at first sight, made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyedlog.functions.transactions import classify_transactions, wrap_int32
from keyedlog.plans import ledger
from keyedlog.streaming.runner import await_done

SCHEMA = "key string, value string, topic string, partition int, offset long, timestamp timestamp"
GOOD = '{"name":"a","amount":%s,"time":"2025-01-01T00:00:00Z"}'


def log(spark, values, key="a"):
    rows = [(key if isinstance(key, str) else key[i], v, "t", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(
    ("value", "reason"),
    [
        (GOOD % 1, None), (f" {GOOD % 1}\n", None), (GOOD % 1 + " x }", "bad_json"), (GOOD % 1 + GOOD % 2, "bad_json"),
        (GOOD % 1 + "," + GOOD % 2, "bad_json"), ((GOOD % 1).replace("Z", "Z\\n"), "bad_time"),
    ],
)
def test_reasons(spark, value, reason):
    assert classify_transactions(log(spark, [value])).first()["reason"] == reason


@pytest.mark.parametrize(
    ("amount", "expected"),
    [('"12d"', 0), ('"0x1p3"', 0), ('"12"', 12), ('"-12.9"', -12), ("12.7", 12), ("-3.9", -3), ("true", 1), ("false", 0), ("null", 0), ('"NaN"', 0), ("{}", 0), ('"9007199254740993.5"', 9007199254740993), ("9223372036854775807", 2**63 - 1), ('"1e2"', 100)],
)
def test_amounts(spark, amount, expected):
    assert classify_transactions(log(spark, [GOOD % amount])).first()["amount"] == expected


def test_large_amounts_stay_with_their_account(spark):
    large = GOOD % (2**63 - 1)
    rows = log(spark, [large, large, GOOD % 5], ["a", "a", "b"])
    assert {r["key"]: r["balance"] for r in ledger.balances(rows).collect()} == {"a": None, "b": 5}
    assert {r["key"]: r["balance"] for r in ledger.balances_int32(rows).collect()} == {"a": -2, "b": 5}
    assert spark.range(1).select(wrap_int32(F.lit(2**63 - 1))).first()[0] == -1


def test_a_failing_stream_stops_its_siblings(spark, tmp_path):
    def fail(batch, number):
        raise ValueError("made to fail")

    source = spark.readStream.format("rate").load()
    going = source.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "a")).start()
    failing = source.writeStream.foreachBatch(fail).option("checkpointLocation", str(tmp_path / "b")).start()
    with pytest.raises(Exception, match="made to fail"):
        await_done(going, failing)
    assert not going.isActive
