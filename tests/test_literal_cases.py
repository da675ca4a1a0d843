"""Small literal cases: token rules, votes, transactions, codecs and the keyed maximum."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from keyedlog.functions.text import lower_case, tokenize
from keyedlog.functions.times import millis_to_text
from keyedlog.plans import colours, ledger, text
from tests.logs import make_log


def tokens_of(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r["t"] for r in df.select(tokenize(F.col("v")).alias("t")).collect()]


def test_token_rules(spark):
    cases = {
        "very long string line": ["very", "long", "string", "line"],
        "very long string line   ": ["very", "long", "string", "line"],
        " a b": ["", "a", "b"],
        "": [""],
        "...": [],
        "don't": ["don", "t"],
        "a_b 42": ["a_b", "42"],
        "café au lait": ["caf", "au", "lait"],
        "été": ["", "t"],
        "\t  tab\tand  runs  ": ["", "tab", "and", "runs"],
    }
    assert tokens_of(spark, list(cases)) == list(cases.values())


def test_lower_case_is_locale_free_full_mapping(spark):
    df = spark.createDataFrame([("İstanbul",), ("ΣΑΣ",), ("K",)], "v string")
    got = [r[0] for r in df.select(lower_case(F.col("v"))).collect()]
    assert got == ["i̇stanbul", "σας", "k"]
    assert tokens_of(spark, got[:1]) == [["i", "stanbul"]]


def test_pipe_keeps_empty_key(spark):
    log = make_log(spark, [("", "olololo asdasd"), ("", "olololo asdasd")])
    log = log.unionByName(log)  # a landed copy of both records
    rows = text.pipe(log).collect()
    assert sorted((r["key"], r["value"], r["offset"]) for r in rows) == [("", "olololo asdasd", 0), ("", "olololo asdasd", 1)]


def test_line_split_keeps_key_case_and_order(spark):
    log = make_log(spark, [("", "very long string line"), ("k", "Very  Long   "), (None, None)])
    rows = text.line_tokens(log).orderBy("offset", "pos").collect()
    assert [(r["key"], r["token"], r["pos"]) for r in rows] == [
        ("", "very", 0), ("", "long", 1), ("", "string", 2), ("", "line", 3), ("k", "Very", 0), ("k", "Long", 1)
    ]


def test_word_count_and_per_record_changelog(spark):
    log = make_log(spark, [("", "streams is amazing"), ("", "kafka streams"), ("", "kafka")])
    counts = {r["word"]: r["count"] for r in text.word_counts(log).collect()}
    assert counts == {"streams": 2, "kafka": 2, "is": 1, "amazing": 1}
    updates = text.word_count_per_record(log.unionByName(log)).orderBy("offset", "pos").collect()
    assert [(r["word"], r["count"]) for r in updates] == [
        ("streams", 1), ("is", 1), ("amazing", 1), ("kafka", 1), ("streams", 2), ("kafka", 2)
    ]


@pytest.mark.parametrize("block", [1, 3, 1 << 12])
def test_tokens_are_counted_across_blocks(spark, monkeypatch, block):
    """Copies count once; another text at the same offset adds the tokens that differ there."""
    monkeypatch.setattr(text, "TOKEN_BLOCK_OFFSETS", block)
    # Made-up texts: (text, partition, offset).
    texts = [("a b a", 0, 0), ("a b a", 0, 0), ("a c", 0, 1), ("A d", 0, 1), ("", 0, 2), (" ", 0, 3), (None, 0, 4), ("...b a", 0, 9), ("a", 1, 0), ("a", 1, 5)]
    log = make_log(spark, [(None, value, 5, partition, offset) for value, partition, offset in texts])
    got = sorted(tuple(row) for row in text.word_count_per_record(log).select("word", "count", "partition", "offset", "pos").collect())
    assert got == [
        ("", 1, 0, 2, 0), ("", 2, 0, 9, 0),
        ("a", 1, 0, 0, 0), ("a", 2, 0, 0, 2), ("a", 3, 0, 1, 0), ("a", 4, 0, 9, 2), ("a", 5, 1, 0, 0), ("a", 6, 1, 5, 0),
        ("b", 1, 0, 0, 1), ("b", 2, 0, 9, 1), ("c", 1, 0, 1, 1), ("d", 1, 0, 1, 1),
    ]


def test_votes(spark):
    # Made-up votes for the test, including deliberately malformed ones.
    values = ["c,red", "c,green", "a,blue", "b,green", "Bob,RED", "a,blue,extra", ",red", "nocomma",
              "a,yellow", "a, red", "a,,red", "a,", ",", None]
    log = make_log(spark, [("", v) for v in values])
    side = [(r["user"], r["colour"]) for r in colours.vote_log(log).orderBy("offset").collect()]
    assert side == [("c", "red"), ("c", "green"), ("a", "blue"), ("b", "green"), ("bob", "red"), ("a", "blue"), ("", "red")]
    counts = {r["colour"]: r["count"] for r in colours.colour_counts(log).collect()}
    assert counts == {"red": 3, "green": 2, "blue": 2}
    rejects = {r["value"]: r["reason"] for r in colours.vote_rejects(log).collect()}
    assert rejects == {"a,": "no_colour_field", ",": "no_colour_field", None: "null_value"}
    latest = {r["colour"]: r["count"] for r in colours.latest_vote_counts(log).collect()}
    assert latest == {"green": 2, "blue": 1, "red": 2}


# Made-up transactions for the test, including deliberately malformed JSON and times.
TRANSACTIONS = [
    ("john", '{"name":"john","amount":10,"time":"2024-01-01T00:00:02Z"}'),
    ("john", '{"name":"john","amount":5,"time":"2024-01-01T00:00:01Z"}'),
    ("john", '{"name":"alice","amount":-20,"time":"2024-01-01T00:00:03.100999Z"}'),
    ("alice", '{"name":"alice","amount":12.7,"time":"1969-12-31T00:00:00Z"}'),
    ("alice", '{"name":"alice","amount":"12","time":"2024-01-01T00:00:00Z"}'),
    ("alice", '{"name":"alice","amount":null,"time":"2024-01-01T00:00:00Z"}'),
    ("bob", "{x"),
    ("bob", "{}"),
    ("bob", '{"amount":1,"time":"2024-01-01"}'),
    ("bob", '{"amount":1}'),
    ("bob", '{"amount":1,"time":"2024-01-01T00:00:00+00:00"}'),
    ("bob", "[]"),
    (None, '{"amount":1,"time":"2024-01-01T00:00:00Z"}'),
    ("bob", None),
]


def test_balances_per_record_and_final(spark):
    log = make_log(spark, TRANSACTIONS)
    per_record = [(r["key"], r["value"]) for r in ledger.running_balances(log).orderBy("offset").collect()]
    assert per_record == [
        ("john", '{"count":1,"balance":10,"time":"2024-01-01T00:00:02Z"}'),
        ("john", '{"count":2,"balance":15,"time":"2024-01-01T00:00:02Z"}'),
        ("john", '{"count":3,"balance":-5,"time":"2024-01-01T00:00:03.100Z"}'),
        ("alice", '{"count":1,"balance":12,"time":"1970-01-01T00:00:00Z"}'),
        ("alice", '{"count":2,"balance":24,"time":"2024-01-01T00:00:00Z"}'),
        ("alice", '{"count":3,"balance":24,"time":"2024-01-01T00:00:00Z"}'),
    ]
    final = {r["key"]: r["value"] for r in ledger.balances(log).collect()}
    assert final == {"john": per_record[2][1], "alice": per_record[5][1]}
    reasons = [r["reason"] for r in ledger.transaction_rejects(log).orderBy("offset").collect()]
    assert reasons == ["bad_json", "missing_amount", "bad_time", "missing_time", "bad_time", "bad_json", "null_key", "null_value"]
    late = ledger.late_transactions(log).collect()
    assert [(r["key"], r["offset"], r["behind_ms"]) for r in late] == [("john", 1, 1000)]


def test_parsed_transaction_fields(spark):
    log = make_log(spark, TRANSACTIONS)
    rows = {r["offset"]: r for r in ledger.parse_transactions(log).collect()}
    assert [rows[i]["amount"] for i in range(6)] == [10, 5, -20, 12, 12, 0]
    assert rows[2]["name"] == "alice"
    assert rows[3]["time"].year == 1969


def test_int32_wraps_where_64_bit_does_not(spark):
    log = make_log(spark, [("k", '{"amount":2147483647,"time":"2024-01-01T00:00:00Z"}'), ("k", '{"amount":1,"time":"2024-01-01T00:00:00Z"}')])
    assert ledger.balances(log).first()["balance"] == 2147483648
    wrapped = ledger.balances_int32(log).first()
    assert (wrapped["count"], wrapped["balance"]) == (2, -2147483648)


def test_instant_text(spark):
    df = spark.createDataFrame([(0,), (1704067202000,), (1704067203100,), (86399999,)], "ms bigint")
    got = [r[0] for r in df.select(millis_to_text(F.col("ms"))).collect()]
    assert got == ["1970-01-01T00:00:00Z", "2024-01-01T00:00:02Z", "2024-01-01T00:00:03.100Z", "1970-01-01T23:59:59.999Z"]


def seeds(spark):
    return spark.createDataFrame([("a", 21)], "key string, value bigint")


def test_time_text_ignores_session_time_zone(spark):
    log = make_log(spark, TRANSACTIONS)
    utc = sorted((r["key"], r["value"]) for r in ledger.balances(log).collect())
    def instants():
        parsed = ledger.parse_transactions(log).select("offset", F.unix_millis("time").alias("ms"))
        return sorted((r["offset"], r["ms"]) for r in parsed.collect())

    utc_times = instants()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted((r["key"], r["value"]) for r in ledger.balances(log).collect())
        other_times = instants()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert other == utc
    assert other_times == utc_times


def test_resends_compare_nulls_and_skip_landed_copies(spark):
    # Made-up records (key, value, offset, second): sent three times, landed twice, null keys and values.
    rows = [("a", "x", 0, 1), ("a", "x", 2, 1), ("a", "x", 5, 1), ("a", "x", 5, 1), ("a", "x", 6, 2), ("b", "y", 7, 1), ("b", "y", 7, 1)]
    rows += [(None, "x", 8, 1), (None, "x", 9, 1), ("a", None, 10, 1), ("a", None, 11, 1), ("", None, 12, 1)]
    log = spark.createDataFrame(rows, "key string, value string, offset bigint, second bigint").selectExpr(
        "key", "value", "0 AS partition", "offset", "timestamp_seconds(second) AS timestamp"
    )
    found = ledger.producer_resends(log).select("offset", "first_offset").collect()
    assert sorted(map(tuple, found)) == [(2, 0), (5, 0), (9, 8), (11, 10)]


def test_statements_open_with_the_previous_closing_balance(spark):
    # Made-up transactions of one account, the earliest day arriving last.
    times = [("1970-01-02T00:00:00Z", 5), ("1970-01-02T23:59:59.999Z", 7), ("1969-12-31T23:59:59Z", -2)]
    rows = [("a", f'{{"amount":{n},"time":"{t}"}}', "t", 0, i) for i, (t, n) in enumerate(times)]
    log = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint")
    found = ledger.account_statements(log).orderBy("day").selectExpr("string(day)", "opening", "count", "total", "closing")
    assert [tuple(r) for r in found.collect()] == [("1969-12-31", 0, 1, -2, -2), ("1970-01-02", -2, 2, 12, 10)]


def test_refile_with_own_test_and_mapping(spark):
    # Made-up transactions: the second is filed under another account than it names.
    body = '{{"name":"{}","amount":{},"time":"2024-01-01T00:00:00Z"}}'
    rows = [("a", body.format("a", 5)), ("a", body.format("b", 7)), ("c", "no json")]
    log = spark.createDataFrame(
        [(k, v, "t", 0, i, None) for i, (k, v) in enumerate(rows)],
        "key string, value string, topic string, partition int, offset bigint, timestamp timestamp",
    )
    moved = ledger.refile_transactions(log).collect()
    assert [(r.key, r.filed_under, r.offset, r.value) for r in moved] == [("b", "a", 1, rows[1][1])]
    own = ledger.refile_transactions(log, F.col("amount") < 6, key=lambda k, v: F.upper(k), value=F.lit("x")).collect()
    assert [(r.key, r.filed_under, r.offset, r.value) for r in own] == [("A", "a", 0, "x")]
