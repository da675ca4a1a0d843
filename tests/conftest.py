"""Shared fixtures: a local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from keyedlog.session import build_session

TABLES = [
    "text_lines",
    "colour_votes",
    "bank_transactions",
    "number_readings",
    "store_changelog",
    "initial_maxima",
    "consumer_offsets",
    "mirrored_readings",
]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "keyedlog-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false", "spark.sql.ansi.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyedlog-tests-"))
    yield session
    session.stop()


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per landed table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def normal(value):
    """A value in a form both engines agree on: instants as epoch microseconds."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return delta // dt.timedelta(microseconds=1)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(normal(v) for v in row) for row in cur.fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    """The Spark result equals the DuckDB result as a multiset, columns by name and order."""
    names, expected = duck_rows(con, sql)
    assert df.columns == names
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
