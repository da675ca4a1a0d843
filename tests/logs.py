"""Building small keyed logs inside tests."""

from __future__ import annotations

import datetime as dt

from keyedlog.sources.logs import BINARY_LOG, STRING_LOG

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at_ms(ms: int) -> dt.datetime:
    """A UTC instant ``ms`` milliseconds after the epoch."""
    return EPOCH + dt.timedelta(milliseconds=ms)


def make_log(spark, records, topic="t", binary=False, partition=0, first_offset=0):
    """A log frame from (key, value) or (key, value, ms) or (key, value, ms, partition, offset) tuples.

    Offsets count from ``first_offset`` in list order unless given; the default time is 9999 ms.
    """
    rows = []
    for i, rec in enumerate(records):
        key, value = rec[0], rec[1]
        ms = rec[2] if len(rec) > 2 else 9999
        part = rec[3] if len(rec) > 3 else partition
        offset = rec[4] if len(rec) > 4 else first_offset + i
        rows.append((key, value, topic, part, offset, at_ms(ms)))
    return spark.createDataFrame(rows, BINARY_LOG if binary else STRING_LOG)


def be8(n: int) -> bytes:
    """An integer as 8 big-endian two's complement bytes."""
    return n.to_bytes(8, "big", signed=True)
