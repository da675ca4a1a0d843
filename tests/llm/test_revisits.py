"""Revisits against a plain search of each one's latest earlier response."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from keyedlog.llm import revisits

SCHEMA = "record_id long, url string, time timestamp, status int, headers map<string,string>, body string, page string"


def test_revisits_equal_a_plain_search(spark):
    # Made-up captures of a few URLs over three days, many at the same minute.
    rnd = random.Random(6)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(600):
        status = rnd.choice([200, 304, 304, 404])
        headers = {"etag": rnd.choice(['"a"', 'W/"a"', '"b"']), "date": str(i), "content-length": str(i)}
        if rnd.random() < 0.3:
            headers.pop("etag")
        url = rnd.choice(["http://x.org/a?b=1&a=2#t", "https://www.X.org:443/a/?a=2&utm_source=f&b=1", "http://x.org/c"])
        rows.append((i, url, start + dt.timedelta(minutes=rnd.randrange(4000)), status, headers, f"body {i}" if status == 200 else None, "c"))
    found = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {r[0] for r in rows if r[3] == 304}
    for i, url, time, status, headers, *_ in rows:
        if status != 304:
            continue
        same = [r for r in rows if r[3] == 200 and r[1].endswith("/c") == url.endswith("/c") and r[2] < time]
        last = max(same, key=lambda r: (r[2], r[0]), default=None)
        row = found[i]
        if last is None:
            assert (row.state, row.refers_to, row.body) == ("missing", None, None)
            continue
        tags = [h.get("etag", "").removeprefix("W/") for h in (headers, last[4])]
        state = "changed" if all(tags) and tags[0] != tags[1] else "resolved"
        assert (row.state, row.refers_to) == (state, last[0])
        if state == "resolved":
            assert row.body == last[5] and row.headers == last[4] | {k: v for k, v in headers.items() if k != "content-length"}


def test_odd_rows(spark):
    now = dt.datetime(2025, 1, 1)
    later = now + dt.timedelta(seconds=1)
    rows = [
        (1, "http://a/", now, 200, None, "x", "c"), (1, "http://a/", now, 200, None, "x", "c"), (2, "http://a", later, 304, None, None, "c"),
        (2, "http://a", later, 304, None, None, "c"), (3, None, later, 304, {}, None, "c"), (4, "http://a", None, 304, {}, None, "c"), (None, "http://a", later, 304, {}, None, "c"),
    ]
    found = revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.record_id or 0, r.state, r.body) for r in found if r.body) == [(0, "resolved", "x"), (2, "resolved", "x"), (2, "resolved", "x")]
    assert sorted(r.record_id for r in found if r.state == "missing") == [3, 4]
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize(("url", "key"), [("HTTP://www.A.com:80/x/#y", "a.com/x"), ("a.com/x?b&a&utm_x=1", "a.com/x?a&b"), ("", "")])
def test_canonical_url(spark, url, key):
    row = spark.createDataFrame([(url,)], "url string").select(revisits.canonical_url(revisits.F.col("url")).alias("k")).first()
    assert row.k == key
