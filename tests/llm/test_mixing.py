"""Mixing to target weights: targets by repeated sharing, exact totals, unbiased copies, odd rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from keyedlog.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target string, copy string"


def targets_by_sharing(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight; what exceeds a limit is shared again until none does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        found = {s: 3 * sizes[s] if s in full else left * weight[s] / total for s in names}
        over = {s for s in names if s not in full and found[s] > 3 * sizes[s]}
        if not over:
            return found
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 500, "é": 20, "z": 3, None: 7}, {"x": 5}, {"a": 0, "b": 9}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert found == pytest.approx(targets_by_sharing(sizes))


def made_up_docs(spark, n=3000):
    rnd = np.random.default_rng(2)
    rows = []
    for i in range(n):
        words = int(rnd.lognormal(3, 1))
        source = ["a", "b", "c", "d", None][min(4, int(rnd.exponential(1.2)))]
        rows.append((i, "w " * words, source, "x", "y", "z"))
    rows += [(1, None, "a", "x", "y", "z"), (None, " \n", None, "x", "y", "z"), (5, "same row", "b", "x", "y", "z"), (5, "same row", "b", "x", "y", "z")]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_sources_meet_their_targets_in_every_block_size(spark, monkeypatch):
    docs, rows = made_up_docs(spark)
    found = mixing.mixed(docs).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 50)
    for result in (found, mixing.mixed(docs).collect()):
        taken, largest, target = defaultdict(int), defaultdict(int), {}
        for r in result:
            taken[r.source] += r.taken
            largest[r.source] = max(largest[r.source], r.size)
            target[r.source] = r.target
            assert r.taken <= 3 * r.size
        for source in target:
            assert abs(taken[source] - target[source]) <= largest[source]
    again = mixing.mixed(docs).collect()
    assert sorted(map(str, again)) == sorted(map(str, result))
    copies = sum(r.copies for r in again)
    mix = mixing.mix_documents(docs)
    assert mix.columns == docs.columns and mix.count() == copies


def test_expected_copies_stay_what_they_were():
    rnd = np.random.default_rng(1)
    frame = pd.DataFrame({"part": [0.3, 0.5, 0.9, 0.25], "size": [10, 40, 20, 7], "doc_id": range(4), "text_key": 0, "copy": 1})
    total = np.zeros(4)
    for _ in range(6000):
        total += mixing.settle(frame.assign(draw=rnd.random(4))).sort_values("doc_id")["part"].to_numpy()
    assert total / 6000 == pytest.approx(frame["part"].to_numpy(), abs=0.03)


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mixed(docs).count() == 0
    assert mixing.mix_documents(docs).count() == 0


def test_columns_of_the_documents_stay(spark):
    rows = [(i, "word " * (i % 9 + 1), f"s{i % 2}", i, "own") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long, of_id string")
    mix = mixing.mix_documents(docs)
    assert mix.columns == docs.columns
    assert {tuple(row) for row in mix.collect()} <= set(rows)
