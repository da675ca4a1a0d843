"""Top matches against all inner products."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from keyedlog.llm import top_matches


@pytest.mark.parametrize("block", [4096, 60])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(top_matches, "BLOCK", block)
    if block == 60:
        # More blocks of queries than are sent to all tasks.
        monkeypatch.setattr(top_matches, "QUERY_BLOCK", 7)
        monkeypatch.setattr(top_matches, "MOST_BLOCKS_SENT", 1)
        monkeypatch.setattr(top_matches, "BLOCKS_PER_TASK", 2)
    rnd = np.random.default_rng(1)
    rows = [(i, (rnd.normal(size=6) * (3 if i % 7 else 0.1)).tolist()) for i in range(400)]
    rows += [(10, rows[10][1]), (10, rows[11][1]), (900, rows[0][1]), (50, None), (100, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (150, [math.nan] * 6), (None, [1.0] * 6), (950, [math.inf] * 6)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    expected = Counter()
    for n, (q, v) in enumerate(usable):
        if q % 10 == 0:
            others = sorted((-sum(a * b for a, b in zip(v, w)), i) for m, (i, w) in enumerate(usable) if m != n)[:5]
            expected.update((q, rank, i, -s) for rank, (s, i) in enumerate(others, 1))
    import pyspark.sql.functions as F

    found = top_matches.top_matches(table, F.col("vec_id") % 10 == 0)
    assert Counter(map(tuple, found.collect())) == expected
    assert top_matches.top_matches(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert top_matches.top_matches(table.limit(1), F.lit(True)).count() == 0


def test_lists_of_evenly_spread_vectors_are_not_read_to_their_ends(monkeypatch):
    rnd = np.random.default_rng(6)
    vectors = np.floor(rnd.normal(size=(2000, 64)) * 1000)
    whole = vectors[:20] @ vectors.T
    compared, products = [], top_matches.products
    monkeypatch.setattr(top_matches, "products", lambda a, b: compared.append(len(a) * len(b)) or products(a, b))
    found = {row: at.tolist() for row, at, _ in top_matches.best_in_block(vectors[:20], vectors, np.arange(2000), 6)}
    assert found == {row: np.lexsort((np.arange(2000), -own))[:6].tolist() for row, own in enumerate(whole)}
    assert sum(compared) < whole.size / 4
