"""Benchmark leaks against a brute-force comparison of every window."""

from __future__ import annotations

import random
from collections import Counter

from keyedlog.llm import decontamination


def shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def test_leaks_equal_brute_force(spark):
    # Made-up items and documents; some documents quote an item with a few words changed.
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdefg") for _ in range(4))
    items = [[word() for _ in range(n)] for n in (7, 20, 20, 45, 80, 120)]
    items.append(["la"] * 30)
    docs = []
    for i in range(60):
        quote = items[i % len(items)][:]
        for _ in range(rnd.choice([0, 0, 1, 2, 4, 8])):
            quote[rnd.randrange(len(quote))] = word()
        docs.append([word() for _ in range(rnd.randrange(40))] + quote + [word() for _ in range(rnd.randrange(40))])
    docs += [[word() for _ in range(60)], items[3][:30], ["la"] * 200, ["la"] * 27]
    expected = set()
    for d, words in enumerate(docs):
        for i, item in enumerate(items):
            bag = shingles(item)
            for start in range(max(1, len(words) - len(item) + 1)):
                window = shingles(words[start : start + len(item)])
                if sum((bag & window).values()) >= 0.8 * sum((bag | window).values()):
                    expected.add((d, i))
    rows = [(d, " ".join(w).upper() + ".", "clash") for d, w in enumerate(docs)]
    table = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, ", ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, bench).collect()} == expected
    clean = decontamination.drop_leaks(table, bench)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(docs))) - {d for d, _ in expected}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b c d e f"), (4, "b, A"), (5, "a b x")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, None), (2, ""), (3, "A b c d e f"), (None, "b a")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} == {(None, 3), (4, None)}
    assert decontamination.drop_leaks(docs, bench.limit(0)).count() == 5
    assert decontamination.drop_leaks(docs, bench).count() == 3
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0
