"""Near-copy groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from keyedlog.llm import near_copies
from keyedlog.llm.words import split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, bucket string"


def made_up_texts() -> list[str | None]:
    """Random words with copies that differ in a few places."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    texts: list[str | None] = []
    for _ in range(12):
        base = [word() for _ in range(rnd.randrange(40, 400))]
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 5, 9, 30):
            copy = base[:]
            for _ in range(changes):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return [*texts, None, "", "", "!!", "one two", "One, two!", "one two three", "x " * 500, "x " * 480, "x " * 100]


def bag(text: str | None) -> Counter:
    words = split_plain(text)
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def split_plain(text: str | None) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()


def groups_by_brute_force(texts: list[str | None]) -> set[frozenset[int]]:
    bags = [bag(t) for t in texts]
    name = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            alike = sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values())
            if (alike and bags[i]) or (not bags[i] and not bags[j] and (texts[i] or "") == (texts[j] or "")):
                name = [name[j] if n == name[i] else n for n in name]
    found = defaultdict(set)
    for i, n in enumerate(name):
        found[n].add(i)
    return {frozenset(g) for g in found.values()}


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)
    found = defaultdict(set)
    for row in near_copies.near_copy_classes(docs).collect():
        found[row.class_key].add(row.doc_id)
        assert row.class_id <= row.doc_id
    assert {frozenset(g) for g in found.values()} == groups_by_brute_force(texts)


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "A b, c d e f"), (None, None), (7, None), (1, "other words"), (9, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "n", "b") for i, t in rows], SCHEMA)
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(None, "A b, c d e f"), (None, None), (1, "other words")]
    )
    assert near_copies.drop_near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("a", "b"), [("x " * 300 + "y " * 90, "x " * 200 + "y " * 90), ("x " * 20, "x " * 11)])
def test_signature_agreement_estimates_similarity(a, b):
    item, owner, count = near_copies._counted(split_words(pa.array([a, b])))
    sign = near_copies.bag_signatures(item, count, owner, 2, 4000)
    true = sum((bag(a) & bag(b)).values()) / sum((bag(a) | bag(b)).values())
    assert np.mean(sign[0] == sign[1]) == pytest.approx(true, abs=0.04)


def test_columns_of_the_documents_stay(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "own"), (2, "a b c d e f", "own"), (3, "x", None)], "doc_id long, text string, kept_text string")
    assert sorted(near_copies.drop_near_copies(docs).collect()) == [(1, "a b c d e f", "own"), (3, "x", None)]
