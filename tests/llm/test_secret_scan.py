"""Credential places against plain regular expressions. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from keyedlog.llm.secret_scan import RULES, Rule, Scanner, scan_secrets

PIECES = [
    "password", "PassWD", "api_key", "apikey", "secret", "token", "=", ":", " ", "'", '"', "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
    "deadbeef", "\n", "é", "日", "xyz", "A", "-", "==", "tok", "g", "AIza", "ghp_", "eyJ", ".", "-----BEGIN ", "RSA ", "PRIVATE KEY-----",
]


def plain_matches(text: str, rules: tuple[Rule, ...]) -> list[tuple[int, int, int]]:
    found = []
    for number, rule in enumerate(rules):
        # The first possible end of each of these rules is the first byte of its last class.
        head, tail = re.fullmatch(r"(.*?)(\[[^\[]*\]\+)?", rule.pattern, re.S).groups()
        pattern = re.compile(f"(?:{head})({tail or ''})", re.ASCII | (re.IGNORECASE if rule.fold else 0))
        for match in pattern.finditer(text):
            if not tail or len(match.group(match.re.groups)) >= rule.tail:
                found.append((match.start(), number, match.end()))
    return sorted(found)


def test_places_equal_those_of_regular_expressions():
    rnd = random.Random(3)
    texts = ["".join(rnd.choice(PIECES) for _ in range(rnd.randrange(60))) for _ in range(3000)]
    texts += ["", "a" * 100_000, "token" * 20_000 + ":abcdefg", "0" * 50_000 + "x", "-----BEGIN PRIVATE KEY-----"]
    found = Scanner(RULES).scan(pa.array(texts))
    assert found == [plain_matches(text, RULES) for text in texts]
    assert {rule for spans in found for _, rule, _ in spans} >= {0, 1, 2, 3}


@pytest.mark.parametrize("pattern", ["a(b|cd)*e", "(ab?){2}c", "a{2,}b|c", "[a-c]+d?", "(a|ab)(c|bcd)"])
def test_small_patterns(pattern):
    rnd = random.Random(5)
    texts = ["".join(rnd.choice("abcde") for _ in range(12)) for _ in range(400)]
    for text, spans in zip(texts, Scanner((Rule("x", pattern),)).scan(pa.array(texts)), strict=True):
        at, expected = 0, []
        while at < len(text):
            end = max((e for e in range(at + 1, len(text) + 1) if re.fullmatch(pattern, text[at:e])), default=None)
            if end:
                expected.append((at, 0, end))
            at = end or at + 1
        assert spans == expected


def test_odd_rows(spark):
    rows = [(1, None, "c"), (2, "", "c"), (3, "é token = 'abcdef12'", "c"), (3, "é token = 'abcdef12'", "c"), (None, "x" * 300_000 + " secret:abcdefgh", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in scan_secrets(docs).collect())
    assert found == [(0, [("assign", 300_001, 300_016)]), (1, []), (2, []), (3, [("assign", 2, 19)]), (3, [("assign", 2, 19)])]
    assert scan_secrets(docs.limit(0)).count() == 0
