"""Cheapest edits against an exhaustive search. All conversation turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from keyedlog.llm import conversation_repair as repair

ENDS = ".!?"


def all_ways(turns: list[str], start: int) -> dict[int, set[tuple[int, str]]]:
    """Every way through ``turns``, with at most two insertions between turns, by the role reached."""

    def inserted(layer: dict) -> dict:
        found = {role: set(ways) for role, ways in layer.items()}
        fresh = layer
        for _ in range(2):
            after: dict = {}
            for role, ways in fresh.items():
                reached = 3 if role == 2 else 2
                after.setdefault(reached, set()).update({(cost + 3, audit + "I") for cost, audit in ways})
            for role, ways in after.items():
                found.setdefault(role, set()).update(ways)
            fresh = after
        return found

    layer = inserted({start: {(0, "")}})
    for role_initial, fault in turns:
        after: dict = {}
        for role, ways in layer.items():
            needed = "a" if role == 2 else "u"
            moves = [("D", 4, role)]
            if fault not in "bd":
                extra = 3 * (fault == "t")
                moves.append(("R", 3 + extra, 3 if needed == "a" else 2))
                if role_initial == needed:
                    moves.append(("K", extra, 3 if needed == "a" else 2))
                if role_initial == "s" and role == 0:
                    moves.append(("K", extra, 1))
            for letter, price, reached in moves:
                after.setdefault(reached, set()).update({(cost + price, audit + letter) for cost, audit in ways})
        layer = inserted(after)
    return layer


def test_cheapest_way_equals_exhaustive_search():
    rnd = random.Random(7)
    for _ in range(1500):
        turns = [rnd.choice("suua?a") + rnd.choice("---bdt") for _ in range(rnd.randrange(4))]
        start, ends = rnd.randrange(4), rnd.choice([(0, 3), (0,), (1,), (2,), (3,)])
        ways = [way for end in ends for way in all_ways(turns, start).get(end, ())]
        assert repair.cheapest_way(turns, start, ends) == min(ways, default=None)


def expected(rows: list[tuple]) -> tuple:
    """The report of one conversation, by a plain pass over its sorted rows and one search."""
    rows = [(turn, role or " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not words else "d" if (role, text) in seen else "-" if words[-1] in ENDS else "t")
        seen.add((role, text))
    initials = [role[0] if role[:1] in tuple("sua") else "?" for _, role, _ in rows]
    cost, audit = repair.cheapest_way([i + f for i, f in zip(initials, faults, strict=True)], 0, (0, 3))
    lines, left = [], iter(rows)
    for letter in audit:
        _, role, text = next(left) if letter != "I" else (None, "", "")
        if letter != "D":
            before = lines[-1][0] if lines else ""
            lines.append((role if letter == "K" else "assistant" if before[:1] == "u" else "user", text))
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, digest


@pytest.mark.parametrize("block", [1024, 5])
def test_reports_and_turns(spark, monkeypatch, block):
    """Also with conversations cut into many blocks and tasks."""
    monkeypatch.setattr(repair, "BLOCK_TURNS", block)
    rnd = random.Random(8)
    texts = ["Yes.", "No", "", " \n", "What?", "é!", None, "Sure. "] + [f"Answer {i}." for i in range(40)]
    talks = {
        conv: [(rnd.choice([None, *range(12)]), rnd.choice(["user", "assistant", "system", "user", "assistant", None, "", "tool"]), rnd.choice(texts)) for _ in range(rnd.randrange(12))]
        for conv in range(60)
    }
    talks[60] = [(i, "user" if i % 2 else "assistant", f"Turn {i}" + "." * (i % 5 > 0)) for i in range(400)]
    talks[61] = [(3, "user", "Again.")] * 300
    talks[62] = [(0, "user", "long " * 50_000), (1, "assistant", "Done.")]
    rows = [(conv, *row, "x") for conv, found in talks.items() for row in found] + [(None, 1, "user", "Lost.", "x")]
    rnd.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, content string").repartition(4)
    known = spark.createDataFrame([(conv,) for conv in talks], "conv_id long")
    found = {row[0]: tuple(row[1:]) for row in repair.repair_report(table, known).collect()}
    assert found == {conv: expected(turns) for conv, turns in talks.items()}
    lines: dict = {}
    for row in sorted(repair.repaired_turns(table).collect()):
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert all(hashlib.sha256("\n".join(lines.get(conv, [])).encode()).hexdigest() == found[conv][-1] for conv in talks)
    assert repair.repair_report(table.limit(0)).count() == 0
