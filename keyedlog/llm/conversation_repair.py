"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Each turn can be kept, given the other role or deleted, and empty turns can be inserted. The
edits of a conversation form a lattice: a node is a place between turns and the role that the repaired
text has reached. The cheapest way through it is found from both ends at once.

Long conversations are cut into blocks. A block's cheapest ways from each role to each role don't depend
on the others, so blocks are searched in different tasks and joined in order afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Turns that one search looks at.
BLOCK_TURNS = 1024
# Role reached: start, system, user, assistant. By role, the turns that may follow, with the role they reach.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
SOUND_ENDS = (START, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT, COMPLETE = 0, 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
SPACE = " \t\n\x0b\x0c\r"

Way = tuple[int, str]


def _edits(turn: str | None) -> tuple[tuple[tuple[str, int, int, int], ...], ...]:
    """(letter, cost, role before, role after) of the edits of a turn, or of insertions, by role before and then by role after."""
    found = []
    for role, follows in enumerate(FOLLOWS):
        wanted = "a" if role == USER else "u"
        if turn is None:
            found.append(("I", INSERT, role, follows[wanted]))
            continue
        initial, fault = turn
        found.append(("D", DELETE, role, role))
        if fault in (BLANK, DUPLICATE):
            continue
        extra = COMPLETE if fault == TRUNCATED else 0
        if initial in follows:
            found.append(("K", KEEP + extra, role, follows[initial]))
        if initial != wanted:
            found.append(("R", REROLE + extra, role, follows[wanted]))
    return tuple(tuple(e for e in found if e[end] == role) for end in (2, 3) for role in range(4))


EDITS = {turn: _edits(turn) for turn in (None, *(initial + fault for initial in "sua?" for fault in (BLANK, DUPLICATE, TRUNCATED, SOUND)))}


def cheapest_way(turns: list[str], start: int, ends: tuple[int, ...]) -> Way | None:
    """(cost, audit) of the cheapest edits of ``turns`` from role ``start`` to one of ``ends``.

    A turn is its role's initial and its fault. The audit has the initials of the edits in order; of equally cheap
    audits the least is taken. A search runs from each end, over growing costs. Where they meet
    they give a whole way; they go on until no way that cheap can be missing. Nodes of one cost are settled
    in the order of their turns, so that each has its least audit once it is settled.
    """
    n = len(turns)
    heaps: tuple[list, list] = ([(0, 0, "", start)], [(0, 0, "", end) for end in ends])
    settled: tuple[dict, dict] = ({}, {})
    best: Way | None = None
    while heaps[0] or heaps[1]:
        near = [heap[0][0] if heap else inf for heap in heaps]
        if best and sum(near) > best[0]:
            break
        back = int(near[0] > near[1])
        cost, steps, audit, role = heappop(heaps[back])
        place = n - steps if back else steps
        if (place, role) in settled[back]:
            continue
        settled[back][place, role] = cost, audit
        reached = [(0, steps, audit, role)]
        for letter, price, before, after in EDITS[None][4 * back + role]:
            reached.append((price, steps, letter + audit if back else audit + letter, before if back else after))
        if steps < n:
            for letter, price, before, after in EDITS[turns[place - back]][4 * back + role]:
                reached.append((price, steps + 1, letter + audit if back else audit + letter, before if back else after))
        for price, steps, way, role in reached:
            node = (n - steps if back else steps), role
            met = settled[1 - back].get(node)
            if met and (not best or cost + price + met[0] <= best[0]):
                whole = cost + price + met[0], met[1] + way if back else way + met[1]
                best = min(best, whole) if best else whole
            if node not in settled[back]:
                heappush(heaps[back], (cost + price, steps, way, role))
    return best


def join_ways(reached: dict[int, Way], block: list[dict]) -> dict[int, Way]:
    """The cheapest way to each role after one more block."""
    after: dict[int, Way] = {}
    for way in block:
        if way["start"] in reached:
            cost, audit = reached[way["start"]]
            whole = cost + way["cost"], audit + way["audit"]
            after[way["end"]] = min(after.get(way["end"], whole), whole)
    return after


WAYS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
BLOCK = pa.schema(
    [("conv_id", pa.int64()), ("at", pa.int64()), ("role", pa.string()), ("content", pa.binary()), ("part", pa.int64()),
     ("turns", pa.string()), ("ways", WAYS)]
)
BLOCK_DDL = (
    "conv_id long, at long, role string, content binary, part long, turns string, "
    "ways array<struct<start: int, end: int, cost: long, audit: string>>"
)
ORDER = ["conv_id", "at", "role", "content"]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _initial(role: str) -> str:
    return role[0] if role[:1] in ("s", "u", "a") else "?"


def _copies(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(order columns, turn) of each row and its copies, which are duplicates unless blank."""
    for *order, fault, copies in rows:
        initial = _initial(order[2])
        yield order, initial + fault
        for _ in range(copies - 1):
            yield order, initial + (BLANK if fault == BLANK else DUPLICATE)


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of turns with its cheapest ways.

    The first and last conversation of a task may go on in the neighbouring tasks. All others are
    whole, so that a short one needs a single search.
    """

    def searched(order: list, part: int, turns: list[str], opened: bool, closed: bool) -> dict:
        starts = (START,) if opened else range(4)
        ends = (SOUND_ENDS,) if closed else [(role,) for role in range(4)]
        ways = []
        for start in starts:
            for end in ends:
                way = cheapest_way(turns, start, end)
                if way:
                    ways.append({"start": start, "end": end[-1], "cost": way[0], "audit": way[1]})
        return dict(zip(BLOCK.names, [*order, part, "".join(turns), ways], strict=True))

    def blocks() -> Iterator[dict]:
        waiting, part, opened = None, 0, False
        for _, rows in groupby(_rows(batches), itemgetter(0)):
            if waiting:
                yield searched(*waiting, closed=True)
                waiting, opened = None, True
            turns = _copies(rows)
            while block := list(islice(turns, BLOCK_TURNS)):
                if waiting:
                    yield searched(*waiting, closed=False)
                    opened = False
                waiting = block[0][0], part, [turn for _, turn in block], opened
                part += 1
        if waiting:
            yield searched(*waiting, closed=False)

    found = blocks()
    while some := list(islice(found, 1000)):
        yield pa.RecordBatch.from_pylist(some, BLOCK)


def _planned(rows: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's blocks, then its turns, next to each other and in order."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce(F.col("role").cast("string"), F.lit(" "))
    turns = rows.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("at"), role.alias("role"),
        F.unhex(F.sha2(text, 256)).alias("content"), F.col("turn").cast("long").alias("turn"), text.alias("text"),
    )
    trimmed = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = F.when(trimmed == "", BLANK).when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    distinct = turns.groupBy(*ORDER, fault.alias("fault")).agg(F.count(F.lit(1)).alias("copies"))
    said = ["conv_id", "role", "content"]
    first = distinct.groupBy(*said).agg(F.min("at").alias("first"))
    repeated = (F.col("fault") != BLANK) & (F.col("at") > F.col("first"))
    faults = distinct.join(first, said).select(*ORDER, F.when(repeated, DUPLICATE).otherwise(F.col("fault")).alias("fault"), "copies")
    # Ranges cut a long conversation into several tasks.
    blocks = faults.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(_search_blocks, BLOCK_DDL)
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        blocks = blocks.unionByName(known, allowMissingColumns=True)
    both = blocks.withColumn("is_turn", F.lit(False)).unionByName(turns.withColumn("is_turn", F.lit(True)), allowMissingColumns=True)
    columns = ["conv_id", "is_turn", "turns", "ways", "turn", "role", "text"]
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "at", "role", "content", "part").select(*columns)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, Way, Iterator[tuple]]]:
    """(conv_id, roles and faults, cheapest edits, rows) of each conversation."""
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        reached, turns, first = {START: (0, "")}, [], None
        for row in rows:
            if row[1]:
                first = row
                break
            if row[3] is not None:
                reached = join_ways(reached, row[3])
                turns.append(row[2])
        best = min(reached[end] for end in SOUND_ENDS if end in reached)
        yield conv_id, "".join(turns), best, (r for part in ([first] if first else [], rows) for r in part)


def _repaired(audit: str, rows: Iterator[tuple], seen: Callable[[int | None], None] = lambda turn: None) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of each turn of the repaired conversation; ``seen`` is told the number of each turn read."""
    role = START
    for letter in audit:
        *_, turn, name, text = next(rows) if letter != "I" else (None, "", "")
        if letter != "I":
            seen(turn)
        if letter == "D":
            continue
        role = FOLLOWS[role][name[0] if letter == "K" else "a" if role == USER else "u"]
        yield letter, name if letter == "K" else NAMES[role], text


def repaired_turns(rows: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, place (from 0), edit (K, R or I), role and text.

    See :func:`repair_report` for the input and its odd cases. Conversations that need no turns have no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, _, (_, audit), turns in _conversations(batches):
            found = enumerate(_repaired(audit, turns))
            while some := list(islice(found, BLOCK_TURNS)):
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (conv_id, i, *turn), strict=True)) for i, turn in some], schema)

    return _planned(rows, None).mapInArrow(apply, "conv_id long, place long, edit string, role string, text string")


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``rows(conv_id, turn, role, text, ...)``.

    Turns are taken in the order of ``turn`` (null first), then of role and a hash of their text. A null role or text is one
    space. ``gaps`` are missing turn numbers. A turn is blank, else a duplicate of an earlier one, else
    truncated, if it doesn't end a sentence. ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` has the initials of the edits and ``repaired_sha256`` is of the lines ``role:text`` of the repaired
    conversation. Rows without conv_id are left out. Conversations of ``conversations`` without rows are reported as empty.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in names), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def summed(conv_id: int, turns: str, way: Way, rows: Iterator[tuple]) -> dict:
        first = last = None
        distinct = 0

        def seen(turn: int | None) -> None:
            nonlocal first, last, distinct
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1

        digest, between = hashlib.sha256(), b""
        for _, role, text in _repaired(way[1], rows, seen):
            digest.update(between + f"{role}:".encode() + text.encode())
            between = b"\n"
        roles, faults = turns[::2], turns[1::2]
        illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:], strict=False))
        gaps = last - first + 1 - distinct if distinct else 0
        counts = [gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal]
        return dict(zip(schema.names, [conv_id, *counts, *way, digest.hexdigest()], strict=True))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (summed(*conversation) for conversation in _conversations(batches))
        while some := list(islice(found, 100)):
            yield pa.RecordBatch.from_pylist(some, schema)

    ddl = ", ".join(f"{n} long" for n in ["conv_id", *names]) + ", audit string, repaired_sha256 string"
    return _planned(rows, conversations).mapInArrow(report, ddl)
