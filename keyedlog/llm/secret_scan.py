"""Find credentials in texts with one deterministic automaton for all rules.

The rules' regular expressions are compiled by subset construction and minimisation into one transition array. A
single pass over the bytes of many texts gives the automaton's state after each byte, and a state tells
which rules have a match ending there and which are still in the middle of one. Exact bounds are then
found in the few stretches that hold a match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.words import in_chunks, utf8


@dataclass(frozen=True)
class Rule:
    """``pattern`` may use groups, ``|``, classes, ``? * + {n,} {n}`` and ``\\xHH``.

    Only matches with ``tail`` bytes or more from their first possible end count. ``fold`` takes letters in either case.
    """

    kind: str
    pattern: str
    tail: int = 1
    fold: bool = False


# Widely published forms of credentials.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 6, fold=True),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 36),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]+", 10),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 35),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\x2EeyJ[A-Za-z0-9_-]+\x2E[A-Za-z0-9_-]+", 10),
)


class _Graph:
    """The rules as a graph: arrows that read a byte of a set, and free arrows."""

    def __init__(self) -> None:
        self.reads: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def node(self) -> int:
        self.reads.append([])
        self.free.append([])
        return len(self.free) - 1

    def add(self, rule: Rule) -> tuple[int, int]:
        """(first, last) node of a rule."""
        self.text, self.at, self.fold = rule.pattern, 0, rule.fold
        first, last = self._choice()
        if self.at < len(self.text):
            raise ValueError(f"unbalanced group in {rule.pattern}")
        return first, last

    def _peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def _take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _choice(self) -> tuple[int, int]:
        first, last = self.node(), self.node()
        while True:
            start, end = self._sequence()
            self.free[first].append(start)
            self.free[end].append(last)
            if self._peek() != "|":
                return first, last
            self._take()

    def _sequence(self) -> tuple[int, int]:
        first = last = self.node()
        while self._peek() not in ("", "|", ")"):
            begin = self.at
            start, end = self._atom()
            least, most = self._times()
            after = self.at
            for n in range(max(least, most or 1)):
                if n:
                    self.at = begin
                    start, end = self._atom()
                self.free[last].append(start)
                if n >= least:
                    self.free[start].append(end)
                last = end
            if most is None:
                self.free[end].append(start)
            self.at = after
        return first, last

    def _times(self) -> tuple[int, int | None]:
        """(least, most) repeats; without a most, the last copy may repeat."""
        sign = self._peek()
        signs = {"?": (0, 1), "*": (0, None), "+": (1, None)}
        if sign in signs:
            self._take()
            return signs[sign]
        if sign != "{":
            return 1, 1
        end = self.text.index("}", self.at)
        least, comma, _ = self.text[self.at + 1 : end].partition(",")
        self.at = end + 1
        return int(least), None if comma else int(least)

    def _atom(self) -> tuple[int, int]:
        first, last = self.node(), self.node()
        if self._peek() == "(":
            self._take()
            start, end = self._choice()
            self._take()
            self.free[first].append(start)
            self.free[end].append(last)
            return first, last
        if self._peek() != "[":
            found = {self._byte()}
        else:
            self._take()
            found = set()
            while self._peek() != "]":
                low = high = self._byte()
                if self._peek() == "-" and self.text[self.at + 1] != "]":
                    self._take()
                    high = self._byte()
                found |= set(range(low, high + 1))
            self._take()
        if self.fold:
            found |= {ord(case) for b in found if chr(b).isalpha() for case in (chr(b).lower(), chr(b).upper())}
        self.reads[first].append((frozenset(found), last))
        return first, last

    def _byte(self) -> int:
        char = self._take()
        if char != "\\":
            return ord(char)
        self.at += 3
        return int(self.text[self.at - 2 : self.at], 16)

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        found, left = set(nodes), list(nodes)
        while left:
            new = [n for n in self.free[left.pop()] if n not in found]
            found.update(new)
            left += new
        return frozenset(found)


@dataclass
class Automaton:
    """``step[state, group[byte]]`` is the next state; ``ends`` and ``live`` have a bit per rule, by state.

    State 0 is the start, and where matches begin at the first byte only, also the state without any. The last group
    stands for a border between texts and leads back to it.
    """

    group: np.ndarray
    step: np.ndarray
    ends: np.ndarray
    live: np.ndarray


def compile_rules(rules: tuple[Rule, ...], anywhere: bool) -> Automaton:
    """The least automaton of all rules, for matches that start at the first byte or ``anywhere``."""
    graph = _Graph()
    parts, owner = [], {}
    for number, rule in enumerate(rules):
        before = len(graph.free)
        parts.append(graph.add(rule))
        owner |= dict.fromkeys(range(before, len(graph.free)), number)
    last = {end: number for number, (_, end) in enumerate(parts)}
    sets = sorted({reads for arrows in graph.reads for reads, _ in arrows}, key=sorted)
    groups: dict[tuple[bool, ...], int] = {}
    group = np.array([groups.setdefault(tuple(byte in s for s in sets), len(groups)) for byte in range(256)], np.int64)
    inside = {reads: np.unique(group[sorted(reads)]).tolist() for reads in sets}

    begin = graph.closure([start for start, _ in parts])
    # A state is the set of nodes reached by reading, so that the start has none.
    known, queue, rows = {frozenset(): 0}, [frozenset()], []
    for state in queue:
        nodes = graph.closure(state) | (begin if anywhere or not rows else frozenset())
        reached: list[set[int]] = [set() for _ in groups]
        for node in nodes:
            for reads, target in graph.reads[node]:
                for g in inside[reads]:
                    reached[g].add(target)
        row = []
        for after in map(frozenset, reached):
            if after not in known:
                known[after] = len(known)
                queue.append(after)
            row.append(known[after])
        rows.append([*row, 0])
    ends = np.array([sum(1 << last[n] for n in graph.closure(state) if n in last) for state in queue], np.int32)
    live = np.array([sum(1 << rule for rule in {owner[n] for n in state}) for state in queue], np.int32)
    return _least(Automaton(group, np.array(rows, np.int64), ends, live))


def _least(full: Automaton) -> Automaton:
    """Merge states that no text can tell apart, by splitting classes until they are stable."""
    count, seen = 0, np.column_stack([full.ends, full.live])
    while True:
        kind = np.unique(seen, axis=0, return_inverse=True)[1].ravel()
        if count == kind.max() + 1:
            break
        count, seen = kind.max() + 1, np.column_stack([kind, kind[full.step]])
    _, first = np.unique(kind, return_index=True)
    order = np.argsort(first)
    number = np.empty(count, np.int64)
    number[order] = np.arange(count)
    chosen = first[order]
    return Automaton(full.group, number[kind[full.step[chosen]]].astype(np.int32), full.ends[chosen], full.live[chosen])


STRETCH = 256


def read_states(automaton: Automaton, groups: np.ndarray) -> np.ndarray:
    """The state after each byte group.

    Stretches of the input are read side by side, each from the start state. Where the stretch before ended in another
    state, reading is repeated from that state until it comes to the state found before.
    """
    wide = -(-len(groups) // STRETCH)
    width = automaton.step.shape[1]
    padded = np.full(wide * STRETCH, width - 1, np.uint8)
    padded[: len(groups)] = groups
    lanes = np.ascontiguousarray(padded.reshape(wide, STRETCH).T)
    step = automaton.step.ravel().astype(np.int64)
    states = np.zeros((STRETCH, wide), np.int32)
    state = np.zeros(wide, np.int64)
    for i in range(STRETCH):
        state = states[i] = step[state * width + lanes[i]]
    begun = np.zeros(wide, np.int32)
    while True:
        before = np.r_[0, states[-1, :-1]]
        wrong = np.flatnonzero(before != begun)
        if not len(wrong):
            return states.T.ravel()[: len(groups)]
        begun, state = before, before[wrong].astype(np.int64)
        for i in range(STRETCH):
            state = step[state * width + lanes[i, wrong]]
            differs = state != states[i, wrong]
            states[i, wrong] = state
            wrong, state = wrong[differs], state[differs]
            if not len(wrong):
                break


class Scanner:
    """All rules over many texts at once."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        self.search, self.match = compile_rules(rules, True), compile_rules(rules, False)

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """(start, rule, end) of all matches in each text, in code points, in order."""
        data, offsets = utf8(texts)
        # One border before each text.
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        groups = np.full(len(data) + len(texts), self.search.step.shape[1] - 1, np.uint8)
        groups[np.arange(len(data)) + owner + 1] = self.search.group[data]
        states = read_states(self.search, groups)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        ends = self.search.ends[states]
        for rule in range(len(self.rules)) if ends.any() else ():
            hits = np.flatnonzero(ends >> rule & 1)
            if not len(hits):
                continue
            idle = np.flatnonzero(~(self.search.live[states] >> rule) & 1)
            after = np.unique(np.searchsorted(idle, hits))
            for place in after.tolist():
                start, stop = int(idle[place - 1]) + 1, int(idle[place]) if place < len(idle) else len(groups)
                text = int(np.searchsorted(offsets[1:] + np.arange(1, len(texts) + 1), start, side="right"))
                first = start - text - 1
                for a, b in self._matches(data[first : first + stop - start].tobytes(), rule):
                    found[text].append((first + a - int(offsets[text]), rule, first + b - int(offsets[text])))
        for text, spans in enumerate(found):
            part = data[offsets[text] : offsets[text + 1]] if spans else data[:0]
            if (part > 127).any():
                chars = np.r_[0, np.cumsum((part & 0xC0) != 0x80)]
                spans[:] = [(int(chars[a]), rule, int(chars[b])) for a, rule, b in spans]
            spans.sort()
        return found

    def _matches(self, data: bytes, rule: int) -> Iterator[tuple[int, int]]:
        """Leftmost longest matches of one rule, without overlaps; short ones take their place but don't count."""
        step, group, start = self.match.step, self.match.group, 0
        while start < len(data):
            state, first, last = 0, 0, 0
            for at in range(start, len(data)):
                state = int(step[state, group[data[at]]])
                if not self.match.live[state] >> rule & 1:
                    break
                if self.match.ends[state] >> rule & 1:
                    first, last = first or at + 1, at + 1
            if last and last - first + 1 >= self.rules[rule].tail:
                yield start, last
            start = last or start + 1


def _scan(scanner: Scanner) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kinds = [rule.kind for rule in scanner.rules]
    schema = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch):
                spans = [
                    [{"kind": kinds[rule], "start": start, "end": end} for start, rule, end in spans]
                    for spans in scanner.scan(part.column(1))
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, schema)], ["doc_id", "spans"])

    return scan


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ``spans(kind, start, end)`` of credentials in each row of ``docs(doc_id, text, ...)``.

    Places are in code points, from 0, and ``end`` is the first after the match. Matches of one rule don't overlap, those of different rules may.
    They are sorted by start, then by the order of the rules. Null and empty texts have no
    spans. Each row gives one row, repeated ones too; other columns are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(_scan(Scanner(rules)), "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
