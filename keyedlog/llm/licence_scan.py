"""Find licence notices in texts with a generalised suffix automaton of licence wording.

The automaton holds every run of words of all templates. Streaming a text through it gives, at each
word, the longest run ending there that some template has (matching statistics). Long
runs of one template that follow each other are chained into a span, and a span that covers
enough of the template, with the words that tell the licence and its version from others, earns its label. Fixed phrases are read off the same states wherever they stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.words import in_chunks, split_words

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
_GNU_NOTICE = "you can redistribute it and or modify it under the terms of the %s public license as published by the free software foundation either %s of the license"
_GNU = [
    ("gpl-2", "GNU GENERAL", "2"),
    ("gpl-3", "GNU GENERAL", "3"),
    ("lgpl-2", "GNU LIBRARY general", "2"),
    ("lgpl-2.1", "GNU LESSER general", "2 1"),
    ("lgpl-3", "GNU LESSER general", "3"),
    ("agpl-3", "GNU AFFERO general", "3"),
]
_CREATIVE_COMMONS = [
    ("cc-by", "ATTRIBUTION"),
    ("cc-by-sa", "ATTRIBUTION SHAREALIKE"),
    ("cc-by-nc", "ATTRIBUTION NONCOMMERCIAL"),
    ("cc-by-nd", "ATTRIBUTION NODERIVS"),
    ("cc-by-nd", "ATTRIBUTION NODERIVATIVES"),
    ("cc-by-nc-sa", "ATTRIBUTION NONCOMMERCIAL SHAREALIKE"),
    ("cc-by-nc-nd", "ATTRIBUTION NONCOMMERCIAL NODERIVS"),
    ("cc-by-nc-nd", "ATTRIBUTION NODERIVS NONCOMMERCIAL"),
    ("cc-by-nc-nd", "ATTRIBUTION NONCOMMERCIAL NODERIVATIVES"),
]
_GNU_HEADINGS = [
    ("gpl-2", "GNU GENERAL", "2", "june 1991"),
    ("gpl-3", "GNU GENERAL", "3", "29 june 2007"),
    ("lgpl-2.1", "GNU LESSER GENERAL", "2 1", "february 1999"),
    ("lgpl-3", "GNU LESSER GENERAL", "3", "29 june 2007"),
    ("agpl-3", "GNU AFFERO GENERAL", "3", "19 november 2007"),
]
_GNU_SHORT = [("gpl-2", "GPL", "2"), ("gpl-3", "GPL", "3"), ("lgpl-2.1", "LGPL", "2 1"), ("lgpl-3", "LGPL", "3"), ("agpl-3", "AGPL", "3")]
_CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
_CC_SHORT = ("BY", "BY SA", "BY NC", "BY ND", "BY NC SA", "BY NC ND")
# Neighbouring words in capitals tell a licence or its version from others: they must stand in the text together.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby GRANTED PROVIDED THAT the above copyright notice and this permission notice appear in all copies"),
    ("apache-2", "licensed under the APACHE LICENSE VERSION 2 0 you may not use this file except in compliance with the license"),
    ("apache-2", "licensed under the APACHE LICENSE VERSION 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla PUBLIC LICENSE V 2 0"),
    *((label, _GNU_NOTICE % (name, f"VERSION {version}")) for label, name, version in _GNU),
    *((label, f"under the {name} public LICENSE {v}{version}") for label, name, version in _GNU for v in ("VERSION ", "V")),
    ("mpl-1.1", "the contents of this file are subject to the mozilla PUBLIC LICENSE VERSION 1 1"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    ("cc0", "CC0 1 0 UNIVERSAL"),
    ("unlicense", "this is FREE AND UNENCUMBERED SOFTWARE released into the public domain"),
    *((f"epl-{v}", f"the terms of the ECLIPSE PUBLIC LICENSE {form} {v} 0") for v in "12" for form in ("V", "VERSION")),
    *((f"epl-{v}", f"the terms of the ECLIPSE PUBLIC LICENSE V{v} 0") for v in "12"),
    # The other order of words, the licences' own headings, and short names.
    *((label, f"under the terms of VERSION {version} of the {name} PUBLIC LICENSE") for label, name, version in _GNU),
    *((label, f"{name} PUBLIC LICENSE VERSION {version} {date}") for label, name, version, date in _GNU_HEADINGS),
    *(
        (label, f"{before} {short}V{version}")
        for label, short, version in _GNU_SHORT
        for before in ("licensed under", "released under", "distributed under", "under the", "available under")
    ),
    *((f"cc-{terms.lower().replace(' ', '-')}", f"CC {terms} {version}") for terms in _CC_SHORT for version in _CC_VERSIONS),
    *(
        (label, f"under {article} creative COMMONS {name} {version}")
        for label, name in _CREATIVE_COMMONS
        for version in _CC_VERSIONS
        for article in ("a", "the")
    ),
]
LEAST_RUN = 3
MOST_GAP = 5
COVERED = 0.8


class Automaton:
    """Suffix automaton of word sequences with their templates' positions and phrases by state."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]) -> None:
        self.phrases = [(p.split(), label) for p, label in phrases.items()]
        self.templates = [(t.lower().split(), label) for label, t in templates]
        self.needed = [self._capitals(t.split()) for _, t in templates]
        texts = [t for t, _ in self.templates] + [p for p, _ in self.phrases]
        vocabulary = sorted({w for t in texts for w in t})
        hashes = split_words(pa.array(vocabulary)).hashes
        order = np.argsort(hashes)
        self.hashes, self.number = hashes[order], order
        number = {w: i for i, w in enumerate(vocabulary)}
        coded = [[number[w] for w in t] for t in texts]
        self.pairs = np.unique([a * len(vocabulary) + b for t in coded for a, b in zip(t[:-1], t[1:], strict=True)])
        self.length, self.link, self.next = [0], [-1], [{}]
        for text in coded:
            last = 0
            for word in text:
                last = self._extend(last, word)
        self.coded = coded[: len(self.templates)]
        self.ends: list[dict[int, int]] = [{} for _ in self.length]
        self.found: list[list[tuple[int, int]]] = [[] for _ in self.length]
        for template, text in enumerate(coded[: len(self.templates)]):
            state = 0
            for place, word in enumerate(text):
                state = self.next[state][word]
                at = state
                while at > 0:
                    self.ends[at].setdefault(template, place + 1)
                    at = self.link[at]
        for phrase, text in enumerate(coded[len(self.templates) :]):
            state = 0
            for word in text:
                state = self.next[state][word]
            self.found[state].append((len(text), phrase))
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.found[state] = self.found[state] + self.found[self.link[state]]

    @staticmethod
    def _capitals(words: list[str]) -> list[tuple[int, int]]:
        """(start, end) of each run of words in capitals; digits belong to the run before them."""
        runs: list[tuple[int, int]] = []
        for i, word in enumerate(words):
            follows = bool(runs) and runs[-1][1] == i
            if word.isupper() or (follows and word.isdigit()):
                runs = [*runs[:-1], (runs[-1][0], i + 1)] if follows else [*runs, (i, i + 1)]
        return runs

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A state of its own for the shorter runs of ``target`` that end through ``state``."""
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._new(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def runs(self, hashes: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """(first word, word numbers) of stretches in which each pair of neighbours is in a template.

        All other words have matching statistics of one at most.
        """
        if len(hashes) < 2:
            return
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        number = np.where(self.hashes[at] == hashes, self.number[at], -1)
        pair = np.where((number[:-1] >= 0) & (number[1:] >= 0), number[:-1] * len(self.hashes) + number[1:], -1)
        hit = np.flatnonzero(np.isin(pair, self.pairs))
        if len(hit):
            cut = np.flatnonzero(np.diff(hit) > 1)
            for first, last in zip(np.r_[hit[0], hit[cut + 1]].tolist(), np.r_[hit[cut], hit[-1]].tolist(), strict=True):
                yield first, number[first : last + 2].tolist()

    def scan(self, hashes: np.ndarray) -> tuple[list[tuple[int, int]], list[tuple[int, int, str, float]]]:
        """(places of phrases, covered spans) of one text.

        A place is (first word, phrase); a span is (first word, end, label, share of the template covered).
        """
        places: list[tuple[int, int]] = []
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        spans: list[tuple[int, int, str, float]] = []
        for first, words in self.runs(hashes):
            state = length = 0
            for place, word in enumerate(words, first + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state = self.next[state].get(word, 0)
                length = length + 1 if state else 0
                places += [(place - n, phrase) for n, phrase in self.found[state] if n <= length]
                follows = words[place - first] if place - first < len(words) else -1
                if length >= LEAST_RUN:
                    for template, end in self.ends[state].items():
                        # A run ends where its own template goes on differently, though another may not.
                        if self.coded[template][end : end + 1] == [follows]:
                            continue
                        self._chain(chains, spans, template, (place - length, place, end, length))
        for template, chain in chains.items():
            self._close(spans, template, chain)
        return places, spans

    def _chain(self, chains: dict, spans: list, template: int, run: tuple[int, int, int, int]) -> None:
        chain = chains.get(template)
        if chain and (run[0] - chain[-1][1] > MOST_GAP or run[2] - run[3] < chain[-1][2] - MOST_GAP):
            self._close(spans, template, chain)
            chain = None
        chains[template] = [*(chain or []), run]

    def _close(self, spans: list, template: int, chain: list[tuple[int, int, int, int]]) -> None:
        words, label = self.templates[template]
        covered = len({i for _, _, end, n in chain for i in range(end - n, end)}) / len(words)
        if covered >= COVERED and all(any(end - n <= a and b <= end for _, _, end, n in chain) for a, b in self.needed[template]):
            spans.append((chain[0][0], chain[-1][1], label, covered))


SCHEMA = (
    "doc_id long, n_words long, n_phrases long, first_word long, last_word long, phrase_labels string, "
    "labels string, score double, spans array<struct<first: long, last: long, label: string, covered: double>>"
)


def _scanner(phrases: dict[str, str], templates: list[tuple[str, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(phrases, templates)
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string()), ("covered", pa.float64())]))
        for batch in batches:
            for part in in_chunks(batch):
                words = split_words(part.column(1))
                rows = []
                for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
                    places, spans = automaton.scan(words.hashes[a:b])
                    base = {automaton.phrases[p][1] for _, p in places}
                    starts = [s for s, _ in places] or [None]
                    score = 1.0 if base else max([0.0, *(s[3] for s in spans)])
                    listed = [dict(zip(("first", "last", "label", "covered"), s, strict=True)) for s in spans]
                    rows.append((b - a, len(places), min(starts), max(starts), ",".join(sorted(base)), ",".join(sorted(base | {s[2] for s in spans})), score, listed))
                columns = list(zip(*rows, strict=True)) if rows else [[]] * 8
                kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), kind]
                arrays = [part.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
                names = ["doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score", "spans"]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return scan


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licence phrases and notices in every row of ``docs(doc_id, text, ...)``.

    ``n_phrases`` counts all places of the phrases and ``first_word`` and ``last_word`` are their smallest and
    largest start, null without any. ``labels`` joins the labels of phrases and spans. ``score`` is
    1 for a phrase, else the best covered share. Null texts are empty, and empty texts have no labels. Repeated rows give equal ones.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(_scanner(phrases, templates), SCHEMA)
