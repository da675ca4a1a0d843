"""Licence phrases and matching statistics against plain searches."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from keyedlog.llm import licence_scan
from keyedlog.llm.words import split_words

GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU %s Public License as "
    "published by the Free Software Foundation, either version %s of the License, or (at your option) any later version."
)


def test_phrases_equal_a_plain_search(spark):
    rnd = random.Random(4)
    words = sorted({w for p in licence_scan.PHRASES for w in p.split()} | {"x", "licensed", "0"})
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randrange(300))) for _ in range(150)]
    texts += ["Under the MIT license. under, the mit License", "CC BY-NC 4.0 cc-by-nc-by-nc", None, "", "...", "cc by", "under the mit license " * 3000]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    for row in licence_scan.scan_licences(docs).collect():
        plain = "".join(c if c.isalnum() else " " for c in (texts[row.doc_id] or "").lower()).split()
        places = [
            (i, label)
            for phrase, label in licence_scan.PHRASES.items()
            for i in range(len(plain))
            if plain[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_phrases) == (len(plain), len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.phrase_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.phrase_labels.split(",")) <= set(row.labels.split(",")) | {""}


def test_notices_with_changed_words_are_covered():
    automaton = licence_scan.Automaton(licence_scan.PHRASES, licence_scan.TEMPLATES)
    for label, text in licence_scan.TEMPLATES:
        changed = text.split()
        if len(changed) > 15:
            changed[len(changed) // 2] = "changed"
        _, spans = automaton.scan(split_words(pa.array(["some words " + " ".join(changed) + " and more"])).hashes)
        assert label in {s[2] for s in spans}
    assert automaton.scan(split_words(pa.array(["the terms of this license and the file"])).hashes) == ([], [])


@pytest.mark.parametrize(
    ("notice", "labels"),
    [
        (GNU % ("General", "2"), {"gpl-2"}),
        (GNU % ("General", "3"), {"gpl-3"}),
        (GNU % ("Lesser General", "2.1"), {"lgpl-2.1"}),
        (GNU % ("Lesser General", "3"), {"lgpl-3"}),
        (GNU % ("Affero General", "3"), {"agpl-3"}),
        ("This work is licensed under the GNU General Public License, version 2.", {"gpl-2"}),
        ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", {"cc-by"}),
        ("licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 2.5 License", {"cc-by-nc-sa"}),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", {"isc"}),
        ("Licensed under the Apache License, Version 1.1", set()),
        ("You may copy it under the terms of version 2 of the GNU General Public License.", {"gpl-2"}),
        ("This tool is released under GPLv3.", {"gpl-3"}),
        ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n Copyright", {"gpl-3"}),
        ("Photo by someone, CC BY-SA 4.0", {"cc-by-sa"}),
        ("Photo by someone, CC BY-NC-SA 4.0", {"cc-by-nc-sa"}),
        ("The contents of this file are subject to the Mozilla Public License Version 1.1 (the License)", {"mpl-1.1"}),
        ("available under the terms of the Eclipse Public License v2.0", {"epl-2"}),
        ("This is free and unencumbered software released into the public domain.", {"unlicense"}),
        ("marked with CC0 1.0 Universal", {"cc0"}),
    ],
)
def test_licences_and_versions_are_told_apart(notice, labels):
    automaton = licence_scan.Automaton(licence_scan.PHRASES, licence_scan.TEMPLATES)
    assert {s[2] for s in automaton.scan(split_words(pa.array([notice])).hashes)[1]} == labels


def test_automaton_knows_exactly_the_runs_of_its_texts():
    rnd = random.Random(8)
    texts = [" ".join(rnd.choice("abc") for _ in range(rnd.randrange(2, 14))) for _ in range(12)]
    automaton = licence_scan.Automaton({}, [("t", t) for t in texts])
    letters = sorted({w for t in texts for w in t.split()})
    runs = {tuple(t.split()[i:j]) for t in texts for i in range(len(t.split())) for j in range(i + 1, len(t.split()) + 1)}
    for _ in range(3000):
        run, state = tuple(rnd.choice("abc") for _ in range(rnd.randrange(1, 7))), 0
        for word in run:
            state = automaton.next[state].get(letters.index(word)) if state is not None else None
        assert (state is not None) == (run in runs)
