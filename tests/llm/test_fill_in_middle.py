"""Rearranged texts have their parts in place and come back exactly."""

from __future__ import annotations

import hashlib
import random

from keyedlog.llm.fill_in_middle import cut, fill_in_middle, join, restore, rotate


def test_rotation_exchanges_neighbours():
    buffer = bytearray(b"..abcde12..")
    rotate(buffer, 2, 7, 9)
    assert buffer == b"..12abcde.."
    rotate(buffer, 2, 4, 9)
    assert buffer == b"..abcde12.."


def test_parts_and_round_trip():
    rnd = random.Random(6)
    for _ in range(2000):
        text = "".join(rnd.choice("ab<PMS é日\n") for _ in range(rnd.randrange(1, 40)))
        one, two = sorted(rnd.randrange(len(text) + 1) for _ in range(2))
        prefix, middle, suffix = text[:one], text[one:two], text[two:]
        assert cut(text, one, two, False).decode() == f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert cut(text, one, two, True).decode() == f"<S>{suffix}<P>{prefix}<M>{middle}"
        for form in ("psm", "spm"):
            assert join(bytes(cut(text, one, two, form == "spm")), form).decode() == text


def test_documents(spark):
    texts = [None, "", "a", "has <M> inside", "日本語 text", "long é " * 60_000] + [f"document {i} of many" for i in range(300)]
    rows = [(i, t, "c") for i, t in enumerate(texts)] + [(6, texts[6], "c"), (None, "no id", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = restore(fill_in_middle(docs)).collect()
    assert len(found) == len(rows)
    forms = {row.doc_id: row.form for row in found}
    for row in found:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert (row.n, row.restored) == (len(text), text)
        if row.form == "plain":
            assert (row.output, row.prefix_chars, row.middle_chars) == (text, None, None)
        else:
            draws = [int(hashlib.sha256(f"1:{row.doc_id if row.doc_id is not None else ''}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8)]
            one, two = sorted(d % (len(text) + 1) for d in draws)
            assert (row.prefix_chars, row.middle_chars) == (one, two - one)
            assert row.output == cut(text, one, two, row.form == "spm").decode()
    assert [forms[i] for i in (0, 1, 3)] == ["plain"] * 3
    assert set(forms.values()) == {"plain", "psm", "spm"}
    assert restore(fill_in_middle(docs.limit(0))).count() == 0
