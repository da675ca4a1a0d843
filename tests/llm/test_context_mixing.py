"""Text probabilities: base scores by plain counting, a complete code and gains from training."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from keyedlog.llm import context_mixing as cm


def made_up_texts(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    words = ["".join(random.Random(i).choice("abcdeèfg") for _ in range(2 + i % 6)) for i in range(300)]
    return [" ".join(words[int(rnd.random() ** 2 * 300)] for _ in range(rnd.randrange(1, 200))) for _ in range(n)]


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]


def scored(spark, rows: list[tuple], train: list[str | None]) -> list:
    """Scores of ``rows`` (doc_id, text) by models of the texts ``train``, which are rows of the same table."""
    both = [(i, t, "clash", False) for i, t in rows] + [(-1, t, "clash", True) for t in train]
    docs = spark.createDataFrame(both, "doc_id long, text string, n string, chunk boolean")
    return cm.score_texts(docs, F.col("chunk")).where("doc_id is null or doc_id <> -1").collect()


@pytest.mark.parametrize(("frequent", "chunk"), [(1 << 19, 1 << 25), (20, 1 << 14)])
def test_scores(spark, monkeypatch, frequent, chunk):
    monkeypatch.setattr(cm, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(cm, "CHUNK_TEXTS", chunk)
    train = [*made_up_texts(400, 1), None, "Word wORD"]
    rows = [*enumerate(made_up_texts(40, 2)), (100, None), (101, "word unheard"), (None, "x"), (101, "word unheard")]
    found = scored(spark, rows, train)
    counts = Counter(t for text in train for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter()
    for i, text in rows:
        logs = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens(text))
        expected[i, len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total, round(logs, 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_probabilities_of_all_next_symbols_sum_to_one():
    rnd = np.random.default_rng(0)
    follows = np.zeros((257, 257), int)
    follows[97:130, 97:130] = rnd.integers(0, 9, (33, 33))
    code, weights = cm.spelling(follows)
    assert len({(a, b) if a >= cm.ESCAPE else a for a, b in code.T.tolist()}) == 257
    model = cm.Model(code, weights)
    assert (2.0 ** -model.length.reshape(cm.SYMBOLS, -1)).sum(axis=1) == pytest.approx(1)
    # One context of each predictor, with all symbols after it and made-up counts.
    before = np.uint64(5 * cm.SYMBOLS)
    contexts = np.array([1, 2, 3], np.uint64) << np.uint64(50)
    after = (before + np.arange(cm.SYMBOLS, dtype=np.uint64)) << np.uint64(1)
    pairs = (contexts[:, None] | after).reshape(-1)
    seen, odds = model.learned(pairs, rnd.integers(0, 20, len(pairs)))
    known = cm.Answers(pairs, seen, odds, model.length)
    total = 0
    for pair in after:
        of, number = model._decisions(np.array([int(pair) >> 1]))
        sign = 2 * model.bit[model.first[int(pair) >> 1] + number] - 1
        first = [known.first[known.find(np.array([context | pair]))] for context in contexts]
        mixed = sum(0.4 * known.odds[f[of] + number] * cm.ODDS_STEP for f in first)
        total += np.prod(1 / (1 + np.exp(-sign * mixed)))
    assert total == pytest.approx(1, abs=1e-4)


def test_answers_to_a_full_chunk_take_little_memory():
    # Texts have a different pair of context and symbol for about every twelve bytes of a chunk.
    pairs = np.unique(np.random.default_rng(1).integers(0, 1 << 63, cm.CHUNK_TEXTS // 12, np.uint64) << np.uint64(1))
    model = cm.Model(*cm.spelling(np.ones((257, 257), int)))
    seen, odds = model.learned(pairs, np.ones(len(pairs), int))
    tracemalloc.start()
    known = cm.Answers(pairs, seen, odds, model.length)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 160e6
    assert (known.keys[known.find(pairs)] == pairs * cm._SCATTER).all()


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert cm.score_texts(docs.limit(0), F.lit(True)).count() == 0
    row = cm.score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.base_score == pytest.approx(0)


def test_a_very_long_text(spark):
    long = " ".join(made_up_texts(3000, 4))
    rows = scored(spark, [(1, long), (2, long[:5000])], [long])
    bits = {r.doc_id: -r.score / math.log10(2) for r in rows}
    assert bits[1] / len(long.encode()) == pytest.approx(bits[2] / len(long[:5000].encode()), rel=0.2)


def test_training_texts_make_similar_texts_likelier(spark):
    texts = list(enumerate(made_up_texts(30, 9)))
    total = lambda seen: sum(r.score for r in scored(spark, texts, seen))
    assert total(made_up_texts(300, 10)) > 0.6 * total(["zzz 123"])


def test_every_context_keeps_its_own_counts(spark, monkeypatch):
    monkeypatch.setattr(cm, "CHUNK_TEXTS", 1 << 16)
    rnd = random.Random(3)
    texts = ["".join(rnd.choice("abcdefghijklmnop ") for _ in range(2000)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, i % 3 > 0) for i, t in enumerate(texts)], "doc_id long, text string, learned boolean")
    chunked, model, chunks = cm.in_text_chunks(docs)
    assert chunks > 3
    answers = cm.learned_odds(chunked, model, chunks).toArrow()
    met = {(k, t[max(0, i - k) : i], i < k and i, t[i : i + 1]) for t in texts for i in range(len(t) + 1) for k in cm.ORDERS}
    met |= {("word", t[t.rfind(" ", 0, i) + 1 : i] or t[i - 1 : i], i == 0, t[i : i + 1]) for t in texts for i in range(len(t) + 1)}
    pairs = set()
    follows = Counter((t[i - 5 : i], t[i]) for t in texts[1::3] + texts[2::3] for i in range(5, len(t)))
    sums = Counter()
    for (before, _), n in follows.items():
        sums[before] += n
    for number in range(chunks):
        known = cm.unpacked(model, answers.filter(pc.equal(answers["chunk"], number)))
        pairs |= set(known.keys.tolist())
        mine = [r.text for r in chunked.where(F.col("chunk") == number).limit(1).collect()]
        spelled, _, found = cm._read(pa.array(mine), model.code)
        for i in range(5, 40):
            context = mine[0][i - 5 : i]
            tree = spelled[i] // cm.SYMBOLS * cm.SYMBOLS
            ones = sum(n * model.bit[model.first[tree + model.code[0, ord(c)]]] for (b, c), n in follows.items() if b == context)
            ends = sum(t.endswith(context) for t in texts[1::3] + texts[2::3])
            ones += ends * model.bit[model.first[tree + cm.END]]
            odds = known.odds[known.first[known.find(found[cm.ORDERS.index(5)][i : i + 1])]]
            expected = math.log((ones + cm.PRIOR) / (sums[context] + ends - ones + cm.PRIOR))
            assert odds * cm.ODDS_STEP == pytest.approx(expected, abs=0.06)
    assert len(pairs) == len(met)


def test_rare_bytes_are_learned(spark):
    # Made-up texts: mostly Latin letters and signs that fill the frequent symbols, and a few Thai and Greek words.
    rnd = random.Random(5)
    signs = "abcdefghijklmnopqrstuvwxyz0123456789!#$%&()*+,-./:;<=>?@[]^_{|}~ "
    latin = ["".join(rnd.choice(signs) for _ in range(3000)) for _ in range(60)]
    words = ["สวัสดี", "ขอบคุณ", "ภาษา", "λόγος", "φύσις"]
    other = [" ".join(rnd.choice(words) for _ in range(40)) for _ in range(50)]
    rows = scored(spark, list(enumerate(other[40:])), latin + other[:40])
    size = sum(len(t.encode()) for t in other[40:])
    assert sum(-r.score for r in rows) / math.log10(2) / size < 1
