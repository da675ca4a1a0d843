"""The toxicity network: gradients, held-out accuracy on made-up insults, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from keyedlog.llm import toxicity
from keyedlog.tasks import ship_package


def made_up_corpus(n: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Random words; toxic texts hold made-up insults, stems with ever new endings."""
    rnd = random.Random(seed)
    word = lambda k: "".join(rnd.choice("aeiourstln") for _ in range(k))
    texts, labels = [], []
    for i in range(n):
        words = [word(rnd.randrange(2, 8)) for _ in range(rnd.randrange(5, 150))]
        if i % 4 == 0:
            for _ in range(3):
                words[rnd.randrange(len(words))] = rnd.choice(["zwork", "brakk"]) + word(3)
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return texts, np.array(labels)


def test_recognises_unseen_forms_in_held_out_texts():
    net = toxicity.train(pa.array(made_up_corpus(800, 1)[0]), made_up_corpus(800, 1)[1])
    texts, labels = made_up_corpus(400, 2)
    logits, _ = toxicity._highest(net, *toxicity._prepared(pa.array(texts)))
    assert np.mean((net.probabilities(logits) >= 0.5) == labels) > 0.95


def test_gradient_lowers_the_loss():
    texts, labels = made_up_corpus(64, 3)
    net = toxicity.Network.start()
    features, number, bounds = toxicity._prepared(pa.array(texts))
    ids = toxicity._ids(number, bounds, np.arange(64), bounds[:-1])
    loss = lambda: np.mean(np.log1p(np.exp(-(2 * labels - 1) * net.forward(net.vectors(*features), ids))))
    before = loss()
    for _ in range(20):
        net.learn(features, ids, labels.astype(float), np.ones(64), 0.01)
    assert loss() < before / 2


def test_trains_in_a_task_that_gets_the_package_by_value(spark):
    ship_package()
    texts, labels = made_up_corpus(60, 4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(i, int(k)) for i, k in enumerate(labels)], "doc_id long, toxic int")
    net = toxicity.train_on_sample(docs, known)
    assert toxicity.score_toxicity(docs, net).where("toxicity between 0 and 1").count() == 60


def test_odd_rows_get_scores(spark):
    rows = [(1, None), (2, ""), (3, "!!"), (4, "word " * 20000), (None, "no id"), (1, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (4, None), (None, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        net = toxicity.train_on_sample(docs, known)
        scored = toxicity.score_toxicity(docs, net).collect()
        assert len(scored) == 6 and all(0 <= r.toxicity <= 1 for r in scored)
    assert toxicity.score_toxicity(docs.limit(0), net).count() == 0
