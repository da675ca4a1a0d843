"""A small recurrent network that scores texts for toxicity.

Each word enters as a vector for the word itself and one averaged over its character sequences,
those at its start marked as such, so inflected and unseen forms are recognised. A
gated recurrent layer runs over a window of words in each direction, attention pools its states,
and a logistic output scores the window. Windows overlap and cover the whole text; the most
toxic one decides.

The network is trained in numpy on a bounded sample of labelled documents. As labels belong to
documents and not to windows, each pass trains on the window that currently scores highest.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.words import Words, in_chunks, mix, split_words

# Labelled documents to learn from, at most so many of each label.
SAMPLE_PER_LABEL = 3000
WINDOW = 32
STRIDE = 24
FEATURES = 1 << 16
WIDTH = 8
STATES = 8
PASSES = 14
BATCH = 256


def _word_features(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word slot per word, character slots, number of character slots per word)."""
    start, end = words.starts[at], words.ends[at]
    slots, owners = [], []
    for n in (3, 4, 5, 6, 7, 8):
        first = words.of_bytes(start, np.minimum(start + n, end))
        slots.append(first + np.uint64(n))
        owners.append(np.arange(len(at)))
        if n <= 5:
            inner = np.maximum(0, end - start - n)
            owner = np.repeat(np.arange(len(at)), inner)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(inner) - inner, inner) + 1 + start[owner]
            slots.append(words.of_bytes(place, place + n))
            owners.append(owner)
    slot, owner = np.concatenate(slots), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    slot = (mix(slot[order]) % np.uint64(FEATURES)).astype(np.int64)
    own = (words.hashes[at] % np.uint64(FEATURES)).astype(np.int64)
    return own, slot, np.bincount(owner, minlength=len(at))


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, first word) of windows that cover every text; the last ends with the text."""
    n = np.diff(bounds)
    count = np.where(n > WINDOW, -(-(n - WINDOW) // STRIDE) + 1, 1)
    owner = np.repeat(np.arange(len(n)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return owner, bounds[owner] + np.minimum(place * STRIDE, np.maximum(0, n[owner] - WINDOW))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _summed(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows, each the sum of the ``rows`` whose number in ``at`` is its own."""
    order = np.argsort(at, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(at[order]) > 0][: len(at)])
    out = np.zeros((size, rows.shape[1]), np.float32)
    if len(at):
        out[at[order[first]]] = np.add.reduceat(rows[order], first)
    return out


@dataclass
class Network:
    """Weights of the network; ``forward`` and ``backward`` work on batches of windows."""

    weights: dict[str, np.ndarray]
    scale: tuple[float, float] = (1.0, 0.0)
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    steps: int = 0

    @classmethod
    def start(cls, seed: int = 7) -> Network:
        rnd = np.random.default_rng(seed)
        draw = lambda *shape: rnd.normal(0, 0.3, shape).astype(np.float32)
        weights = {"word": draw(FEATURES, WIDTH) / 3, "chars": draw(FEATURES, WIDTH) / 3}
        for side in ("ahead", "back"):
            weights |= {f"{side}_in": draw(2 * WIDTH, 3 * STATES), f"{side}_own": draw(STATES, 3 * STATES)}
            weights[f"{side}_bias"] = np.zeros(3 * STATES, np.float32)
        return cls(weights | {"look": draw(2 * STATES), "out": draw(2 * STATES), "out_bias": np.zeros(1, np.float32)})

    def vectors(self, own: np.ndarray, slots: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Input vectors of distinct words; one more, all zeros, stands for padding."""
        out = np.zeros((len(own) + 1, 2 * WIDTH), np.float32)
        if len(own):
            out[:-1, :WIDTH] = self.weights["word"][own]
            sums = np.add.reduceat(self.weights["chars"][slots], np.cumsum(count) - count)
            out[:-1, WIDTH:] = sums / np.sqrt(count[:, None])
        return out

    def forward(self, vectors: np.ndarray, ids: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows of word numbers, time first: ``ids`` is (WINDOW, windows)."""
        w, steps = self.weights, len(ids)
        states = np.zeros((steps, ids.shape[1], 2 * STATES), np.float32)
        for side, part, order in (("ahead", slice(0, STATES), range(steps)), ("back", slice(STATES, None), range(steps)[::-1])):
            given = vectors @ w[f"{side}_in"] + w[f"{side}_bias"]
            h = np.zeros((ids.shape[1], STATES), np.float32)
            for t in order:
                x, own = given[ids[t]], h @ w[f"{side}_own"]
                gates = 1 / (1 + np.exp(-(x[:, : 2 * STATES] + own[:, : 2 * STATES])))
                stay, reset = gates[:, :STATES], gates[:, STATES:]
                new = np.tanh(x[:, 2 * STATES :] + reset * own[:, 2 * STATES :])
                if keep is not None:
                    keep.append((side, t, h, stay, reset, new, own[:, 2 * STATES :]))
                h = new + stay * (h - new)
                states[t, :, part] = h
        look = np.where(ids == len(vectors) - 1, np.float32(-1e9), states @ w["look"])
        look = np.exp(look - look.max(axis=0))
        look /= look.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", look, states)
        if keep is not None:
            keep.append((states, look, pooled))
        return pooled @ w["out"] + w["out_bias"]

    def learn(self, features: tuple, ids: np.ndarray, wanted: np.ndarray, weight: np.ndarray, rate: float) -> None:
        """One step of gradient descent (Adam) on windows with labels ``wanted``."""
        own, slots, count = features
        words, local = np.unique(ids, return_inverse=True)
        local = local.reshape(ids.shape)
        real = words[words < len(own)]
        ends = np.cumsum(count)
        n = count[real]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat((ends - count)[real], n)
        vectors = self.vectors(own[real], slots[at], n)
        # Half of the words are shown by their characters only, so that forms never seen count too.
        shown = np.random.default_rng(self.steps).random((len(vectors), 1)) < 0.5
        vectors[:, :WIDTH] *= shown
        kept: list = []
        error = (_sigmoid(self.forward(vectors, local, kept)) - wanted) * weight / len(wanted)
        states, look, pooled = kept.pop()
        w, g = self.weights, {}
        g["out"], g["out_bias"] = pooled.T @ error, error.sum(keepdims=True)
        back = error[:, None] * w["out"]
        through = np.einsum("tbh,bh->tb", states, back)
        through = look * (through - (look * through).sum(axis=0))
        g["look"] = np.einsum("tb,tbh->h", through, states)
        d_states = look[:, :, None] * back + through[:, :, None] * w["look"]
        d_vectors = np.zeros_like(vectors)
        for side, part in (("back", slice(STATES, None)), ("ahead", slice(0, STATES))):
            inner = w[f"{side}_own"]
            d_steps = np.zeros((*ids.shape, 3 * STATES), np.float32)
            d_inner = np.zeros_like(inner)
            dh = np.zeros((ids.shape[1], STATES), np.float32)
            for _, t, before, stay, reset, new, own_new in reversed([k for k in kept if k[0] == side]):
                dh = dh + d_states[t, :, part]
                d_new = dh * (1 - stay) * (1 - new**2)
                d_stay = dh * (before - new) * stay * (1 - stay)
                d_reset = d_new * own_new * reset * (1 - reset)
                into = np.concatenate([d_stay, d_reset, d_new * reset], axis=1)
                d_inner += before.T @ into
                dh = dh * stay + into @ inner.T
                into[:, 2 * STATES :] = d_new
                d_steps[t] = into
            d_given = _summed(d_steps.reshape(-1, 3 * STATES), local.reshape(-1), len(vectors))
            g[f"{side}_own"], g[f"{side}_in"], g[f"{side}_bias"] = d_inner, vectors.T @ d_given, d_given.sum(axis=0)
            d_vectors += d_given @ w[f"{side}_in"].T
        d_vectors[:, :WIDTH] *= shown
        g["word"] = _summed(d_vectors[: len(real), :WIDTH], own[real], FEATURES)
        spread = np.repeat(d_vectors[: len(real), WIDTH:] / np.sqrt(n)[:, None], n, axis=0)
        g["chars"] = _summed(spread, slots[at], FEATURES)
        self.steps += 1
        for name, grad in g.items():
            mean, square = self.moments.setdefault(name, (np.zeros_like(w[name]), np.zeros_like(w[name])))
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad**2 - square)
            fix = np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            w[name] -= (rate * fix * mean / (np.sqrt(square) + 1e-6)).astype(np.float32)

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of documents from their highest window logits."""
        return _sigmoid(self.scale[0] * logits + self.scale[1])


def _prepared(texts: pa.Array) -> tuple[tuple, np.ndarray, np.ndarray]:
    """(features of distinct words, their number for each word and a padding, bounds)."""
    words = split_words(texts)
    _, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    return _word_features(words, first), np.r_[number, np.full(WINDOW, len(first))], words.bounds


def _ids(number: np.ndarray, bounds: np.ndarray, owner: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Word numbers of windows, time first; places after the text's end are padding."""
    place = start + np.arange(WINDOW)[:, None]
    return np.where(place < bounds[owner + 1], number[np.minimum(place, len(number) - 1)], number[-1])


def _highest(net: Network, features: tuple, number: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(highest window logit, that window's first word) of each text."""
    owner, start = _windows(bounds)
    vectors = net.vectors(*features)
    logits = np.concatenate(
        [np.zeros(0)]
        + [
            net.forward(vectors, _ids(number, bounds, owner[i : i + 4096], start[i : i + 4096]))
            for i in range(0, len(owner), 4096)
        ]
    )
    order = np.lexsort((-logits, owner))
    best = order[np.searchsorted(owner[order], np.arange(len(bounds) - 1))]
    return logits[best], start[best]


def _prepared_in_chunks(texts: pa.Array) -> tuple[tuple, np.ndarray, np.ndarray]:
    """As ``_prepared``, holding the byte tables of a part of the texts at a time."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    hashes, parts, bounds = [], [], [np.zeros(1, np.int64)]
    for part in in_chunks(batch):
        words = split_words(part.column(0))
        distinct, first = np.unique(words.hashes, return_index=True)
        own, slots, count = _word_features(words, first)
        hashes.append(words.hashes)
        parts.append((distinct, own.astype(np.int32), slots.astype(np.int32), count))
        bounds.append(bounds[-1][-1] + words.bounds[1:])
    hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
    distinct, own, slots, count = (
        np.concatenate(x) if parts else np.zeros(0, np.int64) for x in (zip(*parts, strict=True) if parts else [()] * 4)
    )
    distinct, first = np.unique(distinct, return_index=True)
    n = count[first]
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat((np.cumsum(count) - count)[first], n)
    number = np.r_[np.searchsorted(distinct, hashes), np.full(WINDOW, len(distinct))]
    return (own[first], slots[at], n), number, np.concatenate(bounds)


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> Network:
    """A network fitted to labelled texts; with one label only it scores every text alike."""
    net, rnd = Network.start(seed), np.random.default_rng(seed)
    toxic = np.asarray(toxic, dtype=np.float64)
    if not 0 < toxic.sum() < len(toxic):
        net.scale = (0.0, float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))))
        return net
    features, number, bounds = _prepared_in_chunks(texts)
    # A fifth of the rows is left for calibration.
    aside = np.arange(len(toxic)) % 5 == 4 if len(toxic) >= 50 else np.zeros(len(toxic), bool)
    used = np.flatnonzero(~aside)
    share = toxic[used].mean()
    owner, start = _windows(bounds)
    first = np.searchsorted(owner, np.arange(len(toxic) + 1))
    for turn in range(PASSES):
        any_window = start[first[:-1] + (rnd.random(len(toxic)) * np.diff(first)).astype(np.int64)]
        # Before the network knows anything, toxic texts offer three random windows each.
        picks = [(used, any_window[used])]
        if turn < 2:
            for _ in range(2):
                other = start[first[:-1] + (rnd.random(len(toxic)) * np.diff(first)).astype(np.int64)]
                picks.append((used, other[used]))
        else:
            _, top = _highest(net, features, number, bounds)
            clean = used[toxic[used] == 0]
            picks = [(used, top[used]), (clean, any_window[clean])]
        text, begin = np.concatenate([p[0] for p in picks]), np.concatenate([p[1] for p in picks])
        order = rnd.permutation(len(text))
        for i in range(0, len(order), BATCH):
            part = order[i : i + BATCH]
            wanted = toxic[text[part]]
            weight = np.where(wanted == 1, 0.5 / share, 0.5 / (1 - share))
            ids = _ids(number, bounds, text[part], begin[part])
            net.learn(features, ids, wanted, weight, 0.01 if turn < PASSES - 3 else 0.003)
    logits, _ = _highest(net, features, number, bounds)
    rows = np.flatnonzero(aside) if 0 < toxic[aside].sum() < aside.sum() else used
    net.scale = _calibrated(logits[rows], toxic[rows])
    net.moments = {}
    return net


def _calibrated(logits: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits labels to logits, kept from extremes."""
    a, b = 1.0, 0.0
    for _ in range(50):
        p = _sigmoid(a * logits + b)
        s = p * (1 - p)
        grad = np.array([((p - toxic) * logits).sum() + 0.1 * (a - 1), (p - toxic).sum() + 0.1 * b])
        cross = (s * logits).sum()
        hess = np.array([[(s * logits**2).sum() + 0.1, cross], [cross, s.sum() + 0.1]])
        step = np.linalg.solve(hess, grad)
        a, b = a - np.clip(step[0], -0.5, 0.5), b - np.clip(step[1], -2, 2)
    return float(max(a, 0.05)), float(b)


def _scorer(shared, name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Network(*shared.value)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for part in in_chunks(batch):
                logits, _ = _highest(net, *_prepared(part.column(at)))
                columns = [*part.columns, pa.array(net.probabilities(logits).astype(np.float64))]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, name])

    return score


def train_on_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Network:
    """Train on at most ``per_label`` documents of each label of ``labels(doc_id, toxic)``, in one task.

    Rows without an id or a label of 0 or 1 don't count. The sample is the same in each run.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("id"), "toxic").distinct()
    known = known.withColumn("turn", F.xxhash64("id"))
    picked = [known.where(F.col("toxic") == k).orderBy("turn", "id").limit(per_label) for k in (0, 1)]
    picked = F.broadcast(picked[0].unionByName(picked[1]))
    texts = docs.select("doc_id", "text").join(picked, F.col("doc_id") == F.col("id"))
    # Ids that stand on several rows could bring more than was picked.
    texts = texts.orderBy("turn", "id", F.xxhash64("text")).limit(2 * per_label).select("text", "toxic")
    trained = texts.coalesce(1).mapInArrow(_trainer, "network binary").first()
    return Network(*pickle.loads(trained.network)) if trained else train(pa.array([], pa.string()), np.zeros(0))


def _trainer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the weights and scale learned from all rows (text, toxic), which one task can hold."""
    rows = [batch for batch in batches if batch.num_rows]
    if rows:
        table = pa.Table.from_batches(rows).combine_chunks()
        net = train(table["text"].combine_chunks(), table["toxic"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((net.weights, net.scale))], pa.binary())], ["network"])


def score_toxicity(docs: DataFrame, net: Network, name: str = "toxicity") -> DataFrame:
    """``docs`` with column ``name``, a probability for each text; it replaces a column of that name.

    Whole texts are read. Null, empty and wordless texts are scored as an empty window. Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast((net.weights, net.scale))
    schema = docs.drop(name).withColumn(name, F.lit(0.0)).schema
    return docs.drop(name).mapInArrow(_scorer(shared, name), schema)
