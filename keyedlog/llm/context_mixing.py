"""A compression-style language model: online logistic mixing of bit predictors by context.

Texts are read as lower-cased bytes. One of the 59 most frequent bytes or the text's end is one symbol, and any
other byte is one of four escapes and a second symbol. Symbols are spelled as decisions in a Huffman tree, one for each
preceding symbol, so a likely letter takes one or two. For each decision several predictors, one per length of the preceding
context and one for the word so far, look up how it went in the training texts. Their log-odds are weighted and summed;
the weights depend on how much the word so far has been seen, start equal for every text and follow
its errors as it is read. A last table corrects log-odds that turn out too high or too low.
The total cost of all decisions in bits gives the text's probability.

Every context of the training texts has counts of its own, so these grow with the texts and no task holds them all.
Texts are dealt into chunks of bounded size. A chunk lists the different contexts and symbols that occur in it, with
their counts in its training texts. The lists are cut by the contexts' hashes into pieces; each piece adds up its
counts and answers every chunk with the log-odds it asked for, and the chunk's texts are scored with these answers.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.words import LETTERS, NON_SPACE, in_chunks, powers, split_words, utf8
from keyedlog.session import cut_lineage

SYMBOLS = 64
# Smaller symbols are bytes, and the end's and larger ones are escapes.
END, ESCAPE = 59, 60
# Lengths of the contexts in bytes; one more context is the word so far.
ORDERS = (2, 5)
# First weights of each predictor, by how often the word so far was seen (from never to very often).
START_WEIGHTS = np.array(
    [
        [0.60, 0.50, 0.45, 0.35, 0.30, 0.25, 0.20, 0.20],
        [0.65, 0.60, 0.55, 0.55, 0.55, 0.55, 0.55, 0.55],
        [0.05, 0.40, 0.65, 0.60, 0.50, 0.40, 0.35, 0.35],
    ],
    np.float32,
)
# Symbols after which the weights are updated for the first time, and at most.
FIRST_STEP, LAST_STEP = 128, 4096
RATE = 1.5
# First decisions of a symbol whose log-odds lie side by side, as many as fill a machine word.
NEAR = 8
# Added to both outcomes of each decision.
PRIOR = 0.15
LEVELS = 24
# Log-odds are passed on in steps of this size.
ODDS_STEP = np.float32(0.1)
# Word counts that tasks hold; the counts of rarer words are joined.
FREQUENT_WORDS = 1 << 19
# Bytes of the texts that are scored together.
CHUNK_TEXTS = 1 << 24
# Bytes of text whose arrays stay in a processor's cache.
_CACHED = 1 << 17
# Bytes of text that are scored side by side.
_SCORED = 1 << 19
# Contexts with their symbols that are sorted at once.
_SORTED = 1 << 21
# Below a context's hash stand the symbol before, the symbol itself and a mark for training texts.
_CONTEXT = ~np.uint64(2 * SYMBOLS * SYMBOLS - 1)
_SCATTER = np.uint64(0x9E3779B97F4A7C15)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# The end of a text stands after the byte values.
_TEXT_END = 256
_IN_WORD = np.r_[LETTERS, False]


def _spread(x: np.ndarray) -> np.ndarray:
    """Hashes of different values with the low bits free, in place."""
    x *= _SCATTER
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x &= _CONTEXT
    return x


def _contexts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Hashes of each byte's contexts, one array per predictor; texts start from empty contexts."""
    value = data.astype(np.uint64) + np.uint64(1)
    key = np.zeros(len(data), np.uint64)
    for k in range(1, max(ORDERS) + 1):
        key[k:] |= value[:-k] << np.uint64(9 * (k - 1))
    # The first bytes of a text have fewer bytes before them.
    for k in range(max(ORDERS)):
        at = offsets[:-1] + k
        key[at[at < offsets[1:]]] &= np.uint64((1 << 9 * k) - 1)
    found = [_spread(key & np.uint64((1 << 9 * k) - 1) | np.uint64(k << 56)) for k in ORDERS]
    # The word so far: the bytes since the last one that isn't part of a word.
    start = np.zeros(len(data), np.int64)
    start[1:] = np.maximum.accumulate(np.where(_IN_WORD[data], 0, np.arange(1, len(data) + 1)))[:-1]
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value * up[: len(data)], out=sums[1:])
    found.append(_spread((sums[:-1] - sums[start]) * down[start] + (key & np.uint64(511))))
    return found


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(lower-cased bytes of all texts with their ends, bounds)."""
    data, offsets = utf8(texts)
    rows = len(offsets) - 1
    bounds = offsets + np.arange(rows + 1)
    out = np.full(len(data) + rows, _TEXT_END, np.uint16)
    keep = np.ones(len(out), bool)
    keep[bounds[1:] - 1] = False
    out[keep] = _LOWER[data]
    return out, bounds


def _read(texts: pa.Array, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(spelled symbols of all texts with their ends, bounds, each of them with its context for each predictor).

    A spelled symbol is the symbol before times ``SYMBOLS``, plus the symbol; a text's end also stands before the next text.
    ``code`` has each byte's symbol and its second one. The second symbol's contexts are those of the byte with the escape.
    """
    data, bounds = _bytes(texts)
    symbols, contexts = code[0, data], _contexts(data, bounds)
    escaped = symbols >= ESCAPE
    if escaped.any():
        at = np.repeat(np.arange(len(data)), 1 + escaped)
        second = np.flatnonzero(np.diff(at, prepend=-1) == 0)
        symbols, contexts = symbols[at], [c[at] for c in contexts]
        for context in contexts:
            context[second] = _spread(context[second] | symbols[second])
        symbols[second] = code[1, data[at[second]]]
        bounds = bounds + np.r_[0, np.cumsum(escaped)][bounds]
    spelled = np.r_[np.uint8(END), symbols[:-1]].astype(np.int32) * SYMBOLS + symbols
    low = spelled.astype(np.uint64) << np.uint64(1)
    return spelled, bounds, [c | low for c in contexts]


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where each different value of a sorted array begins."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return np.flatnonzero(new)


def _merged(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different pairs with the sums of their counts, from runs that are sorted themselves."""
    pair, n = np.concatenate([np.zeros(0, np.uint64), *pairs]), np.concatenate([np.zeros(0, np.int64), *counts])
    if len(pairs) > 1:
        order = np.argsort(pair, kind="stable")
        pair, n = pair[order], n[order]
    first = _firsts(pair)
    return pair[first], np.add.reduceat(n, first) if len(first) else n


def spelling(follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the two symbols of each byte and of the end, how often each symbol follows each other one).

    ``follows[a, b]`` counts how often byte b, or the end, follows byte a or an earlier text's end.
    """
    order = np.argsort(-follows.sum(axis=0)[:256], kind="stable")
    code = np.zeros((2, _TEXT_END + 1), np.uint8)
    code[0, order[:END]], code[0, _TEXT_END] = np.arange(END), END
    rare = np.arange(256 - END)
    code[0, order[END:]], code[1, order[END:]] = ESCAPE + rare // SYMBOLS, rare % SYMBOLS
    weights = np.full((SYMBOLS, SYMBOLS), 0.5)
    last = np.where(code[0] >= ESCAPE, code[1], code[0])
    np.add.at(weights, (last[:, None], code[0][None, :]), follows)
    np.add.at(weights, (code[0, order[END:]], code[1, order[END:]]), follows.sum(axis=0)[order[END:]])
    return code, weights


class Sums:
    """Counts of pairs, added run by run; runs are merged as they add up, so that few copies of a pair are held."""

    def __init__(self) -> None:
        self.pairs, self.counts = [], []

    def add(self, pairs: np.ndarray, counts: np.ndarray) -> None:
        self.pairs.append(pairs)
        self.counts.append(counts)
        if sum(map(len, self.pairs[1:])) > max(_SORTED // 4, len(self.pairs[0]) // 2):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted different pairs with their counts."""
        pairs, counts = _merged(self.pairs, self.counts)
        self.pairs, self.counts = [pairs], [counts]
        return pairs, counts


class Answers:
    """The log-odds of the decisions that spell a symbol in a context, for all pairs of both that a chunk asked for."""

    def __init__(self, pairs: np.ndarray, seen: np.ndarray, odds: np.ndarray, length: np.ndarray) -> None:
        """``odds`` follow each other, as many for each pair as its symbol has decisions."""
        size = length[_spelled(pairs)]
        # Scattered, so that the symbols of one context don't crowd one place of the table.
        keys = pairs * _SCATTER
        order = np.argsort(keys)
        self.keys, self.seen, self.odds = keys[order], seen[order], odds
        self.first = (np.cumsum(size) - size)[order].astype(np.int32)
        # Most symbols have few decisions: those of a pair are read at once.
        self.near = np.zeros((len(keys), NEAR), np.int8)
        for number in range(NEAR if len(odds) else 0):
            self.near[:, number] = odds.take(self.first + number, mode="clip")
        bits = len(pairs).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        there = np.bincount((self.keys >> self.shift).astype(np.int64), minlength=1 << bits).astype(np.int32)
        self.starts = np.cumsum(there, dtype=np.int32) - there
        # Where several keys share a slot, its start is inverted; others need no look at the keys.
        np.invert(self.starts, out=self.starts, where=there > 1)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The place of each pair, all of which must have been asked for."""
        keys = pairs * _SCATTER
        at = self.starts[keys >> self.shift]
        low = np.flatnonzero(at < 0)
        at[low] = ~at[low]
        low = low[self.keys[at[low]] < keys[low]]
        while len(low):
            at[low] += 1
            low = low[self.keys[at[low]] < keys[low]]
        return at


def _spelled(pairs: np.ndarray) -> np.ndarray:
    return (pairs & ~_CONTEXT).astype(np.int32) >> 1


class Model:
    """The spelling of symbols as decisions, and the cost of texts by the log-odds of these decisions."""

    def __init__(self, code: np.ndarray, weights: np.ndarray) -> None:
        """``code`` gives the two symbols of each byte and of the end, and ``weights`` how often symbols follow each other."""
        self.code = code
        paths = [path for row in weights for path in self._tree(row)]
        self.length = np.array([len(p) for p in paths], np.int32)
        self.first = (np.cumsum(self.length) - self.length).astype(np.int32)
        self.node = np.array([n for p in paths for n, _ in p], np.int32)
        self.bit = np.array([b for p in paths for _, b in p], np.float32)
        self.sign = 2 * self.bit - 1

    def _decisions(self, spelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each decision of the spelled symbols: (which symbol it belongs to, its number there)."""
        length = self.length[spelled]
        of = np.repeat(np.arange(len(length)), length)
        return of, np.arange(len(of)) - (np.cumsum(length, dtype=np.int64) - length)[of]

    def learned(self, pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(how often each pair's context was seen, log-odds of each pair's decisions) from sorted pairs and their counts.

        All symbols that were seen in a context must be among its pairs.
        """
        row = np.cumsum(np.diff(pairs & _CONTEXT, prepend=~pairs[:1]) != 0) - 1
        seen, odds = [np.zeros(0, np.uint8)], [np.zeros(0, np.int8)]
        for start in range(0, int(row[-1]) + 1 if len(row) else 0, 1 << 13):
            a, b = np.searchsorted(row, [start, start + (1 << 13)])
            spelled, times, context = _spelled(pairs[a:b]), n[a:b], row[a:b] - start
            of, number = self._decisions(spelled)
            at = self.first[spelled][of] + number
            cell = context[of] * SYMBOLS + self.node[at]
            total, one = np.bincount(cell, times[of]), np.bincount(cell, times[of] * self.bit[at])
            log = np.log((one + PRIOR) / (total - one + PRIOR)) / ODDS_STEP
            odds.append(np.clip(np.rint(log), -127, 127).astype(np.int8)[cell])
            seen.append(np.minimum(7, np.log2(np.bincount(context, times) + 1) / 2).astype(np.uint8)[context])
        return np.concatenate(seen), np.concatenate(odds)

    @staticmethod
    def _tree(weights: np.ndarray) -> list[list[tuple[int, int]]]:
        """Each symbol's decisions (node, bit) from the root of a Huffman tree."""
        paths: list[list[tuple[int, int]]] = [[] for _ in weights]
        heap = [(float(w), s, [s]) for s, w in enumerate(weights)]
        heapq.heapify(heap)
        for node in range(len(weights) - 1):
            zero, one = heapq.heappop(heap), heapq.heappop(heap)
            for bit, (_, _, symbols) in enumerate((zero, one)):
                for s in symbols:
                    paths[s].append((node, bit))
            heapq.heappush(heap, (zero[0] + one[0], min(zero[1], one[1]), zero[2] + one[2]))
        return [p[::-1] for p in paths]

    def bits(self, texts: pa.Array, known: Answers) -> np.ndarray:
        """The cost of each text in bits."""
        rows = len(texts)
        cost = np.zeros(rows)
        if not rows:
            return cost
        found = []
        for part in in_chunks(pa.RecordBatch.from_arrays([texts], ["text"]), size=_CACHED):
            spelled, bounds, pairs = _read(part.column(0), self.code)
            places = [known.find(pair) for pair in pairs]
            found.append((np.diff(bounds), spelled, known.seen[places[-1]], *places))
        size, spelled, seen, *places = map(np.concatenate, zip(*found, strict=True))
        bounds = np.r_[0, np.cumsum(size)]
        texts_of = np.repeat(np.arange(rows), size)
        # Steps grow, so that short texts adapt as well and long ones take few.
        ends, step = [0], FIRST_STEP
        while ends[-1] < size.max():
            ends.append(ends[-1] + step)
            step = min(2 * step, LAST_STEP)
        words = known.near.view(np.int64).reshape(-1)
        weights = np.tile(START_WEIGHTS, rows)
        shift = np.zeros(rows * LEVELS, np.float32)
        for start, stop in zip(ends[:-1], ends[1:], strict=True):
            there = np.clip(size - start, 0, stop - start)
            at = np.arange(there.sum()) + np.repeat(bounds[:-1] + start - (np.cumsum(there) - there), there)
            # Symbols with more decisions come first, so those that have a further one stand at the front.
            length = self.length[spelled[at]]
            order = np.argsort((SYMBOLS - length).astype(np.uint8), kind="stable")
            at, length = at[order], length[order]
            text, path, place = texts_of[at], self.first[spelled[at]].astype(np.int64), [x[at] for x in places]
            near = [words[x].view(np.int8).reshape(-1, NEAR) for x in place]
            gate, level_of = text * 8 + seen[at], text * LEVELS
            weight = [w[gate] for w in weights]
            spent, slopes = np.zeros(len(at)), np.zeros((len(weights), len(at)))
            met, missed = np.full(rows * LEVELS, 50), np.zeros(rows * LEVELS)
            for number, n in enumerate(len(at) - np.cumsum(np.bincount(length))[:-1]):
                sign = self.sign[path[:n] + number]
                if number < NEAR:
                    inputs = [x[:n, number] * ODDS_STEP for x in near]
                else:
                    inputs = [known.odds[known.first[x[:n]] + number] * ODDS_STEP for x in place]
                mixed = sum(w[:n] * x for w, x in zip(weight, inputs, strict=True))
                level = level_of[:n] + np.clip(mixed + LEVELS / 2, 0, LEVELS - 1).astype(np.int64)
                against = np.exp(-sign * np.clip(mixed + shift[level], -14, 14))
                error = sign * (against / (1 + against))
                spent[:n] += np.log(1 + against)
                for slope, x in zip(slopes, inputs, strict=True):
                    slope[:n] += error * x
                met += np.bincount(level, minlength=rows * LEVELS)
                missed += np.bincount(level, error, rows * LEVELS)
            cost += np.bincount(text, spent, rows) / np.log(2)
            # Follow the errors of this step before reading the next one.
            n = np.bincount(gate, length, rows * 8) + 50
            for w, slope in zip(weights, slopes, strict=True):
                w += (RATE * np.bincount(gate, slope, rows * 8) / n).astype(np.float32)
            shift += (missed / met).astype(np.float32)
        return cost


def follow_counts(texts: pa.Array) -> np.ndarray:
    """How often each byte or end follows each other one."""
    data, _ = _bytes(texts)
    before = np.r_[np.uint16(_TEXT_END), data[:-1]].astype(np.int64)
    return np.bincount(before * (_TEXT_END + 1) + data, minlength=(_TEXT_END + 1) ** 2)


def _follow_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (pair, n) from rows (text, learned): what follows what in training texts, and as pair -1 the bytes of all texts."""
    total, size = np.zeros((_TEXT_END + 1) ** 2, np.int64), 0
    for batch in batches:
        size += len(utf8(batch.column(0))[0])
        for part in in_chunks(batch.filter(batch.column(1)), size=_CACHED):
            total += follow_counts(part.column(0))
    met = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, met]), pa.array(np.r_[size, total[met]])], ["pair", "n"])


def _zipped(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unzipped(data: bytes, size: int, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


def _counted(pairs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different pairs, and how often each was marked as one of a training text."""
    pair = np.concatenate(pairs)
    pair.sort()
    marks = np.cumsum(pair & np.uint64(1), dtype=np.int64)
    pair >>= np.uint64(1)
    first = _firsts(pair)
    return pair[first] << np.uint64(1), np.diff(marks[np.r_[first[1:], len(pair)] - 1], prepend=0) if len(first) else marks


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (chunk, texts) from rows with a chunk: those of one chunk together, as compressed Arrow data."""
    for batch in batches:
        chunk = batch.column("chunk").to_numpy()
        order = np.argsort(chunk, kind="stable")
        first = _firsts(chunk[order])
        for start, stop in zip(first, [*first[1:], len(order)], strict=True):
            part = batch.take(pa.array(order[start:stop]))
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(part)
            columns = [pa.array([chunk[order[start]]]), pa.array([out.getvalue().to_pybytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "texts"])


def _unpacked_texts(packed: pa.Array | pa.ChunkedArray, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of packed texts, in batches of about ``size`` bytes of text."""
    for texts in packed:
        for batch in pa.ipc.open_stream(texts.as_buffer()):
            yield from in_chunks(batch, size=size)


def packed_texts(chunked: DataFrame, chunks: int) -> DataFrame:
    """Rows (chunk, texts): the texts of each chunk in one partition, compressed on their way and while they wait."""
    return chunked.mapInArrow(_packed, "chunk long, texts binary").repartition(chunks, "chunk")


_ASKED = "chunk long, piece long, size long, pairs binary, counts binary"


def _asking(model: Model, piece_bits: int) -> Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a chunk of packed texts asks of each piece: different pairs in it, with their counts in its training texts."""

    def ask(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, held = Sums(), []
        for batch in batches:
            for part in _unpacked_texts(batch.column("texts"), _CACHED):
                _, bounds, pairs = _read(part.column("text"), model.code)
                mark = np.repeat(part.column("learned").to_numpy(zero_copy_only=False).astype(np.uint64), np.diff(bounds))
                held += [pair | mark for pair in pairs]
                if sum(map(len, held)) > _SORTED:
                    sums.add(*_counted(held))
                    held = []
        if held:
            sums.add(*_counted(held))
        pairs, counts = sums.total()
        pieces, cuts = np.unique(pairs >> np.uint64(64 - piece_bits), return_index=True)
        cuts = [*cuts.tolist(), len(pairs)]
        spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        columns = [
            pa.array([key[0].as_py()] * len(spans), pa.int64()),
            pa.array(pieces.astype(np.int64)),
            pa.array(np.diff(cuts)),
            pa.array([_zipped(np.diff(pairs[x], prepend=np.uint64(0))) for x in spans], pa.binary()),
            pa.array([_zipped(counts[x]) for x in spans], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["chunk", "piece", "size", "pairs", "counts"])

    return ask


_ANSWERED = "chunk long, piece long, size long, n_odds long, pairs binary, seen binary, odds binary"


def _answering(model: Model) -> Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The answers of a piece to all chunks that asked it."""

    def answer(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, sums = [], Sums()
        for batch in batches:
            for row in batch.select(["chunk", "size", "pairs", "counts"]).to_pylist():
                asked.append((row["chunk"], row["size"], row["pairs"]))
                pairs = np.cumsum(_unzipped(row["pairs"], row["size"], "<u8"), dtype=np.uint64)
                sums.add(pairs, _unzipped(row["counts"], row["size"], "<i8"))
        known, n = sums.total()
        seen, odds = model.learned(known, n)
        length = model.length[_spelled(known)]
        first = np.cumsum(length, dtype=np.int64) - length
        for chunk, size, packed in asked:
            wanted = np.cumsum(_unzipped(packed, size, "<u8"), dtype=np.uint64)
            at = np.searchsorted(known, wanted)
            of, number = model._decisions(_spelled(wanted))
            found = odds[first[at][of] + number]
            row = [chunk, key[0].as_py(), size, len(found), packed, _zipped(seen[at]), _zipped(found)]
            names = ["chunk", "piece", "size", "n_odds", "pairs", "seen", "odds"]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names)

    return answer


def unpacked(model: Model, answers: pa.Table) -> Answers:
    """The answers of all pieces to one chunk."""
    rows = sorted(answers.to_pylist(), key=lambda row: row["piece"])
    pairs = [np.cumsum(_unzipped(row["pairs"], row["size"], "<u8"), dtype=np.uint64) for row in rows]
    seen = [_unzipped(row["seen"], row["size"], "u1") for row in rows]
    odds = [_unzipped(row["odds"], row["n_odds"], "i1") for row in rows]
    return Answers(*map(np.concatenate, (pairs, seen, odds)), model.length)


def in_text_chunks(texts: DataFrame) -> tuple[DataFrame, Model, int]:
    """(``texts(doc_id, text, learned)`` with their chunk, the spelling of their symbols, number of chunks)."""
    follows = texts.select("text", "learned").mapInArrow(_follow_counts, "pair long, n long")
    found = {row.pair: row.n for row in follows.groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    chunks = 1 + found.pop(-1, 0) // CHUNK_TEXTS
    counts = np.zeros((_TEXT_END + 1) ** 2, np.int64)
    counts[list(found)] = list(found.values())
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))
    return texts.withColumn("chunk", chunk), Model(*spelling(counts.reshape(_TEXT_END + 1, -1))), chunks


def learned_odds(chunked: DataFrame, model: Model, chunks: int) -> DataFrame:
    """For each chunk, the log-odds that all training texts give for what occurs in it."""
    # The scoring packs the same rows in the same way, so that both share one shuffle of the texts.
    asked = packed_texts(chunked, chunks).groupBy("chunk").applyInArrow(_asking(model, chunks.bit_length()), _ASKED)
    return asked.groupBy("piece").applyInArrow(_answering(model), _ANSWERED)


def _word_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (word, n) from rows (text): words as hashes, white space apart, each text with an end."""
    for batch in batches:
        for part in in_chunks(batch, size=1 << 21):
            word, n = np.unique(split_words(part.column(0), NON_SPACE).hashes, return_counts=True)
            word, n = np.r_[word, np.uint64(0)], np.r_[n, part.num_rows]
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def _scorer(model: Model, frequent) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def score(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        known, log_count = frequent.value
        answers = unpacked(model, answers)
        found = []
        for part in _unpacked_texts(texts["texts"], _SCORED):
            text = part.column("text")
            words = split_words(text, NON_SPACE)
            owner, hashes = words.owner(), words.hashes.view(np.int64)
            rows = part.num_rows
            at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
            hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            logs = np.bincount(owner[hit], log_count[at[hit]], rows) if hit.any() else np.zeros(rows)
            rare = hashes[~hit]
            ends = np.r_[0, np.cumsum(np.bincount(owner[~hit], minlength=rows))].astype(np.int32)
            columns = [
                part.column("doc_id"), part.column("text_key"), pa.array(np.diff(words.bounds) + 1),
                pa.array(np.bincount(owner[hit], minlength=rows)), pa.array(logs),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(rare)), pa.array(model.bits(text, answers)),
            ]
            found.append(pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_tokens", "n_known", "logs", "rare", "bits"]))
        return pa.Table.from_batches(found)

    return score


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Score every row of ``docs(doc_id, text, ...)`` by models of the rows for which ``learned`` is true.

    Returns doc_id, n_tokens (words apart by white space, and an end), n_known (those that occur in
    training), train_tokens, base_score (log10 probability by smoothed word counts) and score (log10
    probability by context mixing). Null texts are empty ones, which hold just the end. Repeated rows are
    learned and scored once each.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    counts = docs.where("learned").select("text").mapInArrow(_word_totals, "word long, n long")
    counts = cut_lineage(counts.groupBy("word").agg(F.sum("n").alias("n")))
    # The end's entry stands in the table also when there are no training texts.
    total, distinct, ends = counts.agg(F.sum("n"), F.count("n"), F.sum(F.when(F.col("word") == 0, F.col("n")))).first()
    total, ends = total or 0, ends or 0
    top = counts.where("word <> 0").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    word, n = top["word"].to_numpy(), top["n"].to_numpy()
    order = np.argsort(word)
    frequent = spark.sparkContext.broadcast((word[order], np.log10(n[order] + 0.1)))

    chunked, model, chunks = in_text_chunks(docs.withColumn("text_key", F.xxhash64("text")))
    answers = learned_odds(chunked, model, chunks).repartition(chunks, "chunk")
    scored = cut_lineage(
        packed_texts(chunked, chunks)
        .groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(
            _scorer(model, frequent),
            "doc_id long, text_key long, n_tokens long, n_known long, logs double, rare array<long>, bits double",
        )
    )
    # Words outside the tasks' table get their counts by a join, once per different row.
    rare = scored.where(F.size("rare") > 0).dropDuplicates(["doc_id", "text_key"])
    rare = rare.select(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_text"), F.explode("rare").alias("word"))
    rare = (
        rare.join(counts, "word", "left")
        .groupBy("of_id", "of_text")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_logs"), F.count("n").alias("rare_known"))
    )
    joined = scored.join(rare, scored["doc_id"].eqNullSafe(rare["of_id"]) & (scored["text_key"] == rare["of_text"]), "left")
    norm = float(np.log10(total + 0.1 * (distinct + 1)))
    end = float(np.log10(ends + 0.1))
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + end - F.col("n_tokens") * norm).alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"),
    )
