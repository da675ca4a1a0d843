"""Find passages of a benchmark inside documents by SimHash over item-sized windows.

A benchmark item is the multiset of its runs of five words. Documents are read through
windows as long as the item, and a window is a leak when its multiset overlaps the item's by
0.8 or more (weighted Jaccard similarity).

Windows get 64-bit SimHash fingerprints. Two multisets with that overlap differ in about ten
of the 64 bits, with a standard deviation of three, and all fingerprints within ``RADIUS``
bits are looked up: cut into ``RADIUS + 1`` blocks, two such fingerprints agree in one block at least.
Candidates are then compared exactly. Fingerprints are only made around shingles of the benchmark, and in
the sizes of items that the document's shingles can cover; all other windows fall short of 0.8 for certain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.words import in_chunks, mix, shingles, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BITS = 64
RADIUS = 21
# Benchmarks are sent to the tasks in parts of about this much text.
PART_BYTES = 8 << 20


def _votes(hashes: np.ndarray) -> np.ndarray:
    """Each hash's bits as +1 and -1."""
    return (np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) << 1) - 1


def _packed(sums: np.ndarray) -> np.ndarray:
    """Fingerprints of summed votes."""
    return np.packbits(sums > 0, axis=1).view(np.uint64).reshape(-1)


@dataclass
class _Length:
    """Items with the same number of shingles and the lookup tables of their fingerprints."""

    items: np.ndarray
    prints: np.ndarray
    blocks: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]


class Benchmark:
    """Items prepared for lookup. Items without words can't leak and are left out."""

    def __init__(self, ids: list[int | None], texts: list[str | None]) -> None:
        words = split_words(pa.array(texts, pa.string()))
        hashes, owner = shingles(words, SHINGLE_WORDS)
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        self.ids = ids
        self.bags = [np.sort(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.words = np.diff(words.bounds)
        self.known = np.unique(hashes)
        # Items under five words are one shingle of all their words and match only as a whole.
        self.short = sorted({int(n) for n in self.words if 0 < n < SHINGLE_WORDS})
        self.by_length: dict[int, _Length] = {}
        sizes = self.sizes = np.diff(ends)
        # Each known shingle's items, and how often it stands in them.
        parts = [np.unique(bag, return_counts=True) for bag in self.bags]
        shingle = np.searchsorted(self.known, np.concatenate([np.zeros(0, np.uint64), *(v for v, _ in parts)]))
        order = np.argsort(shingle, kind="stable")
        self.holders = np.repeat(np.arange(len(parts)), [len(v) for v, _ in parts])[order]
        self.held = np.concatenate([np.zeros(0, np.int64), *(n for _, n in parts)])[order]
        self.holder_bounds = np.searchsorted(shingle[order], np.arange(len(self.known) + 1))
        for size in np.unique(sizes[self.words >= SHINGLE_WORDS]):
            items = np.flatnonzero((sizes == size) & (self.words >= SHINGLE_WORDS))
            prints = _packed(np.stack([_votes(self.bags[i]).sum(axis=0) for i in items]))
            self.by_length[int(size)] = _Length(items, prints, self._index(prints))

    @staticmethod
    def _index(prints: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each block of bits: shift, mask, and items sorted by the block's value with bounds."""
        edges = np.linspace(0, BITS, RADIUS + 2).astype(int)
        found = []
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            mask = (1 << int(high - low)) - 1
            value = ((prints >> np.uint64(low)) & np.uint64(mask)).astype(np.int64)
            order = np.argsort(value, kind="stable")
            starts = np.searchsorted(value[order], np.arange(mask + 2))
            found.append((int(low), mask, order, starts[:-1], starts[1:]))
        return found

    def possible_sizes(self, known: np.ndarray) -> np.ndarray:
        """Sizes of the items that ``known`` shingles cover far enough for an alike window."""
        first, n = self.holder_bounds[known], np.diff(self.holder_bounds)[known]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
        covered = np.bincount(self.holders[at], self.held[at], minlength=len(self.sizes))
        possible = (covered >= SIMILARITY * self.sizes) & (self.words >= SHINGLE_WORDS)
        return np.unique(self.sizes[possible])

    def near(self, size: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (window, item) with fingerprints at most ``RADIUS`` bits apart."""
        own = self.by_length[size]
        pairs = []
        for low, mask, order, starts, stops in own.blocks:
            value = ((prints >> np.uint64(low)) & np.uint64(mask)).astype(np.int64)
            n = stops[value] - starts[value]
            window = np.repeat(np.arange(len(prints)), n)
            at = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[value], n)
            item = order[at]
            close = np.bitwise_count(prints[window] ^ own.prints[item]) <= RADIUS
            pairs.append(window[close] * len(own.items) + item[close])
        pairs = np.unique(np.concatenate(pairs))
        return pairs // len(own.items), own.items[pairs % len(own.items)]


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets of hashes."""
    values, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(inverse[: len(a)], minlength=len(values))
    y = np.bincount(inverse[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / max(1, np.maximum(x, y).sum()))


def _runs(hits: np.ndarray, reach: int, total: int) -> list[tuple[int, int]]:
    """Ranges of window starts that touch a hit, merged where they meet."""
    cut = np.flatnonzero(np.diff(hits) >= reach)
    first, last = np.r_[hits[0], hits[cut + 1]], np.r_[hits[cut], hits[-1]]
    return [(max(0, int(a) - reach + 1), max(1, min(int(b), total - reach) + 1)) for a, b in zip(first, last, strict=True)]


def leaks_in(hashes: np.ndarray, hits: np.ndarray, sizes: np.ndarray, benchmark: Benchmark) -> dict[int, tuple[float, int]]:
    """item -> (similarity, first shingle) of the best window of one document for each leaked item."""
    found: dict[int, tuple[float, int]] = {}
    for size in sizes.tolist():
        for start, stop in _runs(hits, size, len(hashes)):
            stop = max(stop, start + 1)
            part = hashes[start : stop + size - 1]
            sums = np.zeros((len(part) + 1, BITS), dtype=np.int32)
            np.cumsum(_votes(part), axis=0, out=sums[1:])
            width = min(size, len(part))
            prints = _packed(sums[width:] - sums[:-width])
            for window, item in zip(*benchmark.near(size, prints), strict=True):
                alike = overlap(part[window : window + width], benchmark.bags[item])
                if alike >= SIMILARITY and alike > found.get(item, (0.0, 0))[0]:
                    found[int(item)] = (alike, start + int(window))
    return found


def _finder(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (doc_id, text_key, item_id, similarity, first_word) from rows (doc_id, text_key, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(*shared.value)
        for batch in batches:
            for part in in_chunks(batch):
                words = split_words(part.column(2))
                hashes, owner = shingles(words, SHINGLE_WORDS)
                rows = []
                if len(benchmark.known):
                    at = np.minimum(np.searchsorted(benchmark.known, hashes), len(benchmark.known) - 1)
                    hit = np.flatnonzero(benchmark.known[at] == hashes)
                    starts = np.searchsorted(owner, np.arange(part.num_rows + 1))
                    for doc in np.unique(owner[hit]):
                        own = hit[np.searchsorted(hit, starts[doc]) : np.searchsorted(hit, starts[doc + 1])] - starts[doc]
                        sizes = benchmark.possible_sizes(np.unique(at[own + starts[doc]]))
                        leaks = leaks_in(hashes[starts[doc] : starts[doc + 1]], own, sizes, benchmark)
                        rows += [(doc, item, alike, first) for item, (alike, first) in leaks.items()]
                    rows += _short_leaks(words, benchmark)
                doc, item, alike, first = zip(*rows, strict=True) if rows else ((), (), (), ())
                doc = pa.array(np.array(doc, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(doc),
                        part.column(1).take(doc),
                        pa.array([benchmark.ids[i] for i in item], pa.int64()),
                        pa.array(alike, pa.float64()),
                        pa.array(first, pa.int64()),
                    ],
                    ["doc_id", "text_key", "item_id", "similarity", "first_word"],
                )

    return find


def _short_leaks(words, benchmark: Benchmark) -> list[tuple[int, int, float, int]]:
    """Documents that consist of exactly the words of an item of under five words."""
    lengths = np.diff(words.bounds)
    rows = []
    for length in benchmark.short:
        for doc in np.flatnonzero(lengths == length):
            own = np.uint64(0)
            for k, word in enumerate(words.hashes[words.bounds[doc] : words.bounds[doc + 1]]):
                own = mix(np.array([own], np.uint64) + word + np.uint64(k + 1))[0]
            for item in np.flatnonzero(benchmark.words == length):
                if benchmark.bags[item][0] == own:
                    rows.append((int(doc), int(item), 1.0, 0))
    return rows


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item that a document of ``docs(doc_id, text, ...)`` contains.

    Returns doc_id, text_key (a hash of the text), item_id, the best window's similarity and the
    number of its first word. Case, spacing and punctuation don't matter. An item of under
    five words is only found in a document that has no other words; null, empty and wordless
    texts have and are no leaks. Equal rows of ``docs`` are reported once each. A benchmark of
    any size is sent to the tasks in parts of bounded size, each with a pass over the documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // PART_BYTES + 1
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast(([r.item_id for r in own], [r.text for r in own]))
        leaks = rows.mapInArrow(
            _finder(shared), "doc_id long, text_key long, item_id long, similarity double, first_word long"
        )
        found = leaks if found is None else found.unionByName(leaks)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaky_id"), F.col("text_key").alias("leaky_text")).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["leaky_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == leaks["leaky_text"]
    )
    return docs.join(leaks, same, "left_anti")
