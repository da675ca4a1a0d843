"""Groups of near-identical documents by weighted MinHash signatures.

A document is the multiset of its runs of five words. Two documents are near copies when
their multisets overlap by 0.8 or more (weighted Jaccard similarity), and groups are the
connected components of these pairs.

1. Every text gets a fingerprint of its word sequence. Texts with equal words are one node
   from here on, however often they occur.
2. A BagMinHash signature per node: each shingle runs Poisson processes over its
   count, cut into the dyadic ranges [0,1), [1,2), [2,4), ... A range is halved down to single
   units only while its first point is early enough to matter, so high counts cost little.
   A signature slot keeps its earliest point, and two documents agree in a slot with a
   probability equal to their similarity.
3. Signatures are cut into bands; nodes that share a band's value meet in a bucket and are
   compared exactly with the bucket's first node, never all with all.
4. Links between two later nodes of a bucket are found through rare items that they share: first
   with one central node for each item, which joins most of a large group, then between
   all nodes that are still in different groups and can be alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.components import components
from keyedlog.llm.words import Words, in_chunks, mix, shingles, split_words
from keyedlog.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_SLOTS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _gaps(key: np.ndarray, point: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Exponential waiting times that depend only on the key and the point's number."""
    bits = mix(key ^ mix(point.astype(np.uint64) * _STEP + np.uint64(1)))
    return -np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / rate


def bag_signatures(item: np.ndarray, count: np.ndarray, owner: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """BagMinHash signatures (texts x slots) of weighted items; texts without items keep zeros."""
    earliest = np.full(texts * slots, np.inf)
    winner = np.zeros(texts * slots, dtype=np.uint64)
    items = np.bincount(owner, minlength=texts)
    # Small texts draw several points per range and round, as each must fill all slots.
    burst = np.maximum(1, -(-2 * slots // np.maximum(items, 1)))

    # One node per dyadic range [0,1), [1,2), [2,4), ... that starts below the count.
    ranges = np.where(count > 1, np.ceil(np.log2(np.maximum(count, 2))).astype(np.int64), 0) + 1
    which = np.repeat(np.arange(len(item)), ranges)
    level = np.arange(len(which)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(low, 1)
    owner, item, count = owner[which], item[which], count[which]

    def node_key(item, low, width):
        return mix(item + mix(low.astype(np.uint64) * _STEP + width.astype(np.uint64)))

    key = node_key(item, low, width)
    point = np.zeros(len(key), dtype=np.int64)
    time = _gaps(key, point, width)
    while len(key):
        single = width == 1
        # Single units: their next points land in slots.
        w = np.flatnonzero(single)
        n = burst[owner[w]]
        which = np.repeat(w, n)
        first = np.cumsum(n) - n
        number = point[which] + np.arange(len(which)) - np.repeat(first, n)
        gaps = _gaps(key[which], number + 1, width[which])
        total = np.cumsum(gaps)
        before = total - gaps
        at = time[which] + before - np.repeat(before[first], n)
        name = mix(key[which] + number.astype(np.uint64) * _STEP)
        slot = owner[which] * slots + (name % np.uint64(slots)).astype(np.int64)
        np.minimum.at(earliest, slot, at)
        won = at == earliest[slot]
        winner[slot[won]] = name[won]
        time[w] += total[first + n - 1] - before[first]
        point[w] += n
        # Wider ranges are halved; one half has the first point, the other waits for its own.
        p = np.flatnonzero(~single)
        half = width[p] // 2
        right = (mix(key[p] ^ _STEP) >> np.uint64(63)).astype(bool)
        halves = []
        for side in (False, True):
            start = low[p] + half * side
            own = node_key(item[p], start, half)
            wait = np.where(right == side, 0.0, _gaps(own, np.zeros(len(p)), half))
            halves.append((owner[p], item[p], count[p], start, half, own, np.zeros(len(p), np.int64), time[p] + wait))
        parts = [(a[w], *rest) for a, *rest in zip((owner, item, count, low, width, key, point, time), *halves, strict=True)]
        owner, item, count, low, width, key, point, time = (np.concatenate(x) for x in parts)
        last = earliest.reshape(texts, slots).max(axis=1)
        keep = (low < count) & (time < last[owner])
        owner, item, count, low, width, key, point, time = (
            x[keep] for x in (owner, item, count, low, width, key, point, time)
        )
    return winner.reshape(texts, slots)


def _counted(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingle, text number, count) of the distinct shingles of each text."""
    item, owner = shingles(words, SHINGLE_WORDS)
    order = np.lexsort((item, owner))
    item, owner = item[order], owner[order]
    new = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (owner[1:] != owner[:-1])][: len(item)])
    return item[new], owner[new], np.diff(np.r_[new, len(item)])


def word_fingerprints(words: Words) -> list[bytes | None]:
    """16 bytes for each text's sequence of words; None for a text without words."""
    n = np.diff(words.bounds)
    place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.bounds[:-1], n).astype(np.uint64)
    out = np.zeros((len(n), 2), dtype=np.uint64)
    some = np.flatnonzero(n)
    for k, salt in enumerate((0x243F6A8885A308D3, 0x13198A2E03707344)):
        if len(some):
            terms = mix(words.hashes ^ mix(place * _STEP + np.uint64(salt)))
            out[some, k] = mix(np.add.reduceat(terms, words.bounds[:-1][some]))
    raw = out.tobytes()
    return [raw[16 * i : 16 * i + 16] if n[i] else None for i in range(len(n))]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text_key, node, bands) from rows (doc_id, text_key, text)."""
    for batch in batches:
        for part in in_chunks(batch):
            words = split_words(part.column(2))
            item, owner, count = _counted(words)
            sign = bag_signatures(item, count, owner, part.num_rows, BANDS * BAND_SLOTS)
            bands = np.zeros((part.num_rows, BANDS), dtype=np.uint64)
            for k in range(BAND_SLOTS):
                bands = mix(bands + sign.reshape(-1, BANDS, BAND_SLOTS)[:, :, k] + np.uint64(k + 1))
            bands += np.arange(BANDS, dtype=np.uint64) * _STEP
            offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS)
            listed = pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64)))
            node = pa.array(word_fingerprints(words), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), node, listed], ["doc_id", "text_key", "node", "bands"]
            )


def _itemised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (node, items) from rows (text): the n-th copy of a shingle is an item of its own."""
    for batch in batches:
        for part in in_chunks(batch):
            words = split_words(part.column(0))
            item, owner, count = _counted(words)
            copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            items = mix(np.repeat(item, count) + copy.astype(np.uint64) * _STEP) >> np.uint64(32)
            ends = np.cumsum(np.bincount(owner, weights=count, minlength=part.num_rows)).astype(np.int32)
            listed = pa.ListArray.from_arrays(
                pa.array(np.r_[np.int32(0), ends]), pa.array(items.astype(np.uint32).view(np.int32))
            )
            yield pa.RecordBatch.from_arrays([pa.array(word_fingerprints(words), pa.binary()), listed], ["node", "items"])


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _compared(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """``pairs(a, b)`` with their weighted Jaccard similarity."""
    first = items.select(F.col("node").alias("a"), F.col("items").alias("a_items"))
    second = items.select(F.col("node").alias("b"), F.col("items").alias("b_items"))
    both = F.size(F.array_intersect("a_items", "b_items"))
    whole = F.size("a_items") + F.size("b_items") - both
    return pairs.join(first, "a").join(second, "b").select("a", "b", (both / whole).alias("similarity"))


def _linked(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` that are near copies."""
    return cut_lineage(_compared(pairs, items).where(F.col("similarity") >= SIMILARITY).select("a", "b"))


def _early_items(pairs: DataFrame, groups: DataFrame, items: DataFrame) -> DataFrame:
    """The items by which nodes of open buckets can still find copies outside their group.

    A bucket is open if a node differs from its first node and isn't in its group. The items of each node
    are put in an order that all share, rare ones first. Alike multisets must then have a common
    item early on, with enough items after it; copies that differ in places of their own
    don't, however many they are. ``left`` counts the items from this one to the last.
    """
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("a_group"))
    met = pairs.join(known, "a", "left").withColumn("a_group", F.coalesce("a_group", "a"))
    known = groups.select(F.col("node").alias("b"), F.col("component").alias("b_group"))
    met = met.join(known, "b", "left").withColumn("b_group", F.coalesce("b_group", "b"))
    met = cut_lineage(met.withColumn("stray", F.col("a_group") != F.col("b_group")))
    heads = met.groupBy("a").agg(F.max("stray").alias("open"), F.count("*").alias("n")).where("open and n > 1").select("a")
    nodes = met.join(heads, "a").groupBy("b", "b_group").agg(F.max("stray").alias("stray"))
    listed = nodes.join(items.select(F.col("node").alias("b"), "items"), "b").select("b", "b_group", "stray", F.explode("items").alias("item"))
    listed = cut_lineage(listed)
    common = listed.groupBy("item").agg(F.count("*").alias("nodes"))
    size = F.size("ordered")
    early = (
        listed.join(common, "item")
        .groupBy("b", "b_group", "stray")
        .agg(F.array_sort(F.collect_list(F.struct("nodes", "item"))).alias("ordered"))
        .select(
            "b", "b_group", "stray", size.alias("size"),
            F.posexplode(F.slice("ordered", F.lit(1), size - F.ceil(size * SIMILARITY).cast("int") + 1)).alias("place", "entry"),
        )
        .select("b", "b_group", "stray", "size", F.col("entry.item").alias("item"), (F.col("size") - F.col("place")).alias("left"))
    )
    return cut_lineage(early)


def _can_be_alike() -> Column:
    """Whether early items x and y are the same one and leave nodes of two groups enough other items to share."""
    needed = (F.col("x.size") + F.col("y.size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    return (
        (F.col("x.item") == F.col("y.item"))
        & (F.col("x.b_group") != F.col("y.b_group"))
        & (F.least("x.left", "y.left") >= needed)
    )


def _central_pairs(early: DataFrame) -> DataFrame:
    """At most one pair for each node and other group, with a node that many others are likely to be near.

    An item's centre is the node that has it earliest, as it can match the most others. Of a
    group's centres a node meets the one with which it shares most early items.
    """
    earliest = F.struct(F.col("left") / F.col("size"), F.col("b"))
    centres = early.groupBy("item").agg(F.max_by(F.struct("b", "b_group", "size", "left"), earliest).alias("centre"))
    centres = centres.select("item", "centre.*")
    met = early.alias("x").join(centres.alias("y"), _can_be_alike())
    met = met.groupBy(F.col("x.b").alias("a"), F.col("y.b").alias("b"), F.col("y.b_group").alias("b_group")).agg(F.count("*").alias("n"))
    return met.groupBy("a", "b_group").agg(F.max_by("b", F.struct("n", "b")).alias("b")).select("a", "b")


def _open_pairs(early: DataFrame) -> DataFrame:
    """All pairs of a node that differs from a bucket's first one and a node of another group that can be alike."""
    x, y = early.where("stray").alias("x"), early.alias("y")
    return x.join(y, _can_be_alike()).select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct()


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """One row (doc_id, text_key, class_id, class_key) per row of ``docs(doc_id, text, ...)``.

    ``class_id`` is the smallest doc_id of the document's group, its own where it has no
    copy. ``text_key`` is a hash of the text, and ``class_key`` names the group even where
    rows of different groups carry the same doc_id. Texts are compared by their lower-cased words,
    so case, spacing and punctuation don't tell copies apart. Texts without words (null,
    empty, only signs) are one group per equal text. A text of fewer than five words is near only to equal ones.
    """
    keyed = docs.select("doc_id", _text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    signed = cut_lineage(
        keyed.mapInArrow(_signed, "doc_id long, text_key long, node binary, bands array<long>").withColumn(
            "node", F.coalesce("node", F.encode(F.col("text_key").cast("string"), "UTF-8"))
        )
    )
    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"))
    nodes = nodes.where(F.length("node") == 16)
    members = nodes.select("node", "first_id", F.explode("bands").alias("bucket"))
    heads = (
        members.groupBy("bucket")
        .agg(F.min(F.struct("first_id", "node")).alias("head"), F.count("*").alias("n"))
        .where("n > 1")
        .select("bucket", "head")
    )
    members = cut_lineage(members.join(heads, "bucket").select("node", "first_id", F.col("head.node").alias("head")).distinct())

    pairs = members.where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b"))
    # Only texts that have a candidate are read again, found by their ids first.
    wanted = members.select(F.col("first_id").alias("id")).distinct()
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["id"]), "left_semi").select(F.coalesce("text", F.lit("")).alias("text"))
    items = texts.mapInArrow(_itemised, "node binary, items array<int>")
    items = items.join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    items = cut_lineage(items)

    links = _linked(pairs, items)
    groups = components(links)
    early = _early_items(pairs, groups, items)
    # Pairs with central nodes join most groups, so that few pairs are left to compare one by one.
    for candidates in (_central_pairs, _open_pairs):
        more = _linked(candidates(early), items)
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = components(links)
            joined = groups.select(F.col("node").alias("b"), "component")
            early = early.join(joined, "b", "left").withColumn("b_group", F.coalesce("component", "b")).drop("component")

    rows = signed.select("doc_id", "text_key", "node").join(groups, "node", "left")
    rows = rows.withColumn("class_key", F.hex(F.coalesce("component", "node")))
    ids = rows.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return rows.join(ids, "class_key").select("doc_id", "text_key", "class_id", "class_key")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest doc_id.

    Between rows with the same id the smaller text hash decides, and of equal rows one stays.
    Documents without words are kept once per text.
    """
    classes = near_copy_classes(docs)
    kept = classes.groupBy("class_key").agg(F.min(F.struct("doc_id", "text_key")).alias("kept")).select("kept.*")
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_text"))
    # Whole rows are carried as one column, so that no name of theirs is taken.
    keyed = docs.select("doc_id", _text_key().alias("text_key"), F.struct("*").alias("row"))
    same = keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed["text_key"] == kept["kept_text"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")
