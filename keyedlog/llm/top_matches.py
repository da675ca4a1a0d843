"""Exact top matches by inner product, read from sorted lists without random access.

Each dimension of the candidates is a list sorted by value. For a query, the lists are read from the end
that adds most, all to the same depth. What has been read of a candidate, with the lists' last
values read and their far ends, bounds its score from above and below. Reading stops when no other candidate's upper
bound reaches the k-th best lower bound; the scores of those left are then completed.
Vectors travel in blocks, and every block of queries meets every block of candidates once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyedlog.session import cut_lineage

TOP = 5
SCALE = 256
BLOCK = 4096
QUERY_BLOCK = 1024
# Blocks of queries that are sent to all tasks, and blocks of candidates that a task compares where there are more.
MOST_BLOCKS_SENT = 64
BLOCKS_PER_TASK = 16
DEPTHS = (0.25, 0.6, 0.9)


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """(block, ids, data): vectors packed by task as rows of doubles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                values = part.column(1)
                width = np.diff(values.offsets.to_numpy())
                flat = values.flatten().to_numpy(zero_copy_only=False)
                # Vectors of another width are blocks of their own.
                for w in np.unique(width):
                    own = np.flatnonzero(width == w)
                    at = (np.cumsum(width) - width)[own][:, None] + np.arange(w)
                    ids = part.column(0).take(pa.array(own)).to_numpy(zero_copy_only=False)
                    columns = [[int(w)], [ids.astype("<i8").tobytes()], [flat[at].astype("<f8").tobytes()]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())],
                        ["width", "ids", "data"],
                    )

    return vectors.mapInArrow(pack, "width int, ids binary, data binary")


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products; exact in 64 bits, by doubles where these can hold them."""
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * max(1, queries.shape[1])
    if largest < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def best_in_block(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query number, candidate numbers, scores) of the k best candidates of each query, ties to smaller ids."""
    n = len(candidates)
    rank = np.empty(candidates.shape, np.int32)
    order = np.argsort(candidates, axis=0, kind="stable")
    np.put_along_axis(rank, order, np.arange(n)[:, None], axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    ordered = np.take_along_axis(candidates, order, axis=0)
    # The far ends of the lists: the least that an unread value can add.
    least = up * ordered[0] + down * ordered[-1]
    waiting = np.arange(len(queries))
    for depth in DEPTHS if n > 4 * k else ():
        read = int(depth * n)
        high, low = rank >= n - read, rank < read
        front_high, front_low = ordered[n - read], ordered[read - 1]
        a, b = up[waiting], down[waiting]
        known = a @ (candidates * high).T + b @ (candidates * low).T
        floor = known + least[waiting].sum(axis=1)[:, None] - (a * ordered[0]) @ high.T - (b * ordered[-1]) @ low.T
        ceiling = known + (a * front_high + b * front_low).sum(axis=1)[:, None] - (a * front_high) @ high.T - (b * front_low) @ low.T
        bar = np.partition(floor, n - k, axis=1)[:, n - k]
        # A margin covers rounding in the sums of doubles.
        able = ceiling >= bar[:, None] - 1e-6 * np.abs(bar)[:, None] - 1
        settled = able.sum(axis=1) <= max(4 * k, n // 16)
        for row in np.flatnonzero(settled):
            left = np.flatnonzero(able[row])
            yield (int(waiting[row]), *_ordered(left, products(queries[waiting[row]][None], candidates[left])[0], ids, k))
        waiting = waiting[~settled]
        if not len(waiting):
            return
    # Lists read to their ends: all scores are complete.
    scores = products(queries[waiting], candidates)
    for row, own in zip(waiting.tolist(), scores, strict=True):
        left = np.flatnonzero(own >= np.partition(own, n - k)[n - k]) if n > k else np.arange(n)
        yield (row, *_ordered(left, own[left], ids, k))


def _ordered(left: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids[left], -scores))[:k]
    return left[order], scores[order]


def _joined(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, block, q_ids, q_data, ids, data in zip(*(batch.column(i).to_pylist() for i in range(6)), strict=True):
                q_ids, ids = np.frombuffer(q_ids, "<i8"), np.frombuffer(ids, "<i8")
                queries = np.frombuffer(q_data, "<f8").reshape(len(q_ids), width)
                candidates = np.frombuffer(data, "<f8").reshape(len(ids), width)
                found = list(best_in_block(queries, candidates, ids, k))
                n = [len(at) for _, at, _ in found]
                row = np.repeat(np.array([q for q, _, _ in found], np.int64), n)
                at = np.concatenate([np.zeros(0, np.int64), *(a for _, a, _ in found)]).astype(np.int64)
                scores = np.concatenate([np.zeros(0, np.int64), *(s for _, _, s in found)]).astype(np.int64)
                own = products(queries, queries[:0]) if not len(queries) else np.array([products(q[None], q[None])[0, 0] for q in queries])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (np.full(len(row), block), row, q_ids[row], own[row], ids[at], scores)],
                    ["block", "row", "query_id", "own_score", "vec_id", "score"],
                )

    return run


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component as double; null for vectors with a null or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_matches(vectors: DataFrame, queries: Column, k: int = TOP) -> DataFrame:
    """The ``k`` best other rows of ``vectors(vec_id, embedding)`` for each row where ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the vectors as whole numbers;
    ties go to the smaller vec_id. Rows without an id, or whose vector is null or has a null or
    non-finite component, take no part. Only vectors of one width are compared. A row isn't its own
    match, while equal rows are matches of each other.
    """
    rows = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("v"), queries.alias("asks"))
    rows = rows.where("vec_id is not null and v is not null")
    candidates = cut_lineage(_blocks(rows.select("vec_id", "v"), BLOCK))
    asked = _blocks(rows.where("asks").select("vec_id", "v").repartition(F.expr("vec_id div 100000")), QUERY_BLOCK)
    asked = cut_lineage(asked.withColumn("block", F.monotonically_increasing_id()))
    asked = asked.select("width", "block", F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))
    if asked.count() <= MOST_BLOCKS_SENT:
        # Few queries go to all tasks, which read the candidates where they lie.
        pairs = candidates.join(F.broadcast(asked), "width")
    else:
        # A block of queries meets the candidates in as many tasks as these fill.
        parts = -(-candidates.count() // BLOCKS_PER_TASK)
        numbers = asked.select("width", "block").groupBy("width").agg(F.collect_list("block").alias("blocks"))
        salted = candidates.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts))).join(numbers, "width")
        copies = asked.drop("width").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        pairs = salted.withColumn("block", F.explode("blocks")).join(copies, ["block", "part"])
    pairs = pairs.select("width", "block", "q_ids", "q_data", "ids", "data")
    # One more than asked for, as the query's own row is among its candidates.
    found = pairs.mapInArrow(_joined(k + 1), "block long, row long, query_id long, own_score long, vec_id long, score long")
    best = Window.partitionBy("block", "row").orderBy(F.desc("score"), "vec_id")
    own = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own_score"))
    ranked = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    ranked = ranked.withColumn("own_place", F.min(F.when(own, F.col("place"))).over(Window.partitionBy("block", "row")))
    passed = F.coalesce((F.col("place") > F.col("own_place")).cast("int"), F.lit(0))
    ranked = ranked.where(~F.coalesce(F.col("place") == F.col("own_place"), F.lit(False)))
    return ranked.withColumn("rank", F.col("place") - passed).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
