"""Running aggregates over a keyed, ordered log without hot-key stragglers.

A running count, sum or maximum per key in log order is a window over the key.
Done directly, every row of a key goes to one task, and a key holding a third of
the log makes that task a third of the job. Here each key's rows are cut into
blocks of consecutive offsets, so a key spreads over as many tasks as it has
blocks:

1. rows are hashed on (key, log partition, offset block); landed copies land
   in the same block and are dropped there by hashing whole rows;
2. each block runs its own window (the within-block running value);
3. per-block totals (one small row per block) are prefix-summed per key;
4. each row adds the total of all earlier blocks of its key.

Only step 1 moves full rows. Blocks are small rows, at most one per row and in
practice far fewer, and the block-prefix window only holds one key's blocks.

Where most keys have few rows in a block, the totals are nearly as many as the rows.
A scan that is told its busy keys cuts only those, and makes totals for them alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block: bounds the rows of one key that a single task scans in order.
# A window buffers each block, so scans with many rows per offset (tokens) pass less.
DEFAULT_BLOCK_OFFSETS = 1 << 20
# Scans in order of time pass microseconds instead, and cut them into hours.
BLOCK_MICROS = 3_600_000_000
# Session setting that overrides the block size for every scan.
BLOCK_OFFSETS_CONF = "keyedlog.scan.blockOffsets"
# A key with more rows than this is busy: so many a window holds without a buffer of its own. Only
# so many of the busiest are listed, so that the list stays small at any size of the log.
BUSY_ROWS = 4_000
MOST_BUSY_KEYS = 10_000

_BLOCK = "_block"
_COPY = "_copy"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``how`` in count, sum, max, min of ``column``.

    ``inclusive`` covers the current row; otherwise only earlier rows (an
    exclusive count starts at 0; an exclusive sum, max or min starts null).
    """

    name: str
    how: str
    column: str | None = None
    inclusive: bool = True


def _agg(how: str, col: Column) -> Column:
    return {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}[how](col)


def _value(m: Running) -> Column:
    return F.lit(1) if m.how == "count" else F.col(m.column)


def _merge(how: str, before: Column, within: Column) -> Column:
    if how == "count":
        return F.coalesce(before, F.lit(0)) + within
    if how == "sum":
        return F.when(before.isNull(), within).when(within.isNull(), before).otherwise(before + within)
    if how == "max":
        return F.greatest(before, within)
    return F.least(before, within)


def _carry(how: str) -> str:
    """How block totals combine into the prefix of earlier blocks."""
    return "sum" if how == "count" else how


def busy_keys(rows: DataFrame, key: str = "key") -> list:
    """The keys with the most rows, which a scan should cut into blocks."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > BUSY_ROWS)
    return [row[key] for row in counts.orderBy(F.desc("count")).limit(MOST_BUSY_KEYS).collect()]


def running_aggregates(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    split_on: str,
    measures: list[Running],
    block_offsets: int | None = None,
    distinct: bool = False,
    busy: list | None = None,
) -> DataFrame:
    """Add each measure as a column, computed per ``keys`` over rows sorted by ``order``.

    ``split_on`` is the integer order column cut into blocks (the offset); the
    order columns before it (the log partition) are part of the block. Keys must
    not be null. With ``distinct``, equal rows count once, as landed copies do.
    ``block_offsets`` defaults to the session setting ``keyedlog.scan.blockOffsets``,
    else 2**20; it changes how work is spread, never the result. So does ``busy``: of a
    single key column, only these keys are cut into blocks (see :func:`busy_keys`);
    ``split_on`` must then be the first order column.
    """
    if block_offsets is None:
        block_offsets = int(rows.sparkSession.conf.get(BLOCK_OFFSETS_CONF, str(DEFAULT_BLOCK_OFFSETS)))
    major = order[: order.index(split_on)]
    local = [*keys, *major, _BLOCK]
    block = F.expr(f"`{split_on}` div {int(block_offsets)}")
    if busy is not None:
        if major:
            raise ValueError(f"to cut only some keys, split on the first order column, {order[0]}")
        cut = F.col(keys[0]).isin(busy)
        rows = rows.where(F.col(split_on).isNotNull())
        block = F.when(cut, block).otherwise(0)
    blocked = rows.withColumn(_BLOCK, block)
    # The one shuffle of the rows, stated once on the shared input (with the
    # not-null condition the join would otherwise add to one side only), so the
    # window branch and the block-total branch both reuse it.
    blocked = blocked.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in local)))
    # Without busy keys there is one block per key, and windows over keys need no block in the hash.
    blocked = blocked.repartition(*(keys if busy == [] else local))
    in_block = Window.partitionBy(*local).orderBy(*order)
    # Landed copies are identical rows and share a block, so they go without another
    # shuffle. They can't change a maximum or minimum: with all columns in the window's
    # order each follows its equal and is told from it there. For other measures, distinct
    # rows on the hashed blocks drop them first. Either way one window buffers each block once.
    follow = distinct and all(m.how in ("max", "min") for m in measures)
    if follow:
        rest = [*order, *[c for c in rows.columns if c not in [*keys, *order]]]
        in_block = in_block.orderBy(*rest)
    rows_once = blocked.distinct() if distinct and not follow else blocked
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    within = rows_once.withColumns(
        {
            f"_w_{m.name}": _agg(m.how, _value(m)).over(upto if m.inclusive else before)
            for m in measures
        }
    )
    if follow:
        equal = reduce(and_, (F.lag(c).over(in_block).eqNullSafe(F.col(c)) for c in rest))
        within = within.withColumn(_COPY, equal).where(~F.col(_COPY)).drop(_COPY)
    split = rows_once if busy is None else rows_once.where(cut)
    totals = split.groupBy(*local).agg(*[_agg(m.how, _value(m)).alias(f"_t_{m.name}") for m in measures])
    earlier = Window.partitionBy(*keys) if keys else Window.partitionBy()
    earlier = earlier.orderBy(*major, _BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        *local, *[_agg(_carry(m.how), F.col(f"_t_{m.name}")).over(earlier).alias(f"_p_{m.name}") for m in measures]
    )
    # Hashed like the rows, so a sort-merge join leaves the large side where it is.
    joined = within.join(prefix.repartition(*local), on=local, how="inner" if busy is None else "left")
    return joined.withColumns(
        {m.name: _merge(m.how, F.col(f"_p_{m.name}"), F.col(f"_w_{m.name}")) for m in measures}
    ).drop(_BLOCK, *[f"_w_{m.name}" for m in measures], *[f"_p_{m.name}" for m in measures])
