"""User folds per key in log order.

A fold without a merge cannot be split inside a key, so each key's records are
hashed to one task and sorted there; the fold then streams through Arrow
batches, keeping only the current key's accumulator in memory. A hot key makes
its task longer, never larger.

With a merge of two accumulators, a key's records are folded in blocks of consecutive offsets, each in
its own task, and the accumulators are merged in order: first those of a log partition, then those of the key.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.operators.scan import DEFAULT_BLOCK_OFFSETS
from keyedlog.tasks import ship_package

ship_package()

BLOCK, ACC = "_block", "_acc"


def _fold_groups(
    rows: DataFrame,
    group: list[str],
    order: list[str],
    initial: Callable[[], Any],
    step: Callable[[Any, dict], Any],
    finish: Callable[..., tuple],
    schema: str,
) -> DataFrame:
    """One row per group of equal ``group`` columns: ``finish(*group, acc)`` after folding its rows in ``order``."""
    columns = rows.columns

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: Any = None
        acc: Any = None
        out: list[tuple] = []
        for batch in batches:
            for record in batch[columns].itertuples(index=False, name=None):
                row = dict(zip(columns, record))
                found = tuple(row[name] for name in group)
                if found != current:
                    if current is not None:
                        out.append(finish(*current, acc))
                    current, acc = found, initial()
                acc = step(acc, row)
            if out:
                yield pd.DataFrame.from_records(out)
                out = []
        if current is not None:
            yield pd.DataFrame.from_records([finish(*current, acc)])

    ordered = rows.repartition(*group).sortWithinPartitions(*group, *order)
    return ordered.mapInPandas(fold_partition, schema)


def fold_by_key(
    rows: DataFrame,
    key: str,
    order: list[str],
    initial: Callable[[], Any],
    step: Callable[[Any, dict], Any],
    finish: Callable[[Any, Any], tuple],
    schema: str,
    merge: Callable[[Any, Any], Any] | None = None,
    block_offsets: int = DEFAULT_BLOCK_OFFSETS,
) -> DataFrame:
    """One output row per key: ``finish(key, acc)`` after folding its rows in ``order``.

    ``initial()`` makes a fresh accumulator; ``step(acc, row)`` returns the next
    one, given the row as a dict of column values. ``schema`` is the DDL of the
    rows ``finish`` returns. ``merge(earlier, later)``, if there is one, joins the accumulators of neighbouring
    stretches of a key, each folded from a fresh one; the last column of ``order`` is then cut into blocks.
    """
    rows = rows.where(rows[key].isNotNull())
    if merge is None:
        return _fold_groups(rows, [key], order, initial, step, finish, schema)

    *major, offset = order
    blocks = rows.withColumn(BLOCK, F.floor(F.col(offset) / F.lit(block_offsets)))
    types = {f.name: f.dataType.simpleString() for f in blocks.schema}

    def packed(*group_and_acc: Any) -> tuple:
        *group, acc = group_and_acc
        return *group, pickle.dumps(acc)

    def merged(acc: Any, row: dict) -> Any:
        later = pickle.loads(row[ACC])
        return (later,) if acc is None else (merge(acc[0], later),)

    def unpacked(*group_and_acc: Any) -> tuple:
        *group, acc = group_and_acc
        return packed(*group, acc[0])

    def ddl(group: list[str]) -> str:
        return ", ".join(f"`{name}` {types[name]}" for name in group) + f", {ACC} binary"

    group = [key, *major, BLOCK]
    folded = _fold_groups(blocks, group, [offset], initial, step, packed, ddl(group))
    for _ in major:
        *group, last = group
        folded = _fold_groups(folded, group, [last], lambda: None, merged, unpacked, ddl(group))
    return _fold_groups(folded, [key], group[1:], lambda: None, merged, lambda k, acc: finish(k, acc[0]), schema)
