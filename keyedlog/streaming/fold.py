"""User folds per key over a stream, for steps that have no merge function.

Each micro-batch's records of a key are sorted by the order columns and folded
into the key's accumulator, which is kept pickled in the query's state; the
accumulator's finished row is logged per micro-batch. The rows one key brings
to a micro-batch are bounded by the trigger's input limit.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyedlog.streaming.runner import RunDirs, batch_folder_writer, start_options
from keyedlog.tasks import ship_package

ship_package()


def start_fold(
    stream: DataFrame,
    key: str,
    order: list[str],
    initial: Callable[[], Any],
    step: Callable[[Any, dict], Any],
    finish: Callable[[Any, Any], tuple],
    schema: str,
    run: RunDirs,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Fold each key's records in ``order``; log ``finish(key, acc)`` for keys updated per micro-batch."""
    names = stream.sparkSession.createDataFrame([], schema).schema.fieldNames()
    columns = stream.columns

    def fold_key(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        acc = pickle.loads(state.get[0]) if state.exists else initial()
        for record in rows[columns].itertuples(index=False, name=None):
            acc = step(acc, dict(zip(columns, record)))
        state.update((pickle.dumps(acc),))
        yield pd.DataFrame.from_records([finish(group[0], acc)], columns=names)

    folded = stream.where(stream[key].isNotNull()).groupBy(key).applyInPandasWithState(
        fold_key, schema, "acc binary", "update", GroupStateTimeout.NoTimeout
    )
    writer = folded.writeStream.outputMode("update").foreachBatch(batch_folder_writer(run.output("fold")))
    return start_options(writer, run.checkpoint("fold"), trigger, None).start()
