"""Record transforms over (key, value) logs: filter, re-key, flat-map and stage counts.

Each takes either Column expressions or a Python callable of the key and value
Columns that returns a Column, so user logic stays a JVM expression. A plain
Python function of row values is accepted as the slow path and is run as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

RecordFn = Callable[[Column, Column], Column]


def _as_column(fn: Column | RecordFn) -> Column:
    """The Column for a Column or a callable of the key and value Columns."""
    if isinstance(fn, Column):
        return fn
    return fn(F.col("key"), F.col("value"))


def filter_records(log: DataFrame, predicate: Column | RecordFn) -> DataFrame:
    """Keep records whose predicate holds, e.g. ``lambda k, v: v.contains(",")``."""
    return log.where(_as_column(predicate))


def map_records(log: DataFrame, key: Column | RecordFn | None = None, value: Column | RecordFn | None = None) -> DataFrame:
    """Replace the key and/or value of every record, other columns kept."""
    changes = {}
    if key is not None:
        changes["key"] = _as_column(key)
    if value is not None:
        changes["value"] = _as_column(value)
    return log.withColumns(changes)


def flat_map_values(log: DataFrame, to_array: Callable[[Column], Column], name: str = "value") -> DataFrame:
    """Zero or more records per input, key and position kept: ``to_array`` maps a value to an array.

    Records whose array is empty or null produce nothing; ``pos`` is the
    0-based place of each output in its record.
    """
    rest = [c for c in log.columns if c != "value"]
    return log.select(*rest, F.posexplode(to_array(F.col("value"))).alias("pos", name)).withColumn(
        "pos", F.col("pos").cast("int")
    )


def python_values(fn: Callable[[object], object], return_type: T.DataType | str) -> Callable[[Column], Column]:
    """Wrap a per-value Python function as an Arrow-batched pandas UDF over a value Column."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))

    return lambda col: apply(col)


def stage_counts(df: DataFrame, name: str, stages: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Count records per named condition while ``df`` is computed, without a second pass.

    Returns the observed frame (use it in place of ``df``) and the observation,
    whose ``get`` holds the counts after the first action on the frame.
    """
    observation = Observation(name)
    metrics = [F.count(F.lit(1)).alias("records")] + [F.count(F.when(c, 1)).alias(s) for s, c in stages.items()]
    return df.observe(observation, *metrics), observation

