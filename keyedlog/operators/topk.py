"""Top-k with ties kept at the cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, by: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose rank by descending ``by`` is at most ``k``; rank = 1 + rows strictly greater.

    The k largest values come from a distributed take-ordered (k rows per task).
    Every row strictly above the k-th value is among them, so ranks are computed
    over those k rows, and only the rows equal to one of their values are kept,
    through a join with at most k rows; ties at the cut may add any number of rows.
    """
    if k <= 0:
        return df.limit(0).withColumn(rank_name, F.lit(None).cast("long"))
    top = df.select(by).orderBy(F.col(by).desc()).limit(k)
    per_value = top.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(by).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(by, (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("long").alias(rank_name))
    return df.join(F.broadcast(ranks), on=by, how="inner")
