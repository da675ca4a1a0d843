"""Record-level operators: copy removal, splitting off bad records, sized broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.sources.logs import IDENTITY

# Upper bound on rows for a side that is broadcast after its size is checked.
BROADCAST_ROW_LIMIT = 200_000


def drop_copies(log: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """One row per record identity (topic, partition, offset by default).

    Landed copies of a record are identical rows, so when the frame carries the
    identity, distinct rows are distinct records. Distinct rows run as a hash
    aggregate with map-side combining; keeping the first row per identity would
    need sort-based aggregation. Select the needed columns first: only they
    are shuffled. The shuffle is hashed on whole rows and spreads evenly,
    whatever the key skew.
    """
    cols = identity or IDENTITY
    if all(c in log.columns for c in cols):
        return log.distinct()
    return log.dropDuplicates([c for c in cols if c in log.columns])


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else leave it to a shuffle join."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def log_partitions(log: DataFrame) -> list[int]:
    """The partition numbers present in a log: topic metadata, a few per topic."""
    rows = log.select("partition").where(F.col("partition").isNotNull()).distinct()
    return sorted(row["partition"] for row in rows.collect())


def per_partition(table: DataFrame, partitions: list[int]) -> DataFrame:
    """Repeat every row of ``table`` once for each log partition, as column ``partition``.

    Each partition of a log keeps its own copy of shared starting state; the rows
    are replicated where they lie, by an explode over the partition numbers.
    """
    ids = F.array(*[F.lit(p).cast("int") for p in partitions]) if partitions else F.array().cast("array<int>")
    return table.withColumn("partition", F.explode(ids))
