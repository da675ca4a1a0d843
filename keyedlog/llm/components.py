"""Connected components of an undirected graph given as rows of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.session import cut_lineage

ROWS_PER_TASK = 50_000


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates two rewrites until nothing changes: each node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. Both are a minimum per node
    joined back to the edges, so a node with very many neighbours is combined before the
    shuffle and its join can be split. Rounds grow with the logarithm of the graph's width.
    Loops and rows with a null end are ignored. A round uses as many tasks as its edges
    need, so that a small graph doesn't leave thousands of tiny shuffle and checkpoint files.
    """
    found = cut_lineage(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and a <> b")
        .distinct()
    )
    before = None
    while True:
        state = found.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("u", "v"), F.lit(1 << 40)))).first()
        if state == before:
            break
        before = state
        tasks = 1 + state[0] // ROWS_PER_TASK
        found = found.coalesce(tasks)
        both = found.unionByName(found.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.coalesce(tasks).distinct().coalesce(tasks)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        found = cut_lineage(small.where("u <> v").coalesce(tasks).distinct().coalesce(tasks))
    roots = found.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return found.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
