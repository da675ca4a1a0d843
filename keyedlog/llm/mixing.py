"""Mix documents of several sources to target weights by pivotal dependent rounding.

A source's target divided by its size is the number of copies that each of its documents should get,
mostly a fraction. Rounding each on its own would miss the target by chance. Here two
documents at a time exchange words: one's fraction grows and the other's shrinks by the same
number of words until one of them is whole. The direction is drawn so that every expected
copy count stays what it was, and the source's words stay at the target but for the last document.

Documents are paired within blocks of bounded size, and each block hands its one unfinished document
on to the next level, until a source has a single one left. Draws come from hashes of
the documents, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyedlog.session import cut_lineage, new_run_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3.0
BLOCK_ROWS = 4000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from ``sizes(source, source_size)``, one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the total size.
    A target stops at ``max_copies`` times its source's size, and what lies above is shared by
    weight among the others. Filling up by the ratio of limit to weight finds
    all targets in one pass: a source is at its limit if the level it needs is below the common one.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_copies))
    rows = rows.withColumn("level", F.col("limit") / F.col("weight"))
    rising = Window.orderBy("level", F.col("source").isNull(), "source")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    # The common level if exactly the sources before this one were at their limits.
    common = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # It rises as long as sources below it are set to their limits, and falls after that.
    rows = rows.withColumn("common", common).withColumn("common", F.max("common").over(everything))
    target = F.least(F.col("limit"), F.col("common") * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def _draw(*parts: str) -> Column:
    return (F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def settle(frame: pd.DataFrame) -> pd.DataFrame:
    """Pair the documents of one block, in order, until one at most is left unfinished.

    ``part`` is a document's fraction of a further copy and ``size`` its words. The result
    has the same rows with ``part`` 0 or 1 for all but the last unfinished one.
    """
    frame = frame.sort_values(["size", "draw", "doc_id", "text_key", "copy"], ignore_index=True)
    part, size, draw = frame["part"].tolist(), frame["size"].tolist(), frame["draw"].tolist()
    held = None
    for i in range(len(part)):
        if not 0 < part[i] < 1:
            continue
        if held is None:
            held = i
            continue
        a, b = held, i
        # Words that can go from b to a, and from a to b.
        up = min((1 - part[a]) * size[a], part[b] * size[b])
        down = min(part[a] * size[a], (1 - part[b]) * size[b])
        moved = up if draw[i] * (up + down) < down else -down
        part[a] = _snapped(part[a] + moved / size[a])
        part[b] = _snapped(part[b] - moved / size[b])
        held = a if 0 < part[a] < 1 else b if 0 < part[b] < 1 else None
    return frame.assign(part=part)


def _snapped(x: float) -> float:
    return 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x


def _settled_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    grouped = rows.withColumn("block", blocks)
    settled = grouped.groupBy("source", "block").applyInPandas(settle, grouped.schema)
    return settled.drop("block")


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """One row per row of ``docs(doc_id, text, source, ...)`` with the copies that the mix takes.

    Returns doc_id, text_key (a hash of the text), source, copy (numbers equal rows from 1), size,
    source_size, target, copies and taken (size times copies). No document gets more than
    ``max_copies`` copies, rounded up. Texts without words, and sources without any, take no part: 0 copies.
    """
    rows = docs.select("doc_id", "source", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), word_count(F.col("text")).alias("size"))
    # Equal rows are numbered, so that each has draws of its own in every run.
    rows = rows.groupBy("doc_id", "source", "text_key", "size").agg(F.count("*").alias("n"))
    rows = cut_lineage(rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("n"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    most = sizes.agg(F.max("rows")).first()[0] or 0
    targets = source_targets(sizes.drop("rows"), weights, max_copies)
    known = targets.select(F.col("source").alias("of"), "source_size", "target")
    rows = rows.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A share a hair off a whole number is that number.
    share = F.when(F.abs(share - F.round(share)) < 1e-9, F.round(share)).otherwise(share)
    rows = rows.withColumn("whole", F.floor(share)).withColumn("part", share - F.floor(share))
    rows = rows.withColumn("draw", _draw("doc_id", "text_key", "copy"))

    path, level, done = new_run_dir(docs.sparkSession, "mix"), 0, None
    while True:
        blocks = -(-most // BLOCK_ROWS)
        # Blocks hold documents of all sizes, dealt out by hash.
        block = F.pmod(F.xxhash64("doc_id", "text_key", "copy", F.lit(level)), F.lit(max(1, blocks)))
        _settled_blocks(rows, block).write.parquet(f"{path}/{level}")
        settled = docs.sparkSession.read.parquet(f"{path}/{level}")
        unfinished = (F.col("part") > 0) & (F.col("part") < 1)
        if blocks <= 1:
            # One document per source is left: it is rounded by its own draw.
            last = F.when(unfinished, (F.col("draw") < F.col("part")).cast("double")).otherwise(F.col("part"))
            settled = settled.withColumn("part", last)
            done = settled if done is None else done.unionByName(settled)
            break
        finished = settled.where(~unfinished)
        done = finished if done is None else done.unionByName(finished)
        rows, most, level = settled.where(unfinished), blocks, level + 1
    copies = (F.col("whole") + F.col("part")).cast("long")
    return done.select(
        "doc_id", "text_key", "source", "copy", "size", "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"),
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it."""
    counts = mixed(docs, weights, max_copies)
    counts = counts.groupBy("doc_id", "source", "text_key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    counts = counts.select(F.col("doc_id").alias("of_id"), F.col("source").alias("of_source"), F.col("text_key").alias("of_text"), "copies")
    # Whole rows are carried as one column, so that theirs and those of the counts don't meet.
    keyed = docs.select("doc_id", "source", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), F.struct("*").alias("row"))
    same = (
        keyed["doc_id"].eqNullSafe(counts["of_id"])
        & keyed["source"].eqNullSafe(counts["of_source"])
        & (keyed["text_key"] == counts["of_text"])
    )
    # Equal rows share one total, which is written out from a single one of them.
    found = keyed.join(counts, same).dropDuplicates(["doc_id", "source", "text_key"])
    times = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return found.select("row", times).select("row.*")
