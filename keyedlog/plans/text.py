"""Jobs over the text log: copy, line split, word counts and their reports.

The text log holds free text lines. Records are counted once per identity, null
values are set aside by the splitting jobs, and words follow
:func:`keyedlog.functions.tokenize` after locale-free lower-casing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedlog.functions.codecs import encode_long
from keyedlog.functions.text import lower_case, tokenize
from keyedlog.operators.records import drop_copies
from keyedlog.operators.scan import Running, running_aggregates
from keyedlog.operators.topk import top_with_ties
from keyedlog.operators.transforms import flat_map_values
from keyedlog.session import new_run_dir
from keyedlog.sources.logs import read_named_log
from keyedlog.sources.tables import KeyedTable

TEXT_LOG = "text_lines"

# Offsets per block when tokens are counted one by one. A task takes all tokens of a block, so blocks are
# small enough to spread evenly, and large enough that most words have several tokens in one.
TOKEN_BLOCK_OFFSETS = 1 << 12

# Size of the distinct-word theta sketch: exact up to 2**16 words, with a relative standard
# error near 0.4% beyond.
DISTINCT_SKETCH_LG_K = 16


def pipe(log: DataFrame) -> DataFrame:
    """Every record once, key, value, partition, offset and timestamp unchanged."""
    return drop_copies(log).select("key", "value", "partition", "offset", "timestamp")


def line_tokens(log: DataFrame) -> DataFrame:
    """One row per word token of each non-null record, case kept, with its 0-based pos."""
    records = drop_copies(log.select("key", "value", "topic", "partition", "offset"))
    tokens = flat_map_values(records.where(F.col("value").isNotNull()), tokenize, name="token")
    return tokens.select("key", "token", "pos", "partition", "offset")


def lower_words(log: DataFrame) -> DataFrame:
    """One row (word) per lower-cased token of each record, copies counted once."""
    records = drop_copies(log.select("value", "topic", "partition", "offset"))
    lowered = records.where(F.col("value").isNotNull()).select(lower_case(F.col("value")).alias("text"))
    return lowered.select(F.explode(tokenize(F.col("text"))).alias("word"))


def word_counts(log: DataFrame) -> DataFrame:
    """All-time occurrences of each lower-cased word, the empty word included."""
    return lower_words(log).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(log: DataFrame, k: int = 10) -> DataFrame:
    """The most frequent words, rank = 1 + words with a greater count, ties at the cut kept."""
    return top_with_ties(word_counts(log), "count", k).select("word", "count", "rank")


def word_store(spark: SparkSession, path: str) -> KeyedTable:
    """The current count of every word, as a keyed table at ``path``."""
    return KeyedTable(spark, path, "word string, count bigint", ["word"])


def word_count_lookup(store: KeyedTable, words: list[str]) -> DataFrame:
    """Current count of each requested word (exact match), null when it never occurs.

    Only the store's buckets of these words are read.
    """
    return store.lookup(store.spark.createDataFrame([(word,) for word in words], "word string"))


def encoded_word_counts(log: DataFrame) -> DataFrame:
    """Word counts as a keyed log: key is the word, value the count as 8 big-endian bytes."""
    return word_counts(log).select(F.col("word").alias("key"), encode_long(F.col("count")).alias("value"))


def word_count_per_record(log: DataFrame) -> DataFrame:
    """One running-count update per token in (partition, offset, pos) order.

    A word's updates carry counts 1, 2, 3, .... Texts are shuffled, in blocks of consecutive offsets, rather
    than a row for each of their tokens. Each block counts its own tokens, from where the blocks before it
    ended: only a word's totals per block come together, so frequent words spread over all blocks.
    """
    tasks = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = ["partition", "block"]
    lowered = log.where("value is not null and partition is not null and offset is not null").select(
        "partition", "offset", F.expr(f"offset div {TOKEN_BLOCK_OFFSETS}").alias("block"), lower_case(F.col("value")).alias("text")
    )
    # Texts grow into many tokens, so their size must not decide how many tasks share them.
    texts = lowered.repartition(tasks, *block)
    tokens = texts.select(*block, "offset", F.posexplode(tokenize(F.col("text"))).alias("pos", "word"))
    # Landed copies of a token have the same rank.
    in_block = Window.partitionBy("word", *block).orderBy("offset", "pos")
    rank = F.dense_rank().over(in_block)
    totals = tokens.withColumn("rank", rank).groupBy("word", *block).agg(F.max("rank").cast("long").alias("total"))
    earlier = Running("before", "sum", "total", inclusive=False)
    starts = running_aggregates(totals, keys=["word"], order=block, split_on="partition", measures=[earlier], busy=[])
    # The count to start from is the first row of its word and block; a join would shuffle all tokens.
    rows = tokens.unionByName(starts.select("word", *block, "before").repartition(tasks, *block), allowMissingColumns=True)
    start = F.coalesce(F.first("before").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    copy = F.lag("offset").over(in_block).eqNullSafe(F.col("offset")) & F.lag("pos").over(in_block).eqNullSafe(F.col("pos"))
    counted = rows.select("word", "partition", "offset", "pos", (start + rank - 1).alias("count"), copy.alias("copy"))
    return counted.where("pos is not null and not copy").drop("copy")


def distinct_words_estimate(log: DataFrame) -> float:
    """Estimated number of distinct words (the empty word included).

    Sketches are built per task and merged, so no words are shuffled. Landed copies of a
    record stay in, as they can't change the number.
    """
    words = log.select(F.explode(tokenize(lower_case(F.col("value")))).alias("word"))
    # Sketches skip empty strings, so each word gets a first character.
    sketch = F.theta_sketch_agg(F.concat(F.lit("w"), F.col("word")), DISTINCT_SKETCH_LG_K)
    return float(words.agg(F.theta_sketch_estimate(sketch).alias("n")).first()["n"])


# Jobs over a folder of landed tables -------------------------------------------------


def pipe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy of the text log, each record once."""
    return pipe(read_named_log(spark, tables_dir, TEXT_LOG))


def line_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token records of the text log."""
    return line_tokens(read_named_log(spark, tables_dir, TEXT_LOG))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the text log."""
    return word_counts(read_named_log(spark, tables_dir, TEXT_LOG))


def top_words_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words of the text log, ties kept."""
    return top_words(read_named_log(spark, tables_dir, TEXT_LOG), k)


# Words looked up when no list is given: common, absent, mixed-case and empty.
DEFAULT_LOOKUP_WORDS = ["drur", "taezeinglu", "Drur", "streams", "", " drur"]


def word_count_lookup_job(spark: SparkSession, tables_dir: str, words: list[str] | None = None) -> DataFrame:
    """Build the word store from the text log and look up requested words in it."""
    store = word_store(spark, new_run_dir(spark, "word-store"))
    store.write(0, word_counts(read_named_log(spark, tables_dir, TEXT_LOG)))
    return word_count_lookup(store, DEFAULT_LOOKUP_WORDS if words is None else words)


def encode_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the text log as an 8-byte-valued keyed log."""
    return encoded_word_counts(read_named_log(spark, tables_dir, TEXT_LOG))


def word_count_per_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-token running word counts of the text log."""
    return word_count_per_record(read_named_log(spark, tables_dir, TEXT_LOG))


def distinct_words_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row estimate of the distinct words of the text log."""
    n = distinct_words_estimate(read_named_log(spark, tables_dir, TEXT_LOG))
    return spark.createDataFrame([(n,)], "distinct_words double")
