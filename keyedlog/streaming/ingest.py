"""Taking in a log once: each record a single time, however late its copies arrive.

Records are identified by (topic, partition, offset). For every block of consecutive offsets of a
partition the stream keeps one bitmap of those it has seen, compressed, so its state grows by about a bit per record.
The clean log is a folder of files with their own commit log. Any number of jobs can stream it from
there without removing copies again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyedlog.sources import files
from keyedlog.sources.logs import IDENTITY
from keyedlog.streaming.runner import RunDirs, await_done, start_options
from keyedlog.tasks import ship_package

ship_package()

# Offsets per bitmap: also the most records that one call of the filter handles, copies aside.
BLOCK_OFFSETS = 1 << 16
BLOCK = "_block"


def _unseen(block: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of a block whose offsets come for the first time."""
    seen = np.zeros(BLOCK_OFFSETS, np.uint8)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8))
    for rows in batches:
        places = rows["offset"].to_numpy() % BLOCK_OFFSETS
        first = np.unique(places, return_index=True)[1]
        new = np.sort(first[seen[places[first]] == 0])
        seen[places[new]] = 1
        yield rows.drop(columns=BLOCK).iloc[new]
    state.update((zlib.compress(np.packbits(seen).tobytes()),))


def distinct_records(stream: DataFrame, copies_within: str | None = None) -> DataFrame:
    """Each record of a stream once; rows without an offset belong to no log and are left out.

    Where copies are known to arrive within a bound of their record time (``copies_within``, e.g. "2 hours"),
    Spark forgets identities after it and no bitmaps are kept.
    """
    if copies_within is not None:
        return stream.withWatermark("timestamp", copies_within).dropDuplicatesWithinWatermark(IDENTITY)
    times = [f.name for f in stream.schema if isinstance(f.dataType, T.TimestampType)]
    plain = stream.where("offset is not null").withColumns({name: F.unix_micros(name) for name in times})
    blocks = plain.withColumn(BLOCK, F.shiftright("offset", BLOCK_OFFSETS.bit_length() - 1))
    once = blocks.groupBy("topic", "partition", BLOCK).applyInPandasWithState(
        _unseen, plain.schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )
    return once.withColumns({name: F.timestamp_micros(name) for name in times}).select(*stream.columns)


def start_ingest(stream: DataFrame, run: RunDirs, trigger: dict | None = None) -> StreamingQuery:
    """Append each record of ``stream(topic, partition, offset, ...)`` once to the run's clean log."""
    writer = distinct_records(stream).writeStream.format("parquet").option("path", run.output("log")).outputMode("append")
    return start_options(writer, run.checkpoint("log"), trigger, run.name("log")).start()


def clean_log(stream: DataFrame, run: RunDirs, max_files_per_trigger: int = 1000) -> DataFrame:
    """The clean log that :func:`start_ingest` makes of ``stream``, as a stream with the same columns."""
    spark = stream.sparkSession
    files.make_folder(spark, run.output("log"))
    return spark.readStream.schema(stream.schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(run.output("log"))


def ingested(stream: DataFrame, run: RunDirs, max_files_per_trigger: int = 1000) -> DataFrame:
    """Take in all that ``stream`` holds now; the clean log as a stream."""
    await_done(start_ingest(stream, run))
    return clean_log(stream, run, max_files_per_trigger)

