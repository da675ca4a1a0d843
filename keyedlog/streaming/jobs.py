"""Streaming jobs by name, to be run until stopped or to the end of what has landed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyedlog.session import use_rocksdb_state
from keyedlog.sources.logs import BINARY_LOG, MIRRORED_LOG, STRING_LOG, read_log_stream
from keyedlog.streaming import changelog, colours, ledger, ordering, sessions, text
from keyedlog.streaming.ingest import clean_log, start_ingest
from keyedlog.streaming.runner import RunDirs, await_done, stream_path

Start = Callable[[DataFrame, RunDirs, dict | None], StreamingQuery]


@dataclass(frozen=True)
class StreamJob:
    """Queries over a log; ``clean`` if they need each record once."""

    starts: tuple[Start, ...] = ()
    clean: bool = True
    schema: T.StructType = STRING_LOG


STREAMS = {
    "pipe": StreamJob(),
    "line_split": StreamJob((text.start_line_split,)),
    "word_count": StreamJob((text.start_word_count,)),
    "colour_counts": StreamJob((colours.start_vote_logs, colours.start_colour_counts)),
    "bank_balance": StreamJob((ledger.start_balances, ledger.start_rejects)),
    "bank_balance_per_record": StreamJob((ledger.start_running_balances, ledger.start_rejects)),
    "reading_sessions": StreamJob((sessions.start_sessions,), schema=BINARY_LOG),
    "latest_by_key": StreamJob((changelog.start_table_updates,), clean=False),
    "ordered_release": StreamJob((ordering.start_ordered_release,), clean=False, schema=MIRRORED_LOG),
}


def start_job(spark: SparkSession, job: str, landing: str, run: RunDirs, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start a job over a folder of landed files; without a trigger it ends with what has landed.

    The same ``run`` continues where it stopped.
    """
    use_rocksdb_state(spark)
    chosen = STREAMS[job]
    records = read_log_stream(spark, stream_path(landing), chosen.schema)
    queries = []
    if chosen.clean:
        queries.append(start_ingest(records, run, trigger))
        if trigger is None:
            await_done(*queries)
        records = clean_log(records, run)
    return queries + [start(records, run, trigger) for start in chosen.starts]
