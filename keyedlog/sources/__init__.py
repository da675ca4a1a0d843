"""Reading and writing keyed record logs and their side tables."""

from keyedlog.sources.logs import (
    BINARY_LOG,
    COMMIT_SCHEMA,
    IDENTITY,
    LOG_TABLES,
    SEED_SCHEMA,
    STRING_LOG,
    log_schema,
    read_commits,
    read_log,
    read_log_stream,
    read_named_log,
    read_seeds,
    table_path,
)

__all__ = [
    "BINARY_LOG",
    "COMMIT_SCHEMA",
    "IDENTITY",
    "LOG_TABLES",
    "SEED_SCHEMA",
    "STRING_LOG",
    "log_schema",
    "read_commits",
    "read_log",
    "read_log_stream",
    "read_named_log",
    "read_seeds",
    "table_path",
]
