"""keyedlog: keyed record-log processing on Spark SQL and Structured Streaming.

Logs of keyed records (key, value, topic, partition, offset, timestamp) are
read as DataFrames, batch or streaming, and processed by composable operators:
copy removal, parsing with quarantine, keyed aggregates, hot-key-safe running
aggregates, changelog compaction, seeded keyed maxima with snapshots, and
exactly-once streaming sinks.
"""

__version__ = "0.1.0"
