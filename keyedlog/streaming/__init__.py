"""Structured Streaming forms of the keyed-log jobs, with checkpoints and exactly-once sinks."""
