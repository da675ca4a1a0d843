"""Command line: run one job over a folder of landed tables and write its output.

    python -m keyedlog JOB TABLES_DIR OUTPUT_DIR [--strict] [--master local[8]]
    python -m keyedlog stream JOB LANDING_DIR RUN_DIR [--every "30 seconds"] [--master local[8]]

Jobs with a set-aside output write it next to the main one (``rejects``); the
vote job also writes its side log; a published log is written one folder per
partition.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from keyedlog.plans import account_history, changelogs, colours, consumers, ingest, ledger, publishing, readings, text
from keyedlog.plans.strict import STRICT_JOBS, halt_points_job, run_strictly
from keyedlog.session import build_session
from keyedlog.sources.logs import read_named_log
from keyedlog.streaming import readings as readings_stream
from keyedlog.streaming.jobs import STREAMS, start_job
from keyedlog.streaming.runner import RunDirs, await_done

# Batch jobs by name; each reads the landed tables it needs from TABLES_DIR.
JOBS = {
    "pipe": text.pipe_job,
    "line_split": text.line_split_job,
    "word_count": text.word_count_job,
    "top_words": text.top_words_job,
    "encode_word_counts": text.encode_word_counts_job,
    "word_count_per_record": text.word_count_per_record_job,
    "colour_vote_log": colours.colour_vote_log_job,
    "colour_vote_rejects": colours.colour_vote_rejects_job,
    "colour_counts_latest_vote": colours.colour_counts_latest_vote_job,
    "colour_counts_per_record": colours.colour_counts_per_record_job,
    "parse_transactions": ledger.parse_transactions_job,
    "transaction_rejects": ledger.transaction_rejects_job,
    "bank_balance_int32": ledger.bank_balance_int32_job,
    "late_transactions": ledger.late_transactions_job,
    "account_statements": ledger.account_statements_job,
    "producer_resends": ledger.producer_resends_job,
    "custom_fold_by_key": ledger.custom_fold_by_key_job,
    "decode_readings": readings.decode_readings_job,
    "reading_rejects": readings.reading_rejects_job,
    "keyed_max_final": readings.keyed_max_final_job,
    "max_store_scan": readings_stream.max_store_scan_job,
    "out_of_order_records": readings.out_of_order_records_job,
    "max_snapshots": readings.max_snapshots_job,
    "latest_by_key": changelogs.latest_by_key_job,
    "compact_changelog": changelogs.compact_changelog_job,
    "resume_positions": consumers.resume_positions_job,
    "consumer_lag": consumers.consumer_lag_job,
    "unconsumed_records": consumers.unconsumed_records_job,
    "offset_audit": consumers.offset_audit_job,
    "hot_keys": consumers.hot_keys_job,
    "idempotent_ingest": ingest.idempotent_ingest_job,
    "overdraft_periods": account_history.overdraft_periods_job,
    "transactions_with_balance": account_history.transactions_with_balance_job,
    "restated_statements": account_history.restated_statements_job,
    "store_history": account_history.store_history_job,
    "replay_audit": consumers.replay_audit_job,
    "colour_lead_changes": colours.colour_lead_changes_job,
    "halt_points": halt_points_job,
    "balance_reconciliation": ledger.balance_reconciliation_job,
}


# Jobs that write more than one output.
SPECIAL = ["bank_balance", "bank_balance_per_record", "bank_balance_from_changelog", "colour_counts", "publish_records"]


def run(spark: SparkSession, job: str, tables_dir: str, output_dir: str) -> None:
    """Run ``job`` over ``tables_dir`` and write its outputs under ``output_dir``."""
    out = output_dir.rstrip("/")
    if job == "bank_balance":
        log = read_named_log(spark, tables_dir, ledger.LEDGER_LOG)
        ledger.balances(log).write.mode("errorifexists").parquet(f"{out}/balances")
        ledger.transaction_rejects(log).write.mode("errorifexists").parquet(f"{out}/rejects")
    elif job == "colour_counts":
        log = read_named_log(spark, tables_dir, colours.VOTE_LOG)
        colours.run_colour_job(log, f"{out}/votes", f"{out}/counts")
        colours.vote_rejects(log).write.mode("errorifexists").parquet(f"{out}/rejects")
    elif job == "bank_balance_per_record":
        log = read_named_log(spark, tables_dir, ledger.LEDGER_LOG)
        ledger.running_balances(log).write.mode("errorifexists").parquet(f"{out}/updates")
        ledger.transaction_rejects(log).write.mode("errorifexists").parquet(f"{out}/rejects")
    elif job == "bank_balance_from_changelog":
        ledger.bank_balance_from_changelog_job(spark, tables_dir, output_dir=out)
    elif job == "publish_records":
        publishing.write_published(publishing.publish_records_job(spark, tables_dir), out)
    else:
        JOBS[job](spark, tables_dir).write.mode("errorifexists").parquet(out)


def stream(arguments: list[str]) -> None:
    """Run a streaming job, until it is stopped if ``--every`` is given."""
    parser = argparse.ArgumentParser(prog="keyedlog stream", description=stream.__doc__)
    parser.add_argument("job", choices=sorted(STREAMS))
    parser.add_argument("landing", help="folder in which the log's files land")
    parser.add_argument("run_dir", help="folder for checkpoints and outputs; the same one continues a run")
    parser.add_argument("--every", default=None, help='time between micro-batches, e.g. "30 seconds"')
    parser.add_argument("--master", default=None)
    args = parser.parse_args(arguments)
    spark = build_session(f"keyedlog-{args.job}-stream", master=args.master)
    try:
        trigger = {"processingTime": args.every} if args.every else None
        await_done(*start_job(spark, args.job, args.landing, RunDirs(args.run_dir), trigger))
    finally:
        spark.stop()


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["stream"]:
        return stream(argv[1:])
    parser = argparse.ArgumentParser(prog="keyedlog", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, *SPECIAL]))
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--strict", action="store_true", help=f"stop at the first unusable record of a partition ({', '.join(STRICT_JOBS)})")
    args = parser.parse_args(argv)
    if args.strict and args.job not in STRICT_JOBS:
        parser.error(f"{args.job} has no strict mode")
    spark = build_session(f"keyedlog-{args.job}", master=args.master)
    try:
        if args.strict:
            run_strictly(spark, args.job, args.tables_dir, args.output_dir)
        else:
            run(spark, args.job, args.tables_dir, args.output_dir)
    finally:
        spark.stop()
