"""Command line for the batch jobs, the streaming jobs and the ready-made queries."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from paytally.jobs.incremental import IncrementalTotals
from paytally.jobs.publish import apply_corrections, publish_totals
from paytally.jobs.summary import summarize_files
from paytally.operators.validation import InvalidInputError
from paytally.plans.catalog import all_queries
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import FEED_PAYMENT_SCHEMA, RAW_PAYMENT_SCHEMA
from paytally.session import build_session
from paytally.sinks.commits import CommitTable
from paytally.sinks.delivery import DEFAULT_ATTEMPTS, UpsertSink, validate_attempts
from paytally.sinks.keyed import KeyedTable
from paytally.sinks.ledger import Ledger, build_ledger_entries
from paytally.sources.jsonl import stream_lines, stream_payment_files
from paytally.sources.landing import Landing
from paytally.sources.tables import read_payment_log, stream_parquet
from paytally.streaming.events import IngestJob
from paytally.streaming.job import StreamJob, stopping
from paytally.streaming.panes import PaneUpsertJob
from paytally.streaming.totals import RawTotalsJob

DEFAULT_MAX_FILES = 1_000


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Turn JSON Lines files into totals, an audit and a quarantine."""
    summary = summarize_files(
        spark,
        args.source,
        args.output,
        args.policy,
        deduplicate=not args.no_dedup,
        strict=args.strict,
    )
    for name, table in summary._asdict().items():
        [commit] = CommitTable(spark, f"{args.output}/{name}").latest()
        print(f"{name}: {table.count()} rows in {commit.path}")


def publish(spark: SparkSession, args: Namespace) -> None:
    """Upsert the accepted totals of a Parquet payment log into a keyed sink."""
    stored = publish_totals(
        read_payment_log(spark, args.source), args.output, args.policy, args.attempts
    )
    print(f"stored totals: {stored.count()} rows")
    _compact_and_print_snapshot(UpsertSink(spark, args.output).table, args)


def correct(spark: SparkSession, args: Namespace) -> None:
    """Correct a published sink with the confirmed payments that missed their deadline."""
    corrections = apply_corrections(
        read_payment_log(spark, args.source), args.output, args.policy
    )
    print(f"corrected totals: {corrections.count()} rows")
    _compact_and_print_snapshot(UpsertSink(spark, args.output).table, args)


def load(spark: SparkSession, args: Namespace) -> None:
    """Apply a daily load or a backfill to incrementally kept totals."""
    payments = read_payment_log(spark, args.source)
    store = IncrementalTotals(spark, args.output, args.policy)
    print(f"changed totals: {store.changes(store.apply(payments)).count()} rows")
    _compact_and_print_snapshot(store.totals, args)


def ledger(spark: SparkSession, args: Namespace) -> None:
    """Store the accepted payments in one folder per event date, or rewrite a single date."""
    table = Ledger(spark, args.output)
    entries = build_ledger_entries(read_payment_log(spark, args.source), args.policy)
    if args.date:
        table.rewrite_date(entries, args.date)
    else:
        table.write(entries)
    print(f"ledger: {table.read().count()} rows in {table.path}")


def stream_totals(spark: SparkSession, args: Namespace) -> None:
    """Keep a keyed sink up to date from Parquet or JSON Lines files of raw payments that land in order of arrival."""
    if args.format == "jsonl":
        payments = stream_payment_files(spark, args.source, args.landing)
    else:
        payments = stream_parquet(spark, args.source, RAW_PAYMENT_SCHEMA, args.landing)
    job = RawTotalsJob(payments, args.output, args.policy)
    _run_streaming_job(job, args)
    _compact_and_print_snapshot(job.sink.table, args)


def stream_panes(spark: SparkSession, args: Namespace) -> None:
    """Upsert early, on-time and late totals from Parquet files of a watermarked feed."""
    job = PaneUpsertJob(
        stream_parquet(spark, args.source, FEED_PAYMENT_SCHEMA, args.landing),
        args.output,
        args.policy,
    )
    _run_streaming_job(job, args)
    _compact_and_print_snapshot(job.sink.table, args)


def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the valid records of JSON Lines files to a typed table as the files land."""
    _run_streaming_job(
        IngestJob(stream_lines(spark, args.source, args.landing), args.output), args
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    """One subcommand for each function above."""
    parser = ArgumentParser(prog="paytally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        purpose = inspect.getdoc(run)
        added = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=purpose,
            description=purpose,
            parents=parents,
        )
        added.set_defaults(run=run)
        return added

    paths = ArgumentParser(add_help=False)
    paths.add_argument("source", help="input file or folder")
    paths.add_argument("output", help="folder for the job's tables")

    windows = ArgumentParser(add_help=False)
    windows.add_argument(
        "--window-seconds", type=int, default=DEFAULT_POLICY.window_seconds
    )
    windows.add_argument(
        "--lateness-seconds", type=int, default=DEFAULT_POLICY.lateness_seconds
    )

    streaming = ArgumentParser(add_help=False)
    streaming.add_argument(
        "--max-files",
        type=int,
        default=DEFAULT_MAX_FILES,
        help="most files in one micro-batch",
    )
    streaming.add_argument(
        "--max-file-age-days",
        type=int,
        help="forget files after this, and refuse older ones",
    )
    streaming.add_argument(
        "--drain",
        action="store_true",
        help="process the files that are there, then stop",
    )
    streaming.add_argument(
        "--finish",
        action="store_true",
        help="drain, then close all open windows for good",
    )

    keyed = ArgumentParser(add_help=False)
    keyed.add_argument(
        "--no-snapshot",
        action="store_true",
        help="skip writing the current totals for plain readers",
    )

    summary = command(summarize, paths, windows)
    summary.add_argument(
        "--no-dedup", action="store_true", help="count every copy of a payment"
    )
    summary.add_argument(
        "--strict",
        action="store_true",
        help="stop on a broken line or an invalid record",
    )
    command(publish, paths, windows, keyed).add_argument(
        "--attempts", type=int, default=DEFAULT_ATTEMPTS
    )
    command(correct, paths, windows, keyed)
    command(load, paths, windows, keyed)
    command(ledger, paths, windows).add_argument(
        "--date", type=date.fromisoformat, help="rewrite only this date"
    )
    totals = command(stream_totals, paths, windows, streaming, keyed)
    totals.add_argument(
        "--format",
        choices=("parquet", "jsonl"),
        default="parquet",
        help="format of the landed files",
    )
    command(stream_panes, paths, windows, streaming, keyed)
    command(stream_ingest, paths, streaming)
    named = command(query)
    named.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    named.add_argument("data_dir", help="folder that holds the tables")
    named.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Check the arguments before Spark starts, run the command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        if "window_seconds" in args:
            args.policy = WindowPolicy(args.window_seconds, args.lateness_seconds)
        if "max_files" in args:
            args.landing = Landing(args.max_files, args.max_file_age_days)
        if "attempts" in args:
            validate_attempts(args.attempts)
        if "source" in args and f"{args.output}/".startswith(
            f"{args.source.rstrip('/')}/"
        ):
            raise ValueError("the output folder must lie outside the source")
    except ValueError as error:
        parser.error(str(error))
    try:
        args.run(build_session(), args)
    except InvalidInputError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _compact_and_print_snapshot(table: KeyedTable, args: Namespace) -> None:
    if not args.no_snapshot and table.versions():
        print(f"current totals: {table.compact()}")


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    if args.drain or args.finish:
        job.drain()
        if args.finish:
            job.finish()
    else:
        with stopping(job.start()):
            job.spark.streams.awaitAnyTermination()
