"""Jobs that process the JSON Lines files archived in the `payment_lines` table."""

from pyspark.sql import DataFrame, SparkSession

from paytally.jobs.ingest import find_invalid_lines, ingest_valid_files, ingest_lines
from paytally.jobs.summary import summarize_files
from paytally.sources.jsonl import (
    parse_and_materialize,
    read_payment_files,
    restore_files,
)
from paytally.sources.tables import read_table
from paytally.storage import create_scratch_folder
from paytally.streaming.events import IngestJob
from paytally.streaming.replay import Replay


def _restore_jsonl_files(spark: SparkSession, data_dir: str) -> str:
    jsonl_dir = f"{create_scratch_folder(spark)}/files"
    restore_files(read_table(spark, data_dir, "payment_lines"), jsonl_dir)
    return jsonl_dir


def payment_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job on the files and return the totals. The job also writes audit and quarantine output."""
    return summarize_files(
        spark, _restore_jsonl_files(spark, data_dir), create_scratch_folder(spark)
    ).totals


def jsonl_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files into a raw table that includes each record's source file and line number."""
    return ingest_lines(
        read_payment_files(spark, _restore_jsonl_files(spark, data_dir)),
        create_scratch_folder(spark),
    )


def jsonl_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only fully valid files. Report which files loaded and the first error in each rejected file."""
    return ingest_valid_files(
        parse_and_materialize(read_table(spark, data_dir, "payment_lines")),
        create_scratch_folder(spark),
    )


def jsonl_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed line and invalid record with its location and error, for producers to fix."""
    return find_invalid_lines(
        parse_and_materialize(read_table(spark, data_dir, "payment_lines"))
    )


def stream_jsonl_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid records into a typed table as their files arrive, with exactly-once semantics."""
    replay = Replay.by_file(read_table(spark, data_dir, "payment_lines"))
    return replay.run(IngestJob(replay.stream, create_scratch_folder(spark)))
