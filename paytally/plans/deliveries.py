"""Queries that write totals to sinks and keep the stored totals up to date."""

from pyspark.sql import DataFrame, SparkSession

from paytally.jobs.incremental import IncrementalTotals, apply_daily_loads
from paytally.jobs.maintenance import compact_append_log, merge_results, rebuild_sink
from paytally.jobs.publish import apply_corrections, publish_totals, open_totals_sink
from paytally.operators.results import SINK_KEY
from paytally.operators.totals import accepted_totals
from paytally.schemas import TOTAL_FIELDS
from paytally.sinks.delivery import AppendSink, UpsertSink
from paytally.sources.tables import read_table
from paytally.storage import create_scratch_folder


def publish_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accepted totals into a sink with one retry and return the sink's contents."""
    return publish_totals(
        read_table(spark, data_dir, "payments"), create_scratch_folder(spark)
    )


def upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every window result twice to an upsert sink and return its contents, one row per key."""
    sink = UpsertSink(spark, create_scratch_folder(spark))
    sink.deliver(read_table(spark, data_dir, "window_results"))
    return sink.read().drop("seq")


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every window result twice to an append-only sink and return its contents, one row per attempt."""
    sink = AppendSink(spark, create_scratch_folder(spark))
    sink.deliver(read_table(spark, data_dir, "window_results"))
    return sink.read().drop("seq")


def write_attempt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every window result twice to each sink type and return the log of write attempts."""
    results_df = read_table(spark, data_dir, "window_results")
    upsert_log_df = UpsertSink(spark, create_scratch_folder(spark)).deliver(results_df)
    append_log_df = AppendSink(spark, create_scratch_folder(spark)).deliver(results_df)
    return upsert_log_df.unionByName(append_log_df).select(
        "seq", "operation", "attempt", SINK_KEY, *TOTAL_FIELDS
    )


def sink_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the window results into the stored totals and return them with each key's merge outcome."""
    sink = UpsertSink(spark, create_scratch_folder(spark))
    sink.start_from(read_table(spark, data_dir, "stored_totals"))
    return merge_results(sink, read_table(spark, data_dir, "window_results"))


def sink_rebuild_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an upsert sink by replaying the upserts in the write log."""
    return rebuild_sink(
        read_table(spark, data_dir, "write_log"), create_scratch_folder(spark)
    )


def append_sink_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the write log's appends to one row per key, with the amount that summing them all would overcount."""
    return compact_append_log(
        read_table(spark, data_dir, "write_log"), create_scratch_folder(spark)
    )


def incremental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment log incrementally, one batch per arrival date, and return the totals."""
    return apply_daily_loads(
        read_table(spark, data_dir, "payments"), create_scratch_folder(spark)
    )


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the backfill after the main payment log and return the totals that changed."""
    totals_store = IncrementalTotals(spark, create_scratch_folder(spark))
    totals_store.apply(read_table(spark, data_dir, "payments"))
    return totals_store.changes(
        totals_store.apply(read_table(spark, data_dir, "payment_backfill"))
    )


def too_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish totals, then apply and return corrections for confirmed payments that missed their deadline."""
    payments_df = read_table(spark, data_dir, "payments")
    output_dir = create_scratch_folder(spark)
    open_totals_sink(spark, output_dir).send(accepted_totals(payments_df), attempts=1)
    return apply_corrections(payments_df, output_dir).drop("window_end")
