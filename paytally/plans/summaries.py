"""Batch aggregation of the payment log and its intermediate stages."""

from pyspark.sql import DataFrame, SparkSession

from paytally.jobs.publish import quarantine_invalid_payments
from paytally.operators import audit, timing, totals
from paytally.operators.dedup import deduplicate_by_seq
from paytally.operators.validation import valid_payments
from paytally.policy import WindowPolicy
from paytally.sinks.export import export_ordered
from paytally.sinks.ledger import Ledger, build_ledger_entries
from paytally.sources.tables import read_table
from paytally.storage import create_scratch_folder

HOURLY_POLICY = WindowPolicy(window_seconds=3_600, lateness_seconds=180)


def typed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid payments with UTC timestamps, window bounds and arrival delay."""
    return timing.typed_payments(read_table(spark, data_dir, "payments"))


def payment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid payments with their validation errors so that producers can fix them."""
    return quarantine_invalid_payments(
        read_table(spark, data_dir, "payments"), create_scratch_folder(spark)
    )


def deduplicated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each payment, regardless of status, with its delivery count."""
    return deduplicate_by_seq(valid_payments(read_table(spark, data_dir, "payments")))


def event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each valid payment was counted, and why."""
    return audit.event_audit(read_table(spark, data_dir, "payments"))


def accepted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum confirmed payments per merchant and minute, excluding duplicates and payments past the allowed lateness."""
    return totals.accepted_totals(read_table(spark, data_dir, "payments"))


def hourly_accepted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accepted totals over one-hour windows with three minutes of allowed lateness."""
    return totals.accepted_totals(
        read_table(spark, data_dir, "payments"), HOURLY_POLICY
    )


def totals_without_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accepted totals without deduplication, using the same status and lateness rules."""
    return totals.accepted_totals(
        read_table(spark, data_dir, "payments"), deduplicate=False
    )


def confirmed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant, event time and amount of every confirmed delivery, for downstream windowing."""
    return totals.confirmed_amounts(read_table(spark, data_dir, "payments"))


def confirmed_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum confirmed payments per merchant and minute, without deduplication or a lateness cutoff."""
    return totals.confirmed_totals(read_table(spark, data_dir, "payments"))


def accepted_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted payments to a ledger partitioned by event date and return its contents."""
    ledger = Ledger(spark, create_scratch_folder(spark))
    ledger.write(build_ledger_entries(read_table(spark, data_dir, "payments")))
    return ledger.read()


def ordered_totals_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export accepted totals sorted by merchant and window, and return them with their row numbers."""
    return export_ordered(
        accepted_totals(spark, data_dir), create_scratch_folder(spark)
    )
