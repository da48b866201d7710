"""Data quality checks for duplicates, reconciliation of totals against events, and sink writes."""

from pyspark.sql import DataFrame, SparkSession

from paytally.analytics import comparisons, controls, duplicates, writes
from paytally.sources.tables import read_table


def audit_control_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input event counts, audit reasons and output totals per merchant and day."""
    return controls.audit_control_counts(read_table(spark, data_dir, "payments"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 200 audit decisions per reason."""
    return controls.sample_audit_decisions(read_table(spark, data_dir, "payments"))


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down differences between gross and accepted totals into duplicate and too-late amounts."""
    return controls.totals_reconciliation(read_table(spark, data_dir, "payments"))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every correction to a closed window, with the total before and after."""
    return controls.revision_history(read_table(spark, data_dir, "payments"))


def dedup_scope_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that global deduplication removes but per-window deduplication misses."""
    return duplicates.dedup_scope_gap(read_table(spark, data_dir, "payments"))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose duplicates differ in time, amount or status."""
    return duplicates.conflicting_duplicates(read_table(spark, data_dir, "payments"))


def masked_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confirmed payments that are dropped as duplicates of an earlier, ineligible record."""
    return duplicates.masked_confirmations(read_table(spark, data_dir, "payments"))


def shared_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids used by more than one merchant."""
    return duplicates.shared_event_ids(read_table(spark, data_dir, "payments"))


def resubmission_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of ids that are likely the same payment resubmitted with new ids or timestamps."""
    return duplicates.resubmission_groups(read_table(spark, data_dir, "payments"))


def backfill_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each backfill payment as missing from the main log, unchanged, or changed."""
    backfill_df = read_table(spark, data_dir, "payment_backfill")
    return comparisons.backfill_diff(
        read_table(spark, data_dir, "payments"), backfill_df
    )


def idempotency_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find idempotency keys that cover multiple window sizes or share a window with another key."""
    return writes.idempotency_key_conflicts(
        read_table(spark, data_dir, "window_results")
    )


def write_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of writes per stored total, by merchant and sink type."""
    return writes.write_amplification(read_table(spark, data_dir, "write_log"))


def write_log_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find write log entries with an incorrect key or a missing previous attempt."""
    return writes.write_log_faults(read_table(spark, data_dir, "write_log"))
