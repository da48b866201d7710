"""Revenue and traffic reports."""

from pyspark.sql import DataFrame, SparkSession

from paytally.analytics import takings, traffic, writes
from paytally.operators.bloom import build_bloom_filter, probe_bloom_filter
from paytally.operators.validation import valid_payments
from paytally.sinks.commits import CommitTable
from paytally.sources.tables import read_table
from paytally.storage import create_scratch_folder


def totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accepted totals by hour and day, per merchant and across all merchants."""
    return takings.totals_rollup(read_table(spark, data_dir, "payments"))


def merchant_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute totals with each merchant's daily running total and rolling one-hour total."""
    return takings.merchant_running_totals(read_table(spark, data_dir, "payments"))


def top_merchants_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by accepted revenue for each hour."""
    return takings.top_merchants_per_hour(read_table(spark, data_dir, "payments"))


def total_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute totals that are outliers for their merchant."""
    return takings.total_anomalies(read_table(spark, data_dir, "payments"))


def result_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert window results to deltas for consumers that only support additive updates."""
    return writes.result_deltas(read_table(spark, data_dir, "window_results"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival-delay quantiles for each hour of traffic."""
    return traffic.approx_delay_quantiles(read_table(spark, data_dir, "payments"))


def approx_distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct payment and merchant counts, and the cumulative distinct payment count."""
    return traffic.approx_distinct_payments(read_table(spark, data_dir, "payments"))


def approx_hot_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchants that account for at least 1% of all deliveries."""
    return traffic.find_hot_merchants(read_table(spark, data_dir, "payments"))


def approx_seen_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check backfill payments against a persisted Bloom filter of the IDs in the main payment log."""
    payments_df = read_table(spark, data_dir, "payments")
    bloom_df = build_bloom_filter(
        valid_payments(payments_df), expected_ids=payments_df.count()
    )
    stored_bloom_df = CommitTable(spark, create_scratch_folder(spark)).write(bloom_df)
    return probe_bloom_filter(
        valid_payments(read_table(spark, data_dir, "payment_backfill")), stored_bloom_df
    )
