"""Reports for tuning the window size, allowed lateness, watermark and state TTL."""

from pyspark.sql import DataFrame, SparkSession

from paytally.analytics import duplicates, lateness, watermarks
from paytally.sources.tables import read_table


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confirmed payments and amounts accepted or dropped at each allowed lateness."""
    return lateness.lateness_sweep(read_table(spark, data_dir, "payments"))


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the totals, revisions and dropped payments for each window size."""
    return lateness.window_size_sweep(read_table(spark, data_dir, "payments"))


def total_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how complete the accepted totals are at each time offset from the window end."""
    return lateness.total_convergence(read_table(spark, data_dir, "payments"))


def lateness_for_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum allowed lateness that retains 99% of each merchant's confirmed payments."""
    return lateness.lateness_for_target(read_table(spark, data_dir, "payments"))


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact arrival-delay percentiles per merchant."""
    return lateness.delay_percentiles(read_table(spark, data_dir, "payments"))


def out_of_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how much each merchant's events arrive out of order."""
    return lateness.out_of_order_profile(read_table(spark, data_dir, "payments"))


def late_delivery_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges that need a backfill because a merchant's payments were dropped as too late."""
    return lateness.late_delivery_episodes(read_table(spark, data_dir, "payments"))


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges in which most merchants had payments dropped at the same time."""
    return lateness.delivery_outages(read_table(spark, data_dir, "payments"))


def retry_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of duplicates caught at each deduplication state TTL."""
    return duplicates.retry_gap_histogram(read_table(spark, data_dir, "payments"))


def dedup_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IDs in streaming deduplication state per minute, with and without expiry."""
    return watermarks.dedup_state_size(read_table(spark, data_dir, "payment_feed"))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would be on time, late or expired at each watermark delay."""
    return watermarks.watermark_delay_sweep(read_table(spark, data_dir, "payment_feed"))


def watermark_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source watermark lag and the number of rows behind the watermark for each hour."""
    return watermarks.watermark_lag_report(read_table(spark, data_dir, "payment_feed"))


def watermark_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least one minute in which the source watermark did not advance."""
    return watermarks.watermark_stalls(read_table(spark, data_dir, "payment_feed"))
