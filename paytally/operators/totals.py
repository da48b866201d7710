"""Aggregate payment totals per merchant and event-time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.money import exact_sum
from paytally.functions.times import to_utc_text
from paytally.operators.audit import accepted_payments
from paytally.operators.validation import is_confirmed, parse_time_column, whole_amount
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import WINDOW_KEY


def window_totals(df: DataFrame) -> DataFrame:
    """Sum `amount` as `total` per merchant and `window_start`."""
    return df.groupBy(*WINDOW_KEY).agg(exact_sum().alias("total"))


def format_window_start(df: DataFrame) -> DataFrame:
    """Format the `window_start` timestamp as a UTC string for output."""
    return df.withColumn("window_start", to_utc_text("window_start"))


def format_results(windows_df: DataFrame, policy: WindowPolicy) -> DataFrame:
    """Convert per-window rows to the output schema: merchant, window bounds as UTC strings, then the other columns."""
    return windows_df.select(
        "merchant_id",
        to_utc_text("window_start").alias("window_start"),
        to_utc_text(policy.window_end()).alias("window_end"),
        *(name for name in windows_df.columns if name not in WINDOW_KEY),
    )


def accepted_totals(
    payments: DataFrame,
    policy: WindowPolicy = DEFAULT_POLICY,
    *,
    deduplicate: bool = True
) -> DataFrame:
    """Sum confirmed payments per merchant and window, excluding too-late arrivals and, by default, duplicates."""
    return format_results(
        window_totals(accepted_payments(payments, policy, deduplicate=deduplicate)),
        policy,
    )


def confirmed_amounts(payments: DataFrame) -> DataFrame:
    """Select merchant, event time and amount for each confirmed record. Event ids and arrival times are not read."""
    event_time = parse_time_column(payments, "event_time")
    is_countable = (
        is_confirmed()
        & F.isnotnull("merchant_id")
        & F.isnotnull(whole_amount())
        & event_time.usable
    )
    return payments.filter(is_countable).select(
        "merchant_id",
        event_time.instant.alias("event_time"),
        whole_amount().alias("amount"),
    )


def confirmed_totals(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Sum confirmed payments per merchant and event-time window, including duplicates and late arrivals."""
    windowed_df = confirmed_amounts(payments).withColumn(
        "window_start", policy.window_start()
    )
    return format_results(window_totals(windowed_df), policy)


def sort_results(results_df: DataFrame) -> DataFrame:
    """Sort by merchant in code point order, then by window start."""
    return results_df.orderBy(*WINDOW_KEY)
