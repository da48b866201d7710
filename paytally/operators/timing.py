"""Assign payments to event-time windows and flag late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.reuse import reusable
from paytally.functions.times import seconds_between
from paytally.operators.validation import is_confirmed, valid_payments
from paytally.policy import DEFAULT_POLICY, WindowPolicy


def with_window(
    payments_df: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add `window_start`, `window_end` and `delay_seconds`. The time columns must already be timestamps."""
    return payments_df.withColumns(_window_columns(policy))


def typed_payments(
    payments_df: DataFrame,
    policy: WindowPolicy = DEFAULT_POLICY,
    *,
    strict: bool = False
) -> DataFrame:
    """Return valid payments with parsed timestamps, window bounds and arrival delay."""
    return with_window(valid_payments(payments_df, strict=strict), policy)


def flag_payments(
    payments_df: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return typed payments with the following row-level flags.

    - `confirmed`: the status is exactly CONFIRMED.
    - `late`: the payment arrived at or after the end of its window.
    - `too_late`: the payment arrived after the deadline. Arrivals exactly at the deadline are accepted.
    - `eligible`: the payment is confirmed and not too late, so it is counted unless it is a duplicate.
    """
    return typed_payments(payments_df, policy).withColumns(_flag_columns(policy))


@reusable
def _window_columns(policy: WindowPolicy) -> dict[str, Column]:
    window_start = policy.window_start("event_time")
    return {
        "window_start": window_start,
        "window_end": policy.window_end(window_start),
        "delay_seconds": seconds_between("event_time", "arrival_time"),
    }


@reusable
def _flag_columns(policy: WindowPolicy) -> dict[str, Column]:
    too_late = F.col("arrival_time") > policy.deadline()
    return {
        "confirmed": is_confirmed(),
        "late": F.col("arrival_time") >= F.col("window_end"),
        "too_late": too_late,
        "eligible": is_confirmed() & ~too_late,
    }
