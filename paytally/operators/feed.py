"""Lateness rules for a feed: typed payments in `seq` order, each with the watermark at the time of its delivery.

A row is classified by its own `source_watermark` rather than by its micro-batch, so results are the same
for any batch size, across restarts, and on a feed captured as a static table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.reuse import reusable
from paytally.functions.times import start_of
from paytally.operators.timing import with_window
from paytally.operators.validation import (
    is_confirmed,
    is_valid,
    parse_time_column,
    whole_amount,
)
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import TIME_FIELDS

# Streaming deduplication is scoped to a window, because global deduplication would need unbounded state.
STREAM_PAYMENT_KEY = ("merchant_id", "window_start", "event_id")


def flag_feed(feed_df: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the window columns, the `valid` and `confirmed` flags, and the following watermark flags.

    - `late`: the watermark had reached the end of the row's window.
    - `expired`: the watermark had also reached the window's deadline.
    - `live`: the row is valid and not expired. Late rows stay live until the deadline.
    """
    valid = is_valid(feed_df)
    flagged_df = with_window(feed_df, policy).withColumns(_flag_columns(policy))
    return flagged_df.withColumns({"valid": valid, "live": valid & ~F.col("expired")})


def with_arrival_watermark(payments_df: DataFrame) -> DataFrame:
    """Convert raw payments to a feed sequenced by arrival time, with ties broken by `seq`.

    The watermark is set just before each row's arrival, so a row expires only if it arrives after its deadline, and one
    sender's clock skew cannot make other rows late. Invalid rows get null timestamps and do not advance the watermark.
    """
    timestamp_cols = {
        name: F.when(F.col("valid"), parse_time_column(payments_df, name).instant)
        for name in TIME_FIELDS
    }
    typed_df = payments_df.withColumn("valid", is_valid(payments_df)).withColumns(
        timestamp_cols | {"amount": whole_amount()}
    )
    watermark = F.coalesce(
        F.timestamp_micros(F.unix_micros("arrival_time") - 1), start_of(date.min)
    )
    return typed_df.withColumns(
        {"seq": F.struct("arrival_time", "seq"), "source_watermark": watermark}
    )


@reusable
def _flag_columns(policy: WindowPolicy) -> dict[str, Column]:
    return {
        "confirmed": is_confirmed(),
        "late": F.col("source_watermark") >= F.col("window_end"),
        "expired": F.col("source_watermark") >= policy.deadline(),
    }
