"""Reports on a captured stream, for tuning the watermark and sizing the state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.money import sum_where, widen
from paytally.functions.times import HOUR, MINUTE, floor_to, seconds_between
from paytally.operators.feed import STREAM_PAYMENT_KEY, flag_feed
from paytally.operators.running import max_before, sum_before, with_running_aggregates
from paytally.operators.sweeps import (
    smallest_covering_setting,
    aggregate_per_setting,
    explode_settings,
)
from paytally.operators.validation import is_confirmed, valid_payments
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.storage import materialize

WATERMARK_DELAYS = (0, 10, 30, 60, 120, 300, 900)


def watermark_lag_report(
    feed: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute, per hour, the source watermark's lag behind processing time and the number of rows older than it."""
    lag = seconds_between("source_watermark", "arrival_time")
    return (
        flag_feed(feed, policy)
        .groupBy(floor_to("arrival_time", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("deliveries"),
            F.avg(lag).alias("mean_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
            F.count_if(F.col("event_time") < F.col("source_watermark")).alias("behind"),
            F.count_if("expired").alias("expired"),
        )
    )


def watermark_stalls(feed: DataFrame, min_seconds: int = 60) -> DataFrame:
    """Return the periods in which rows kept arriving but the watermark did not advance, so no window could close."""
    stalls_df = feed.groupBy("source_watermark").agg(
        F.min("arrival_time").alias("first_arrival"),
        seconds_between(F.min("arrival_time"), F.max("arrival_time")).alias(
            "stalled_seconds"
        ),
        F.count("*").alias("deliveries"),
    )
    return stalls_df.filter(F.col("stalled_seconds") >= min_seconds)


def watermark_delay_sweep(
    feed: DataFrame,
    policy: WindowPolicy = DEFAULT_POLICY,
    delays: Sequence[int] = WATERMARK_DELAYS,
) -> DataFrame:
    """Count on-time, late and expired rows for each watermark delay, measured from the maximum event time so far."""
    events_df = valid_payments(feed).select(
        "seq", "event_time", F.when(is_confirmed(), F.col("amount")).alias("amount")
    )
    running_max_df = with_running_aggregates(
        events_df, [], ["seq"], newest=max_before("event_time")
    )

    # A row is on time if the delay exceeds the whole seconds from its window end to the maximum event time so far.
    seconds_past_end = F.unix_seconds("newest") - F.unix_seconds(
        policy.window_end(policy.window_start())
    )
    required_delay = F.zeroifnull(seconds_past_end + 1)
    buckets_df = running_max_df.groupBy(
        smallest_covering_setting(required_delay, delays).alias("on_time_from"),
        smallest_covering_setting(
            required_delay - policy.lateness_seconds, delays
        ).alias("kept_from"),
    ).agg(F.count("*").alias("events"), F.sum(widen("amount")).alias("amount"))

    is_on_time, is_retained = (
        F.col("delay_seconds") >= F.col(name) for name in ("on_time_from", "kept_from")
    )
    return aggregate_per_setting(
        explode_settings(buckets_df, "delay_seconds", delays),
        "delay_seconds",
        delays,
        on_time=sum_where(is_on_time, "events"),
        late=sum_where(is_retained & ~is_on_time, "events"),
        expired=sum_where(~is_retained, "events"),
        expired_amount=sum_where(~is_retained),
    )


def dedup_state_size(
    feed: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the keys in streaming deduplication state at the end of each minute, with and without eviction.

    The watermark is monotonic, so arrival minutes and evictions can be merged into one timeline ordered by
    watermark. The state size is then the running sum of keys added minus the running sum of keys evicted.
    """
    live_df = flag_feed(feed, policy).filter("live")
    state_entries_df = live_df.groupBy(*STREAM_PAYMENT_KEY).agg(
        F.min("arrival_time").alias("arrival_time")
    )
    arrival_minute = floor_to("arrival_time", MINUTE).alias("arrival_minute")
    key_counts_df = state_entries_df.groupBy(
        arrival_minute, policy.deadline().alias("expires_at")
    ).agg(F.count("*").alias("ids"))

    minute_stats_df = (
        feed.select(arrival_minute, "source_watermark")
        .unionByName(key_counts_df, allowMissingColumns=True)
        .groupBy("arrival_minute")
        .agg(
            F.unix_micros(F.max("source_watermark")).alias("watermark"),
            F.zeroifnull(F.sum("ids")).alias("added"),
        )
    )
    evictions_df = key_counts_df.groupBy(
        F.unix_micros("expires_at").alias("watermark")
    ).agg(F.sum("ids").alias("released"))
    # Eviction rows have a null `arrival_minute`, so they sort before minute rows with the same watermark.
    timeline_df = with_running_aggregates(
        materialize(
            minute_stats_df.unionByName(evictions_df, allowMissingColumns=True)
        ),
        [],
        ["watermark", "arrival_minute"],
        added_before=sum_before("added"),
        released_before=sum_before("released"),
    )
    total_added = F.col("added_before") + F.col("added")
    return timeline_df.filter(F.col("arrival_minute").isNotNull()).select(
        "arrival_minute",
        (total_added - F.col("released_before")).alias("held"),
        total_added.alias("held_without_expiry"),
    )
