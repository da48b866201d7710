"""Reports on late-arriving payments and the impact of alternative window size and allowed lateness settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.money import exact_sum, sum_where, widen
from paytally.functions.times import (
    MICROS_PER_SECOND,
    floor_to,
    micros_between,
    plus_seconds,
    seconds_between,
    whole_seconds_between,
)
from paytally.operators.audit import accepted_payments, confirmed_first_copies
from paytally.operators.dedup import deduplicate_by_seq
from paytally.operators.quantiles import value_at_percentile, cumulative_histogram
from paytally.operators.running import max_before, with_running_aggregates
from paytally.operators.sweeps import (
    smallest_covering_setting,
    aggregate_per_setting,
    explode_settings,
)
from paytally.operators.validation import valid_payments
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import WINDOW_KEY
from paytally.storage import materialize

ALLOWED_LATENESS_VALUES = (0, 30, 60, 120, 180, 300, 900, 3_600)
WINDOW_SIZES = (10, 60, 300, 900, 3_600)
CONVERGENCE_OFFSETS = tuple(range(-50, 121, 10))


def lateness_sweep(
    payments: DataFrame,
    policy: WindowPolicy = DEFAULT_POLICY,
    lateness_values: Sequence[int] = ALLOWED_LATENESS_VALUES,
) -> DataFrame:
    """Return the count and amount of confirmed payments accepted and dropped for each allowed lateness value."""
    required_lateness = smallest_covering_setting(
        whole_seconds_between("window_end", "arrival_time"), lateness_values
    )
    buckets_df = (
        confirmed_first_copies(payments, policy)
        .groupBy(required_lateness.alias("needed"), "late")
        .agg(F.count("*").alias("events"), F.sum(widen("amount")).alias("amount"))
    )
    is_accepted = F.col("needed") <= F.col("lateness_seconds")
    return aggregate_per_setting(
        explode_settings(buckets_df, "lateness_seconds", lateness_values),
        "lateness_seconds",
        lateness_values,
        accepted_events=sum_where(is_accepted, "events"),
        accepted_amount=sum_where(is_accepted),
        revisions=sum_where(is_accepted & F.col("late"), "events"),
        lost_events=sum_where(~is_accepted, "events"),
        lost_amount=sum_where(~is_accepted),
    )


def window_size_sweep(
    payments: DataFrame,
    policy: WindowPolicy = DEFAULT_POLICY,
    window_sizes: Sequence[int] = WINDOW_SIZES,
) -> DataFrame:
    """Summarize the totals produced, revisions, and accepted and dropped payments for each window size."""
    window_size = F.col("window_seconds")
    arrival_time = F.col("arrival_time")
    candidates_df = explode_settings(
        confirmed_first_copies(payments), "window_seconds", window_sizes
    )
    candidates_df = candidates_df.withColumn(
        "window_end", plus_seconds(floor_to("event_time", window_size), window_size)
    )
    is_accepted = arrival_time <= plus_seconds("window_end", policy.lateness_seconds)
    window_stats_df = candidates_df.groupBy(
        "window_seconds", "merchant_id", "window_end"
    ).agg(
        F.count_if(is_accepted).alias("accepted"),
        F.sum(F.when(is_accepted, widen("amount"))).alias("amount"),
        F.count_if(is_accepted & (arrival_time >= F.col("window_end"))).alias(
            "revised"
        ),
        F.count_if(~is_accepted).alias("lost"),
    )
    return aggregate_per_setting(
        window_stats_df,
        "window_seconds",
        window_sizes,
        totals_produced=F.count_if(F.col("accepted") > 0),
        accepted_events=F.zeroifnull(F.sum("accepted")),
        accepted_amount=F.zeroifnull(exact_sum()),
        revisions=F.zeroifnull(F.sum("revised")),
        lost_events=F.zeroifnull(F.sum("lost")),
    )


def total_convergence(
    payments: DataFrame,
    policy: WindowPolicy = DEFAULT_POLICY,
    offsets: Sequence[int] = CONVERGENCE_OFFSETS,
) -> DataFrame:
    """Measure the completeness of the accepted totals at each offset from the window end."""
    arrival_offset = smallest_covering_setting(
        whole_seconds_between("window_end", "arrival_time"), offsets
    )
    increments_df = (
        accepted_payments(payments, policy)
        .groupBy(*WINDOW_KEY, arrival_offset.alias("known_at"))
        .agg(F.count("*").alias("events"), F.sum(widen("amount")).alias("amount"))
    )
    # Each window has at most one row per offset, so these partitions stay small.
    offset_window = Window.partitionBy(*WINDOW_KEY).orderBy("known_at")
    increments_df = increments_df.withColumns(
        {
            "starts": F.lag("known_at").over(offset_window).isNull(),
            "completes": F.lead("known_at").over(offset_window).isNull(),
        }
    )
    buckets_df = increments_df.groupBy("known_at").agg(
        F.sum("events").alias("events"),
        F.sum("amount").alias("amount"),
        F.count_if("starts").alias("started"),
        F.count_if("completes").alias("completed"),
    )
    has_arrived = F.col("known_at") <= F.col("offset_seconds")
    return aggregate_per_setting(
        explode_settings(buckets_df, "offset_seconds", offsets),
        "offset_seconds",
        offsets,
        known_events=sum_where(has_arrived, "events"),
        known_amount=sum_where(has_arrived),
        started_windows=sum_where(has_arrived, "started"),
        complete_windows=sum_where(has_arrived, "completed"),
    )


def lateness_for_target(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY, percent: int = 99
) -> DataFrame:
    """Return the minimum allowed lateness that accepts `percent` of each merchant's confirmed payments."""
    required_lateness = F.greatest(
        whole_seconds_between("window_end", "arrival_time"), F.lit(0)
    )
    histogram_df = cumulative_histogram(
        confirmed_first_copies(payments, policy), ["merchant_id"], required_lateness
    )
    return histogram_df.groupBy("merchant_id").agg(
        F.sum("frequency").alias("confirmed_events"),
        value_at_percentile(percent).alias("lateness_seconds"),
        value_at_percentile(percent, "at_or_below").alias("kept_events"),
    )


def delay_percentiles(
    payments: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact arrival delay percentiles per merchant, in seconds, using each payment's first occurrence."""
    delays_df = valid_payments(payments).withColumn(
        "delay", micros_between("event_time", "arrival_time")
    )
    histogram_df = cumulative_histogram(
        deduplicate_by_seq(delays_df), ["merchant_id"], F.col("delay")
    )
    return histogram_df.groupBy("merchant_id").agg(
        F.sum("frequency").alias("event_count"),
        sum_where(F.col("value") < 0, "frequency").alias("negative_delays"),
        (F.min("value") / MICROS_PER_SECOND).alias("min_delay"),
        *(
            (value_at_percentile(percent) / MICROS_PER_SECOND).alias(
                f"p{percent}_delay"
            )
            for percent in percentiles
        ),
        (F.max("value") / MICROS_PER_SECOND).alias("max_delay"),
    )


def out_of_order_profile(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Measure how often, and by how much, each merchant's events lag behind its maximum event time so far."""
    events_df = materialize(
        valid_payments(payments).select("merchant_id", "seq", "event_time")
    )
    running_max_df = with_running_aggregates(
        events_df, ["merchant_id"], ["seq"], mark=max_before("event_time")
    )
    return running_max_df.groupBy("merchant_id").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("event_time") < F.col("mark")).alias("out_of_order"),
        F.count_if(F.col("event_time") < policy.window_start("mark")).alias(
            "earlier_window"
        ),
        F.greatest(F.max(seconds_between("event_time", "mark")), F.lit(0.0)).alias(
            "max_behind_seconds"
        ),
    )


def late_delivery_episodes(
    payments: DataFrame,
    policy: WindowPolicy = DEFAULT_POLICY,
    max_gap_seconds: int = 300,
) -> DataFrame:
    """Find the time ranges that need a backfill by sessionizing each merchant's windows with too-late payments.

    Windows whose starts are at most `max_gap_seconds` apart belong to one episode. Payments are pre-aggregated
    to one row per window, so a merchant's row count is bounded by the time range rather than by its traffic.
    """
    too_late_df = confirmed_first_copies(payments, policy).filter("too_late")
    window_stats_df = too_late_df.groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("events"), F.sum(widen("amount")).alias("amount")
    )
    episodes_df = window_stats_df.groupBy(
        "merchant_id", _gap_session_window(max_gap_seconds)
    ).agg(
        F.min("window_start").alias("episode_start"),
        policy.window_end(F.max("window_start")).alias("episode_end"),
        F.count("*").alias("window_count"),
        F.sum("events").alias("lost_events"),
        exact_sum().alias("lost_amount"),
    )
    return episodes_df.drop("session_window")


def delivery_outages(
    payments: DataFrame,
    policy: WindowPolicy = DEFAULT_POLICY,
    min_merchants: int = 3,
    min_percent: int = 60,
    max_gap_seconds: int = 300,
) -> DataFrame:
    """Detect periods in which most merchants had too-late payments, suggesting a collector rather than merchant fault.

    A window is affected if at least `min_merchants`, and at least `min_percent` of its merchants with confirmed
    payments, had a too-late payment. Affected windows whose starts are at most `max_gap_seconds` apart form one
    outage. Only the affected windows are shuffled to a single task.
    """
    is_too_late = F.col("too_late")
    merchant_windows_df = (
        confirmed_first_copies(payments, policy)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count_if(is_too_late).alias("events"),
            F.sum(F.when(is_too_late, widen("amount"))).alias("amount"),
        )
    )
    window_stats_df = merchant_windows_df.groupBy("window_start").agg(
        F.count("*").alias("paid"),
        F.count("amount").alias("affected"),
        F.sum("events").alias("events"),
        F.sum("amount").alias("amount"),
    )
    affected_count = F.col("affected")
    affected_df = window_stats_df.filter(
        (affected_count >= min_merchants)
        & (affected_count * 100 >= F.col("paid") * min_percent)
    )
    outages_df = affected_df.groupBy(_gap_session_window(max_gap_seconds)).agg(
        F.min("window_start").alias("outage_start"),
        policy.window_end(F.max("window_start")).alias("outage_end"),
        F.max(affected_count).alias("peak_merchants"),
        F.sum("events").alias("lost_events"),
        exact_sum().alias("lost_amount"),
    )
    return outages_df.drop("session_window")


def _gap_session_window(max_gap_seconds: int) -> Column:
    """Return a session window on `window_start`. The extra millisecond makes `max_gap_seconds` inclusive."""
    return F.session_window("window_start", f"{max_gap_seconds} seconds 1 millisecond")
