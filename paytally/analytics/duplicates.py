"""Reports on the records that id-based deduplication removes, masks or misses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.money import sum_where
from paytally.functions.times import to_utc_text, whole_seconds_between
from paytally.operators.audit import NOT_CONFIRMED, TOO_LATE
from paytally.operators.components import connected_components
from paytally.operators.dedup import deduplicate_by_seq
from paytally.operators.feed import STREAM_PAYMENT_KEY
from paytally.operators.running import min_before, with_running_aggregates
from paytally.operators.skew import hot_key_salt, with_group_aggregates
from paytally.operators.sweeps import (
    smallest_covering_setting,
    aggregate_per_setting,
    explode_settings,
)
from paytally.operators.timing import flag_payments, typed_payments
from paytally.operators.totals import format_window_start
from paytally.operators.validation import valid_payments
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import PAYMENT_KEY
from paytally.storage import materialize

RETRY_HORIZONS = (0, 1, 10, 30, 60, 120, 180, 600, 3_600, 86_400)


def conflicting_duplicates(payments: DataFrame) -> DataFrame:
    """Return the payments whose duplicates differ in event time, amount or status. Null counts as a distinct value."""
    fields_by_alias = {
        "distinct_times": "event_time",
        "distinct_amounts": "amount",
        "distinct_statuses": "status",
    }
    variants_df = (
        _find_conflict_candidates(payments, [*fields_by_alias.values()])
        .groupBy(*PAYMENT_KEY, *fields_by_alias.values())
        .agg(
            F.count("*").alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    distinct_counts = (
        (F.count_distinct(field) + F.max(F.isnull(field)).cast("int")).alias(name)
        for name, field in fields_by_alias.items()
    )
    payment_stats_df = variants_df.groupBy(*PAYMENT_KEY).agg(
        F.sum("copies").alias("copies"),
        *distinct_counts,
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
    return payment_stats_df.filter(F.greatest(*fields_by_alias) > 1)


def _find_conflict_candidates(payments: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return all valid rows for the payment keys that may have conflicting values in `fields`.

    Distinct counts shuffle each row several times, so keys whose rows all match are filtered out first.
    Hot keys are salted across tasks and always kept, because no single task sees all their rows.
    """
    salt = hot_key_salt(payments, PAYMENT_KEY, "seq").alias("salt")
    salted_df = valid_payments(payments).select(
        *PAYMENT_KEY, salt, "seq", F.struct(*fields).alias("variant")
    )
    key_window = Window.partitionBy(*PAYMENT_KEY, "salt")
    flagged_df = salted_df.withColumn(
        "disagree",
        F.min("variant").over(key_window) != F.max("variant").over(key_window),
    )
    return flagged_df.filter(F.col("disagree") | F.isnotnull("salt")).select(
        *PAYMENT_KEY, "seq", "variant.*"
    )


def masked_confirmations(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the payments excluded from totals because deduplication kept an ineligible row over a later eligible one."""
    eligible_seq = F.when(F.col("eligible"), F.col("seq"))
    payment_stats_df = (
        flag_payments(payments, policy)
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.min("seq").alias("first_seq"),
            F.when(F.min_by("too_late", "seq"), TOO_LATE)
            .otherwise(NOT_CONFIRMED)
            .alias("first_reason"),
            F.min(eligible_seq).alias("masked_seq"),
            F.min_by("amount", eligible_seq).alias("amount"),
        )
    )
    return payment_stats_df.filter(F.col("masked_seq") > F.col("first_seq"))


def dedup_scope_gap(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return duplicates in a different window from their first occurrence, which per-window deduplication misses."""
    columns = (*PAYMENT_KEY, "window_start", "seq", "amount", "status")
    events_df = materialize(typed_payments(payments, policy).select(*columns))
    with_first_df = with_running_aggregates(
        events_df,
        PAYMENT_KEY,
        ["seq"],
        first=min_before(F.struct("seq", "window_start")),
    )
    cross_window_df = with_first_df.filter(
        F.col("window_start") != F.col("first.window_start")
    )
    return format_window_start(
        deduplicate_by_seq(cross_window_df, STREAM_PAYMENT_KEY)
    ).select(
        *columns,
        F.col("first.seq").alias("first_seq"),
        to_utc_text("first.window_start").alias("first_window_start"),
    )


def shared_event_ids(payments: DataFrame) -> DataFrame:
    """Return the event ids used by multiple merchants, where deduplicating on `event_id` alone would drop payments."""
    payment_counts_df = (
        valid_payments(payments)
        .groupBy(*PAYMENT_KEY)
        .agg(F.count("*").alias("copies"), F.min("seq").alias("seq"))
    )
    event_id_stats_df = payment_counts_df.groupBy("event_id").agg(
        F.count("*").alias("merchants"),
        F.sum("copies").alias("deliveries"),
        F.min_by("merchant_id", "seq").alias("first_merchant_id"),
    )
    return event_id_stats_df.filter(F.col("merchants") > 1)


def retry_gap_histogram(
    payments: DataFrame, horizons: Sequence[int] = RETRY_HORIZONS
) -> DataFrame:
    """Count the duplicates caught and missed for each deduplication state TTL, measured from an id's first arrival."""
    arrivals_df = materialize(
        valid_payments(payments).select(*PAYMENT_KEY, "seq", "arrival_time")
    )
    with_first_df = with_running_aggregates(
        arrivals_df,
        PAYMENT_KEY,
        ["seq"],
        first=min_before(F.struct("seq", "arrival_time")),
    )
    gap_bucket = smallest_covering_setting(
        whole_seconds_between("first.arrival_time", "arrival_time"), horizons
    )
    buckets_df = (
        with_first_df.filter(F.col("first").isNotNull())
        .groupBy(gap_bucket.alias("gap"))
        .agg(F.count("*").alias("repeats"))
    )

    is_caught = F.col("gap") <= F.col("horizon_seconds")
    return aggregate_per_setting(
        explode_settings(buckets_df, "horizon_seconds", horizons),
        "horizon_seconds",
        horizons,
        caught=sum_where(is_caught, "repeats"),
        missed=sum_where(~is_caught, "repeats"),
        caught_share=sum_where(is_caught, "repeats") / F.sum("repeats"),
    )


def resubmission_groups(payments: DataFrame) -> DataFrame:
    """Cluster the ids that appear to be one payment resubmitted with new ids or timestamps.

    Two ids of the same merchant share an edge when they have rows with the same event time and amount. Groups are
    the connected components. Each row links only to its first match, so there are fewer edges than rows.
    """
    events_df = materialize(
        valid_payments(payments).select(*PAYMENT_KEY, "seq", "event_time", "amount")
    )
    matched_df = with_running_aggregates(
        events_df.dropna(subset="amount"),
        ["merchant_id", "event_time", "amount"],
        ["seq"],
        first=min_before(F.struct("seq", "event_id")),
    )
    endpoints = F.struct(*PAYMENT_KEY), F.struct(
        "merchant_id", F.col("first.event_id").alias("event_id")
    )
    edges_df = matched_df.filter(F.col("event_id") != F.col("first.event_id"))
    components_df = connected_components(
        edges_df.select(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        )
    )

    nodes_df = events_df.groupBy(*PAYMENT_KEY).agg(
        F.min("seq").alias("seq"), F.count("*").alias("copies"), F.lit(1).alias("ids")
    )
    members_df = nodes_df.join(
        components_df.select("node.*", "root"), list(PAYMENT_KEY)
    )
    groups_df = with_group_aggregates(
        members_df,
        ["root"],
        "seq",
        group_seq=(F.min, "seq"),
        group_ids=(F.sum, "ids"),
        group_rows=(F.sum, "copies"),
    )
    return groups_df.select(*PAYMENT_KEY, "group_seq", "group_ids", "group_rows")
