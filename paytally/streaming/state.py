"""Stateful operators backed by Spark's state store, with eviction driven by the source's own watermark.

All are implemented as streaming aggregations, so they run in the JVM, distribute a hot merchant's IDs across all
tasks, and partially aggregate hot keys before the shuffle. `dropDuplicates` is unsuitable because it keeps an
arbitrary row within a micro-batch, whereas these operators must keep the first occurrence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from paytally.functions.money import exact_sum
from paytally.functions.times import DAY, plus_seconds, seconds_between, to_utc_text
from paytally.operators.dedup import required_seq
from paytally.operators.feed import STREAM_PAYMENT_KEY, flag_feed
from paytally.operators.timing import typed_payments
from paytally.operators.totals import format_results, format_window_start
from paytally.operators.validation import is_confirmed
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import CONFIRMED, PENDING, REJECTED, WINDOW_KEY

# Spark's watermark starts at the epoch, so timestamps are shifted forward enough to put year 1 after 1970.
_WATERMARK_OFFSET_SECONDS = 2_000 * 365 * DAY


def with_watermark_clock(stream: DataFrame, time_column: str) -> DataFrame:
    """Add a `clock` column that makes Spark's watermark track the maximum `time_column` over all rows of `stream`."""
    watermarked_df = stream.withColumn(
        "clock", plus_seconds(time_column, _WATERMARK_OFFSET_SECONDS)
    ).withWatermark("clock", "0 seconds")
    # `observe` blocks predicate pushdown, so rows filtered out downstream still advance the watermark.
    return watermarked_df.observe("clock", F.count("*").alias("rows"))


def group_with_expiry(
    watermarked_df: DataFrame, keys: Sequence[str], expires_at: Column
) -> GroupedData:
    """Group a stream from `with_watermark_clock`, evicting each group's state when the watermark reaches `expires_at`.

    Spark evicts state based on the column that has the watermark metadata. Copying that metadata lets one
    column drive the watermark while another determines eviction.
    """
    expiry_df = watermarked_df.withColumn(
        "expires_at", plus_seconds(expires_at, _WATERMARK_OFFSET_SECONDS)
    )
    annotated_df = expiry_df.withMetadata(
        "expires_at", watermarked_df.schema["clock"].metadata
    ).drop("clock")
    return annotated_df.groupBy(*keys, "expires_at")


def _flag_watermarked_feed(feed: DataFrame, policy: WindowPolicy) -> DataFrame:
    return flag_feed(with_watermark_clock(feed, "source_watermark"), policy)


def _group_unexpired_ids(feed: DataFrame, policy: WindowPolicy) -> GroupedData:
    """Group valid, unexpired rows by event ID within each merchant and window."""
    return group_with_expiry(
        _flag_watermarked_feed(feed, policy).filter("live"),
        STREAM_PAYMENT_KEY,
        policy.deadline(),
    )


def deduplicate_feed(
    feed: DataFrame, policy: WindowPolicy, columns: Sequence[str] = ()
) -> DataFrame:
    """Update mode: emit each ID's first occurrence, with `seq` and `columns`, in the micro-batch where it arrives.

    Duplicate, expired and invalid input yields rows with a null `seq`, so a micro-batch's maximum `watermark`
    (in microseconds) reflects all of its input.
    """
    # Invalid and expired rows share a single group with null keys.
    key_columns = {
        name: F.when(F.col("live"), F.col(name)) for name in STREAM_PAYMENT_KEY
    }
    # `current_timestamp` is constant within a micro-batch, even when the batch is retried after a failure.
    keyed_df = _flag_watermarked_feed(feed, policy).withColumns(
        key_columns | {"batch_time": F.current_timestamp()}
    )
    per_id_df = group_with_expiry(keyed_df, STREAM_PAYMENT_KEY, policy.deadline()).agg(
        F.min(F.struct(required_seq(), *columns)).alias("first"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        F.unix_micros(F.max("source_watermark")).alias("watermark"),
    )
    deduplicated_df = per_id_df.withColumn(
        "first", F.when(F.col("is_new") & F.isnotnull("event_id"), F.col("first"))
    )
    return deduplicated_df.select(*STREAM_PAYMENT_KEY, "first.*", "watermark")


def final_totals(feed: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Append mode: emit each window's deduplicated total once, when it can no longer be revised."""
    confirmed_amount = F.when(F.col("confirmed"), F.col("amount"))
    per_id_df = _group_unexpired_ids(feed, policy).agg(
        F.min_by(confirmed_amount, "seq").alias("amount")
    )
    windows = (
        per_id_df.filter(F.col("amount").isNotNull())
        .groupBy(*WINDOW_KEY, "expires_at")
        .agg(exact_sum().alias("total"))
    )
    return format_results(windows.drop("expires_at"), policy)


def cleared_state(feed: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Append mode: for each expired window, emit the number of IDs evicted from state and of duplicates dropped."""
    per_id_df = _group_unexpired_ids(feed, policy).agg(F.count("*").alias("copies"))
    windows = per_id_df.groupBy(*WINDOW_KEY, "expires_at").agg(
        F.count("*").alias("ids_cleared"),
        F.sum(F.col("copies") - 1).alias("repeats_dropped"),
    )
    return format_window_start(windows.withColumn("expires_at", policy.deadline()))


def pending_timeouts(
    feed: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Append mode: emit pending payments that have been neither confirmed nor rejected when their window expires."""
    pending_seq = F.when(F.col("status") == PENDING, F.col("seq"))
    per_id_df = _group_unexpired_ids(feed, policy).agg(
        F.min(pending_seq).alias("seq"),
        F.min_by("amount", pending_seq).alias("amount"),
        F.bool_or(F.col("status").isin(CONFIRMED, REJECTED)).alias("settled"),
    )
    unsettled_df = per_id_df.filter(F.col("seq").isNotNull() & ~F.col("settled"))
    return format_window_start(
        unsettled_df.select(*STREAM_PAYMENT_KEY, "seq", "amount")
    )


def self_watermarked_totals(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Update mode: emit a window's cumulative confirmed total whenever it changes, for sources without a watermark.

    The watermark is the maximum valid event time from previous micro-batches. Payments are not deduplicated.
    """
    confirmed_df = with_watermark_clock(
        typed_payments(payments, policy), "event_time"
    ).filter(is_confirmed())
    windows = group_with_expiry(confirmed_df, WINDOW_KEY, policy.deadline()).agg(
        F.count("*").alias("event_count"), exact_sum().alias("total")
    )
    return format_results(windows.drop("expires_at"), policy)


def expired_events(feed: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Return the valid rows that the operators above drop for arriving after their window expired. Stateless."""
    expired_df = flag_feed(feed, policy).filter(F.col("valid") & F.col("expired"))
    return expired_df.select(
        "seq",
        "merchant_id",
        "event_id",
        "event_time",
        "amount",
        "status",
        to_utc_text("window_start").alias("window_start"),
        seconds_between(policy.deadline(), "source_watermark").alias("overdue_seconds"),
    )
