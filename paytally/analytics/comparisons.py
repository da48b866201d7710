"""Reconcile two sources of the same payment data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.dedup import deduplicate_by_seq
from paytally.operators.validation import valid_payments
from paytally.schemas import PAYMENT_KEY, WINDOW_KEY


def backfill_diff(payments: DataFrame, backfill: DataFrame) -> DataFrame:
    """Classify each backfill payment as missing, same or changed against the main log, comparing first occurrences."""

    def get_first_records(log_df: DataFrame, side: str) -> DataFrame:
        content_df = valid_payments(log_df).withColumn(
            "content", F.struct("event_time", "amount", "status")
        )
        deduped_df = deduplicate_by_seq(content_df)
        return deduped_df.select(
            *PAYMENT_KEY,
            F.col("seq").alias(f"{side}_seq"),
            F.col("content").alias(side),
        )

    joined_df = get_first_records(backfill, "backfill").join(
        get_first_records(payments, "log"), list(PAYMENT_KEY), "left"
    )
    is_unchanged = F.col("log").eqNullSafe(F.col("backfill"))
    verdict = (
        F.when(F.col("log_seq").isNull(), "missing")
        .when(is_unchanged, "same")
        .otherwise("changed")
    )
    return joined_df.select(
        *PAYMENT_KEY, "backfill_seq", "log_seq", verdict.alias("verdict")
    )


def find_totals_mismatches(
    stream_totals: DataFrame, batch_totals: DataFrame
) -> DataFrame:
    """Return the windows whose streaming and batch totals differ or exist on only one side."""
    stream_df = stream_totals.select(*WINDOW_KEY, F.col("total").alias("stream_total"))
    batch_df = batch_totals.select(*WINDOW_KEY, F.col("total").alias("batch_total"))
    return stream_df.join(batch_df, list(WINDOW_KEY), "full").filter(
        ~F.col("stream_total").eqNullSafe(F.col("batch_total"))
    )
