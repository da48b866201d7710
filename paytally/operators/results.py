"""Add the idempotency key that sinks use to store window results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.schemas import WINDOW_KEY

SINK_KEY = "idempotency_key"
KEY_SEPARATOR = "|"


def idempotency_key() -> Column:
    """Build the key `merchant_id|window_start` without normalizing either part. It is null if either part is null.

    The key excludes the window end, so results for different window sizes must not share a sink.
    """
    return F.concat("merchant_id", F.lit(KEY_SEPARATOR), "window_start")


def _has_key(results_df: DataFrame) -> Column:
    missing_cols = [name for name in WINDOW_KEY if name not in results_df.columns]
    if missing_cols:
        raise ValueError(
            f"results cannot be keyed without the columns: {', '.join(missing_cols)}"
        )
    return F.col("merchant_id").isNotNull() & F.col("window_start").isNotNull()


def with_idempotency_key(results_df: DataFrame) -> DataFrame:
    """Drop results with null key columns and add `idempotency_key` as the first column."""
    return (
        results_df.filter(_has_key(results_df))
        .drop(SINK_KEY)
        .select(idempotency_key().alias(SINK_KEY), "*")
    )


def rejected_results(results_df: DataFrame) -> DataFrame:
    """Return the results that have no key because `merchant_id` or `window_start` is null."""
    return results_df.filter(~_has_key(results_df))
