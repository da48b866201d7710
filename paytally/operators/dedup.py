"""Deduplicate rows by key.

Every operator here uses an aggregation, so duplicates are reduced map-side before the shuffle. A hot key
with billions of duplicates therefore causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.reuse import reusable
from paytally.schemas import PAYMENT_KEY


@reusable
def required_seq() -> Column:
    """Return the `seq` column, failing the job on nulls because aggregates would silently skip those rows."""
    return F.coalesce(
        "seq", F.raise_error("seq is null, so it cannot be told which copy came first")
    ).alias("seq")


def deduplicate_by_seq(df: DataFrame, keys: Sequence[str] = PAYMENT_KEY) -> DataFrame:
    """Return the row with the lowest `seq` for each key, with the key's row count as `copies`.

    Each column is aggregated separately, so Spark can prune unused columns and use hash aggregation
    when the remaining ones are fixed-width. Rows with the same `seq` must be identical.
    """
    payload_aggs = [
        F.min_by(name, "seq").alias(name)
        for name in df.columns
        if name not in (*keys, "seq")
    ]
    checked_df = df.withColumn("seq", required_seq())
    return checked_df.groupBy(*keys).agg(
        F.min("seq").alias("seq"), *payload_aggs, F.count("*").alias("copies")
    )


def flag_duplicates(df: DataFrame, keys: Sequence[str] = PAYMENT_KEY) -> DataFrame:
    """Add a `duplicate` flag, true if a row with the same key has a lower `seq`. `seq` must be unique.

    First occurrences are joined back on `seq` rather than the key, so hot keys do not skew the join.
    The build side holds only one number per key, and a shuffle hash join avoids sorting the rows.
    """
    first_seq_df = (
        df.groupBy(*keys)
        .agg(F.min(required_seq()).alias("first_seq"))
        .select("first_seq")
    )
    joined_df = df.join(
        first_seq_df.hint("shuffle_hash"), F.col("seq") == F.col("first_seq"), "left"
    )
    return joined_df.withColumn("duplicate", F.col("first_seq").isNull()).drop(
        "first_seq"
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Column | str = "seq"
) -> DataFrame:
    """Return the full row with the highest `order_by` value for each key."""
    payload = F.struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(F.max_by(payload, order_by).alias("latest"))
    return latest_df.select(*keys, "latest.*").select(*df.columns)


def get_latest_by_seq(df: DataFrame, key: str) -> DataFrame:
    """Return the row with the highest `seq` for each key. The job fails if any row of a duplicated key has no `seq`."""
    seq = F.col("seq") if "seq" in df.columns else F.lit(None).cast("bigint")
    is_orderable = (F.count("*") == 1) | (F.count("*") == F.count(seq))
    missing_seq_error = F.raise_error(
        F.concat(F.lit("a key is repeated without a seq to order its rows: "), key)
    )
    latest_row = F.max_by(
        F.struct(*(name for name in df.columns if name != key)), F.zeroifnull(seq)
    )
    latest_df = df.groupBy(key).agg(
        F.when(is_orderable, latest_row).otherwise(missing_seq_error).alias("last")
    )
    return latest_df.select(key, "last.*").select(*df.columns)
