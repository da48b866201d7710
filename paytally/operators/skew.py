"""Skew-resistant joins and aggregations that use salting to spread hot keys across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.session import get_shuffle_partitions

# Limits on the rows a single task is expected to process and on the size of a broadcast table.
MAX_ROWS_PER_TASK = 1_000_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16
# A key is hot if it fills this fraction of an average partition. `freqItems` requires a support of at least 1e-4.
_HOT_TASK_SHARE = 0.1
_MIN_DETECTABLE_SHARE = 1e-4


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add `_salt`, using a hash of `spread_by` rather than a random number so that task retries are deterministic."""
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), get_shuffle_partitions(df.sparkSession))
    )


def hot_key_salt(df: DataFrame, keys: Sequence[str], spread_by: str) -> Column:
    """Return a salt column that splits each hot key by `spread_by` and is null for nearly all other keys.

    Either all rows of a key are salted or none are. Detecting hot keys takes one pass over the key columns and
    collects at most 10,000 hashes to the driver.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    min_support = max(_HOT_TASK_SHARE / num_partitions, _MIN_DETECTABLE_SHARE)
    (hot_key_hashes,) = (
        df.select(key_hash.alias("key_hash"))
        .freqItems(["key_hash"], min_support)
        .first()
    )
    return F.when(
        key_hash.isin(hot_key_hashes), F.pmod(F.xxhash64(spread_by), num_partitions)
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregates: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add group-level aggregates to each row, given as `name=(function, column)` with `F.min`, `F.max` or `F.sum`.

    Keys must not be null. Groups are salted by `spread_by`, which should vary within each group.
    """
    salted_df = _with_salt(df, spread_by)
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    group_aggs_df = partial_df.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(group_aggs_df, [*keys, "_salt"]).drop("_salt")


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a materialized lookup table that has one row per `key`.

    The lookup table is broadcast if its estimated size is within `max_broadcast_bytes`. Otherwise, use a salted
    join that replicates each lookup row only to the salt values that occur with its key.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        lookup_df.columns
    )
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), key, "left")
    salted_df = _with_salt(df, spread_by)
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")
