"""Checks on sink input records and the sink write log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.money import narrow_to_bigint, widen
from paytally.operators.results import SINK_KEY, idempotency_key, with_idempotency_key
from paytally.operators.running import max_before, with_running_aggregates
from paytally.operators.skew import with_group_aggregates


def idempotency_key_conflicts(results: DataFrame) -> DataFrame:
    """Return the idempotency keys that map to multiple window ends or to the same window as another key."""
    key_stats_df = (
        with_idempotency_key(results)
        .groupBy(SINK_KEY)
        .agg(
            F.min(F.struct("merchant_id", "window_start")).alias("window"),
            F.count("*").alias("emissions"),
            (~F.min("window_end").eqNullSafe(F.max("window_end"))).alias("mixed_ends"),
        )
    )
    # A window start has at most two formats (`Z` and `+00:00`), so each partition has at most two rows.
    window_spec = Window.partitionBy(
        "window.merchant_id", F.regexp_replace("window.window_start", r"Z\z", "+00:00")
    )
    has_multiple_keys = F.count("*").over(window_spec) > 1
    flagged_df = key_stats_df.select(
        SINK_KEY,
        "window.*",
        "emissions",
        "mixed_ends",
        has_multiple_keys.alias("split_window"),
    )
    return flagged_df.filter(F.col("mixed_ends") | F.col("split_window"))


def result_deltas(results: DataFrame) -> DataFrame:
    """Convert absolute totals to deltas for increment-only consumers, dropping emissions with an unchanged total."""
    emissions_df = (
        with_idempotency_key(results)
        .filter(F.col("total").isNotNull())
        .select("seq", SINK_KEY, "total")
    )
    with_previous_df = with_running_aggregates(
        emissions_df, [SINK_KEY], ["seq"], previous=max_before(F.struct("seq", "total"))
    )
    previous_total = F.col("previous.total")
    return with_previous_df.filter(~F.col("total").eqNullSafe(previous_total)).select(
        *emissions_df.columns,
        previous_total.alias("previous_total"),
        narrow_to_bigint(widen("total") - F.zeroifnull(previous_total)).alias("delta"),
    )


def write_amplification(write_log: DataFrame) -> DataFrame:
    """Compute the writes per key, including revisions and retries, for each merchant and sink operation."""
    write_stats_df = (
        write_log.filter(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", "operation")
        .agg(
            F.count("*").alias("writes"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_distinct(SINK_KEY).alias("key_count"),
            F.max("attempt").alias("max_attempt"),
        )
    )
    return write_stats_df.withColumn(
        "writes_per_key", F.col("writes") / F.col("key_count")
    )


def write_log_faults(write_log: DataFrame) -> DataFrame:
    """Return log entries with an incorrect idempotency key, and retries whose previous attempt was not logged earlier."""
    write_cols = ("merchant_id", "window_start", "total", "operation")
    attempt = F.col("attempt").cast("bigint")
    # Also add each entry to the next attempt's group as its predecessor. Struct keys compare null fields as equal.
    entries_df = write_log.withColumn(
        "write", F.struct(*write_cols, attempt.alias("attempt"))
    )
    predecessors_df = write_log.select(
        F.struct(*write_cols, (attempt + 1).alias("attempt")).alias("write"),
        "seq",
        F.col("seq").alias("predecessor"),
    )
    combined_df = entries_df.unionByName(predecessors_df, allowMissingColumns=True)
    matched_df = with_group_aggregates(
        combined_df, ["write"], "seq", earliest=(F.min, "predecessor")
    )

    has_previous_attempt = F.coalesce(F.col("earliest") < F.col("seq"), F.lit(False))
    flagged_df = matched_df.filter(F.col("attempt").isNotNull()).select(
        "seq",
        SINK_KEY,
        "attempt",
        (~F.col(SINK_KEY).eqNullSafe(idempotency_key())).alias("wrong_key"),
        ((attempt > 1) & ~has_previous_attempt).alias("missing_previous"),
    )
    return flagged_df.filter(F.col("wrong_key") | F.col("missing_previous"))
