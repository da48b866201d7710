"""Reports on the accepted totals.

Each report pre-aggregates payments to one row per merchant and window. A merchant's row count is then bounded
by the time range rather than by its traffic: about half a million rows per year with one-minute windows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.money import exact_sum, narrow_to_bigint, widen
from paytally.functions.times import DAY, HOUR, floor_to, plus_seconds
from paytally.operators.audit import accepted_payments
from paytally.operators.totals import window_totals, format_window_start
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import WINDOW_KEY


def totals_rollup(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Roll up window totals to hourly and daily grain, per merchant and across all merchants."""
    window_stats_df = (
        accepted_payments(payments, policy)
        .groupBy(*WINDOW_KEY)
        .agg(F.count("*").alias("events"), F.sum(widen("amount")).alias("amount"))
    )
    periods_df = window_stats_df.withColumns(
        {"hour": floor_to("window_start", HOUR), "day": floor_to("window_start", DAY)}
    )
    grouping_sets = [["merchant_id", "hour"], ["merchant_id", "day"], ["hour"], ["day"]]
    rollup_df = periods_df.groupingSets(
        grouping_sets, "merchant_id", "hour", "day"
    ).agg(
        F.sum("events").alias("accepted_events"),
        F.count("*").alias("minute_totals"),
        exact_sum().alias("total"),
    )
    scope = F.when(F.col("merchant_id").isNull(), "all").otherwise("merchant")
    period = F.when(F.col("hour").isNull(), "day").otherwise("hour")
    return rollup_df.select(
        F.concat_ws("_", scope, period).alias("grain"),
        "merchant_id",
        F.coalesce("hour", "day").alias("period_start"),
        "accepted_events",
        "minute_totals",
        "total",
    )


def merchant_running_totals(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each window's total with the merchant's day-to-date and trailing one-hour totals.

    Sums are partitioned by merchant and day. Rows in a day's last hour are replicated into the next day's
    partition, which needs them for the one-hour lookback.
    """
    window_day = floor_to("window_start", DAY)
    overlap_day = floor_to(plus_seconds("window_start", HOUR - 1), DAY)
    totals_df = window_totals(accepted_payments(payments, policy))
    exploded_df = totals_df.withColumn(
        "day", F.explode(F.array_distinct(F.array(window_day, overlap_day)))
    )

    is_same_day = F.col("day") == window_day
    running_window = Window.partitionBy("merchant_id", "day").orderBy("second")
    running_df = exploded_df.withColumn(
        "second", F.unix_seconds("window_start")
    ).withColumns(
        {
            "day_to_date": F.sum(F.when(is_same_day, widen("total"))).over(
                running_window
            ),
            "last_hour": F.sum(widen("total")).over(running_window)
            - F.zeroifnull(
                F.sum(widen("total")).over(
                    running_window.rangeBetween(Window.unboundedPreceding, -HOUR)
                )
            ),
        }
    )
    sum_cols = (
        narrow_to_bigint(F.col(name)).alias(name)
        for name in ("day_to_date", "last_hour")
    )
    return format_window_start(
        running_df.filter(is_same_day).select(*WINDOW_KEY, "total", *sum_cols)
    )


def top_merchants_per_hour(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` merchants by accepted total in each hour, breaking ties by ascending merchant id."""
    hour_start = floor_to("event_time", HOUR).alias("hour_start")
    hourly_df = (
        accepted_payments(payments, policy)
        .groupBy(hour_start, "merchant_id")
        .agg(exact_sum().alias("total"))
    )
    rank = F.row_number().over(
        Window.partitionBy("hour_start").orderBy(F.desc("total"), "merchant_id")
    )
    return hourly_df.select(
        "hour_start", rank.alias("place"), "merchant_id", "total"
    ).filter(F.col("place") <= top_n)


def total_anomalies(
    payments: DataFrame,
    policy: WindowPolicy = DEFAULT_POLICY,
    min_totals: int = 20,
    threshold: int = 10,
) -> DataFrame:
    """Return the totals more than `threshold` median absolute deviations (MAD) from their merchant's median."""
    totals_df = window_totals(accepted_payments(payments, policy))
    with_count_df = totals_df.withColumn(
        "totals", F.count("*").over(Window.partitionBy("merchant_id"))
    )
    with_median_df = _with_lower_median(
        with_count_df.filter(F.col("totals") >= min_totals),
        "median_total",
        F.col("total"),
    )
    deviation = F.abs(widen("total") - F.col("median_total"))
    mad = F.col("median_deviation")
    with_mad_df = _with_lower_median(with_median_df, "median_deviation", deviation)
    outliers_df = with_mad_df.filter((mad > 0) & (deviation > mad * threshold))
    return format_window_start(
        outliers_df.select(
            *WINDOW_KEY,
            "total",
            "median_total",
            narrow_to_bigint(mad).alias("median_deviation")
        )
    )


def _with_lower_median(
    totals_df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add the per-merchant lower median of `value`. Uses a sort because Spark's `median` is inexact beyond 53 bits."""
    merchant_window = Window.partitionBy("merchant_id")
    ranked_df = totals_df.withColumn(
        "place", F.row_number().over(merchant_window.orderBy(value))
    )
    is_median_row = F.col("place") == F.ceil(F.col("totals") / 2)
    return ranked_df.withColumn(
        output_col, F.max(F.when(is_median_row, value)).over(merchant_window)
    )
