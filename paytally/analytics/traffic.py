"""Low-cost traffic metrics that shuffle only small, mergeable partial aggregates rather than payment rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.times import HOUR, floor_to, utc_date
from paytally.operators.timing import typed_payments
from paytally.operators.validation import valid_payments
from paytally.schemas import PAYMENT_KEY


def approx_delay_quantiles(
    payments: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate arrival delay quantiles per arrival hour, with a relative rank error of at most `1 / accuracy`."""
    quantiles = F.percentile_approx(
        "delay_seconds", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        typed_payments(payments)
        .groupBy(floor_to("arrival_time", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("deliveries"),
            *(
                quantiles[index].alias(f"p{percent}_delay")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def approx_distinct_payments(payments: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct payments and merchants per arrival date, and cumulative distinct payments.

    Uses per-date HyperLogLog sketches with `2 ** precision` buckets; the default has a standard error of 0.8%.
    The cumulative union processes only one sketch per date.
    """
    daily_sketches_df = (
        valid_payments(payments)
        .groupBy(utc_date("arrival_time").alias("arrival_date"))
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_agg(F.xxhash64(*PAYMENT_KEY), precision).alias("payments"),
            F.hll_sketch_agg(F.xxhash64("merchant_id"), precision).alias("merchants"),
        )
    )
    cumulative_sketch = F.hll_union_agg("payments").over(Window.orderBy("arrival_date"))
    return daily_sketches_df.select(
        "arrival_date",
        "deliveries",
        F.hll_sketch_estimate("payments").alias("distinct_payments"),
        F.hll_sketch_estimate("merchants").alias("distinct_merchants"),
        F.hll_sketch_estimate(cumulative_sketch).alias("payments_to_date"),
    )


def find_hot_merchants(payments: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return the merchants that account for at least `min_percent` of all deliveries, including invalid ones.

    `estimated_rows` is an exact count, since counting scans only one column and shuffles one row per merchant and task.
    """
    deliveries_df = payments.select("merchant_id").filter(
        F.col("merchant_id").isNotNull()
    )
    counts_df = deliveries_df.groupBy("merchant_id").agg(
        F.count("*").alias("estimated_rows")
    )
    with_total_df = counts_df.withColumn(
        "all_rows", F.lit(deliveries_df.count()).cast("bigint")
    )
    return with_total_df.filter(
        F.col("estimated_rows") * 100 >= F.col("all_rows") * min_percent
    )
