"""Compute exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.operators.running import group_sum, sum_before, with_running_aggregates
from paytally.storage import materialize


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return one row per group and distinct integer `value`, with its `frequency`, `at_or_below` and `group_size`."""
    histogram_df = materialize(
        df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("frequency"))
    )
    cumulative_df = with_running_aggregates(
        histogram_df,
        keys,
        ["value"],
        below=sum_before("frequency"),
        group_size=group_sum("frequency"),
    )
    return cumulative_df.withColumn(
        "at_or_below", F.col("below") + F.col("frequency")
    ).drop("below")


def value_at_percentile(percentile: int, column: str = "value") -> Column:
    """Aggregate a group's cumulative histogram to the value of `column` at the nearest-rank `percentile` (0-100)."""
    return F.min(
        F.when(
            F.col("at_or_below") * 100 >= F.col("group_size") * percentile,
            F.col(column),
        )
    )
