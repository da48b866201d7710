"""Parameter sweeps that evaluate a fixed list of candidate settings in one pass over the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def smallest_covering_setting(value: Column, settings: Sequence[int]) -> Column:
    """Bucket `value` to the smallest setting >= `value`, or to `max(settings) + 1` if there is none.

    Bucketing preserves `value <= setting` for every setting, so rows can be pre-aggregated before they are exploded.
    """
    return F.coalesce(
        *(F.when(value <= setting, setting) for setting in sorted(settings)),
        F.lit(max(settings) + 1)
    )


def explode_settings(
    df: DataFrame, setting_col: str, settings: Sequence[int]
) -> DataFrame:
    """Explode each row into one row per distinct setting, stored in `setting_col`."""
    return df.withColumn(setting_col, F.explode(F.lit(sorted(set(settings)))))


def aggregate_per_setting(
    df: DataFrame, setting_col: str, settings: Sequence[int], **aggregates: Column
) -> DataFrame:
    """Aggregate `df` by `setting_col`, returning a row for every setting even if the input is empty.

    The input is padded with one row of nulls per setting, so the aggregates must ignore nulls.
    """
    padding_df = explode_settings(
        df.sparkSession.range(1, numPartitions=1), setting_col, settings
    ).select(setting_col)
    padded_df = df.unionByName(padding_df, allowMissingColumns=True)
    return padded_df.groupBy(setting_col).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
