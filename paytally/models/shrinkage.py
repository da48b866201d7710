"""Per-merchant means, shrunk towards the overall mean for merchants with little history."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.operators.skew import join_lookup_table
from paytally.storage import materialize


class MerchantMeans(NamedTuple):
    """A `mean` for each merchant seen in training, with the `overall` mean as the fallback for unseen merchants."""

    by_merchant: DataFrame
    overall: float

    def attach(self, df: DataFrame, output_col: str, spread_by: str) -> DataFrame:
        """Join the merchant means onto `df` as `output_col`, using the overall mean for unseen merchants."""
        joined = join_lookup_table(
            df,
            self.by_merchant.withColumnRenamed("mean", output_col),
            "merchant_id",
            spread_by,
        )
        return joined.fillna({output_col: self.overall})


def fit_merchant_means(
    training_df: DataFrame, value: Column, prior_weight: float, weight: Column | int = 1
) -> MerchantMeans:
    """Average `value` per merchant, adding a pseudo-observation of weight `prior_weight` at the overall mean."""
    sums = materialize(
        training_df.groupBy("merchant_id").agg(
            F.sum(value * weight).alias("sum"), F.sum(F.lit(weight)).alias("weight")
        )
    )
    overall_mean = sums.agg(F.sum("sum") / F.sum("weight")).first()[0] or 0.0
    smoothed_mean = (F.col("sum") + prior_weight * overall_mean) / (
        F.col("weight") + prior_weight
    )
    return MerchantMeans(
        sums.select("merchant_id", smoothed_mean.alias("mean")), overall_mean
    )
