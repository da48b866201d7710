"""Models trained on the payment log. The forecasting models hold out the last days of the log for scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paytally.models.clusters import cluster_profiles, compute_delay_profiles
from paytally.models.forecast import forecast_hourly_volume
from paytally.models.late_arrival import score_late_arrivals
from paytally.models.nowcast import nowcast_final_totals
from paytally.sources.tables import read_table

HOLDOUT_START_DATE = date(2025, 3, 8)
FORECAST_DAY = date(2025, 3, 9)


def merchant_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merchants into three clusters by their arrival delay profiles."""
    return cluster_profiles(
        compute_delay_profiles(read_table(spark, data_dir, "payments"))
    )


def late_arrival_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that each holdout payment misses its deadline."""
    return score_late_arrivals(read_table(spark, data_dir, "payments"), cutoff)


def final_total_nowcast(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict each holdout window's final total from the data available when it closed."""
    return nowcast_final_totals(read_table(spark, data_dir, "payments"), cutoff)


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast each merchant's hourly event volume for `day` from the previous six days."""
    return forecast_hourly_volume(read_table(spark, data_dir, "payments"), day)
