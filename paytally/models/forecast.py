"""Forecast each merchant's deliveries per hour, to plan state and write capacity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.times import HOUR, plus_seconds, start_of, utc_hour
from paytally.operators.validation import valid_payments
from paytally.storage import materialize

HOURS_PER_DAY = 24
# Prior weight, in deliveries, of the global hour-of-day seasonality when smoothing a merchant's own.
SEASONALITY_PRIOR_WEIGHT = 1_000.0


def forecast_hourly_volume(
    payments: DataFrame, day: date, training_days: int = 6
) -> DataFrame:
    """Return a `forecast` for every hour of `day`, for each merchant seen in the preceding `training_days`.

    Each merchant's mean daily volume is distributed by its hour-of-day seasonality, shrunk towards the global
    seasonality. `deliveries` holds the actual count for comparison and is not an input to the forecast.
    """
    if training_days <= 0:
        raise ValueError(f"training_days must be positive, got {training_days}")
    merchants = materialize(_compute_hourly_counts(payments, day, training_days))
    merchant_hours = merchants.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))).alias("hour")
    )
    counts = F.try_element_at("by_hour", "hour")
    merchant_hours = merchant_hours.withColumns(
        {name: F.zeroifnull(counts[name]) for name in ("trained", "deliveries")}
    )

    # Cap each merchant's weight so that the largest merchants do not dominate the global seasonality.
    weight = F.least("volume", F.lit(SEASONALITY_PRIOR_WEIGHT))
    common_share = F.sum(weight * F.col("trained") / F.col("volume")) / F.sum(weight)
    global_hourly_shares = merchant_hours.groupBy("hour").agg(
        common_share.alias("common_share")
    )

    smoothed_share = (
        F.col("trained") + SEASONALITY_PRIOR_WEIGHT * F.col("common_share")
    ) / (F.col("volume") + SEASONALITY_PRIOR_WEIGHT)
    return merchant_hours.join(F.broadcast(global_hourly_shares), "hour").select(
        "merchant_id",
        plus_seconds(start_of(day), F.col("hour") * HOUR).alias("hour_start"),
        "deliveries",
        (smoothed_share * F.col("volume") / training_days).alias("forecast"),
    )


def _compute_hourly_counts(
    payments: DataFrame, day: date, training_days: int
) -> DataFrame:
    """Return one row per merchant with its training `volume` and a map of hour to counts (at most 24 entries)."""
    arrival = F.col("arrival_time")
    training_start = start_of(day - timedelta(days=training_days))
    forecast_end = start_of(day + timedelta(days=1))
    counts = (
        valid_payments(payments)
        .groupBy("merchant_id", utc_hour(arrival).alias("hour"))
        .agg(
            F.count_if((arrival >= training_start) & (arrival < start_of(day))).alias(
                "trained"
            ),
            F.count_if((arrival >= start_of(day)) & (arrival < forecast_end)).alias(
                "deliveries"
            ),
        )
    )
    entry = F.struct("hour", F.struct("trained", "deliveries"))
    merchants = counts.groupBy("merchant_id").agg(
        F.sum("trained").alias("volume"),
        F.map_from_entries(F.collect_list(entry)).alias("by_hour"),
    )
    return merchants.filter(F.col("volume") > 0)
