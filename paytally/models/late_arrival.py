"""Predict which payments will miss their deadline."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.times import HOUR, floor_to, start_of
from paytally.models.shrinkage import fit_merchant_means
from paytally.operators.dedup import deduplicate_by_seq
from paytally.operators.timing import flag_payments
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import PAYMENT_KEY
from paytally.storage import materialize

# Prior weight of the overall rate when smoothing a merchant's rate. One unit equals an hour with a single payment.
MERCHANT_PRIOR_WEIGHT = 8.0


def score_late_arrivals(
    payments: DataFrame, cutoff: date, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Train on deduplicated payments with an event time before `cutoff`, and score the rest with a `probability`.

    The probability is the merchant's smoothed too-late rate. An outage delays many payments at once, so each
    merchant-hour is weighted by only the square root of its payment count. Hour of day is deliberately not a feature:
    outages can happen at any hour, and including it made held-out predictions worse.
    """
    deduplicated = deduplicate_by_seq(flag_payments(payments, policy))
    examples = materialize(
        deduplicated.select(
            *PAYMENT_KEY, "too_late", floor_to("event_time", HOUR).alias("hour")
        )
    )
    in_training = F.col("hour") < start_of(cutoff)

    merchant_hours = (
        examples.filter(in_training)
        .groupBy("merchant_id", "hour")
        .agg(
            F.avg(F.col("too_late").cast("int")).alias("late_share"),
            F.count("*").alias("payments"),
        )
    )
    rates = fit_merchant_means(
        merchant_hours,
        F.col("late_share"),
        MERCHANT_PRIOR_WEIGHT,
        weight=F.sqrt("payments"),
    )
    scored = rates.attach(
        examples.filter(~in_training), "probability", spread_by="event_id"
    )
    return scored.select(*PAYMENT_KEY, "too_late", "probability")
