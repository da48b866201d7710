"""Predict a window's final total at the moment it closes, before late payments revise it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.money import exact_sum
from paytally.functions.times import start_of
from paytally.models.shrinkage import fit_merchant_means
from paytally.operators.audit import accepted_payments
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import WINDOW_KEY
from paytally.storage import materialize

# Prior weight, in windows, of the overall growth when smoothing a merchant's growth.
MERCHANT_PRIOR_WEIGHT = 10.0


def nowcast_final_totals(
    payments: DataFrame, cutoff: date, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate post-close growth from the windows before `cutoff`, and predict the final totals of the rest.

    Growth is averaged per merchant on a log scale, so that a few very large payments do not dominate it.
    Windows with no on-time total are excluded from both training and prediction.
    """
    windows = (
        accepted_payments(payments, policy)
        .groupBy(*WINDOW_KEY)
        .agg(
            exact_sum(F.when(~F.col("late"), F.col("amount"))).alias("on_time_total"),
            exact_sum().alias("final_total"),
        )
    )
    examples = materialize(windows.filter(F.col("on_time_total").isNotNull()))
    in_training = F.col("window_start") < start_of(cutoff)

    log_on_time_total = _log_total("on_time_total")
    growth = fit_merchant_means(
        examples.filter(in_training),
        _log_total("final_total") - log_on_time_total,
        MERCHANT_PRIOR_WEIGHT,
    )
    scored = growth.attach(
        examples.filter(~in_training), "growth", spread_by="window_start"
    )
    return scored.select(
        *examples.columns,
        F.expm1(log_on_time_total + F.col("growth")).alias("predicted_total")
    )


def _log_total(col_name: str) -> Column:
    return F.log1p(F.greatest(col_name, F.lit(0)))
