"""Classify each payment as accepted or rejected.

Deduplication keeps the first valid record for each payment id in input order, regardless of its status or lateness.
It therefore runs before unconfirmed and too-late rows are filtered out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.dedup import deduplicate_by_seq, flag_duplicates
from paytally.operators.timing import flag_payments
from paytally.policy import DEFAULT_POLICY, WindowPolicy

# Audit reason codes for accepting or rejecting a payment.
ACCEPTED = "accepted"
DUPLICATE = "duplicate"
TOO_LATE = "too_late"
NOT_CONFIRMED = "not_confirmed"
REASONS = (ACCEPTED, DUPLICATE, TOO_LATE, NOT_CONFIRMED)

AUDIT_FIELDS = (
    "event_id",
    "merchant_id",
    "delay_seconds",
    "duplicate",
    "too_late",
    "accepted",
    "revision",
    "reason",
)


def audit_payments(
    payments: DataFrame,
    policy: WindowPolicy = DEFAULT_POLICY,
    *,
    deduplicate: bool = True
) -> DataFrame:
    """Return every valid payment with its original columns plus the audit columns.

    `duplicate` and `too_late` are independent flags; `reason` reports the first failed check.
    A `revision` is an accepted payment that arrived after its window had closed.
    """
    flagged = flag_payments(payments, policy)
    with_duplicate_flag = (
        flag_duplicates(flagged)
        if deduplicate
        else flagged.withColumn("duplicate", F.lit(False))
    )
    accepted = F.col("eligible") & ~F.col("duplicate")
    reason = (
        F.when(accepted, ACCEPTED)
        .when(F.col("duplicate"), DUPLICATE)
        .when(F.col("too_late"), TOO_LATE)
        .otherwise(NOT_CONFIRMED)
    )
    return with_duplicate_flag.withColumns(
        {"accepted": accepted, "revision": accepted & F.col("late"), "reason": reason}
    )


def event_audit(
    payments: DataFrame,
    policy: WindowPolicy = DEFAULT_POLICY,
    *,
    deduplicate: bool = True
) -> DataFrame:
    """Return one audit row per valid payment, recording whether it was accepted and why."""
    return audit_payments(payments, policy, deduplicate=deduplicate).select(
        "seq", *AUDIT_FIELDS
    )


def first_copies_with_accepted_amount(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the first record for each payment, with an `accepted_amount` that is null unless it is accepted."""
    accepted_amount = F.when(F.col("eligible"), F.col("amount"))
    return deduplicate_by_seq(
        flag_payments(payments, policy).withColumn("accepted_amount", accepted_amount)
    )


def accepted_payments(
    payments: DataFrame,
    policy: WindowPolicy = DEFAULT_POLICY,
    *,
    deduplicate: bool = True
) -> DataFrame:
    """Return only the accepted payments. Cheaper than filtering the audit because it avoids a join."""
    if not deduplicate:
        return flag_payments(payments, policy).filter("eligible")
    accepted = first_copies_with_accepted_amount(payments, policy).filter(
        F.col("accepted_amount").isNotNull()
    )
    return accepted.withColumn("amount", F.col("accepted_amount")).drop(
        "accepted_amount", "copies"
    )


def confirmed_first_copies(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the deduplicated payments that are confirmed, ignoring the lateness deadline."""
    return deduplicate_by_seq(flag_payments(payments, policy)).filter("confirmed")
