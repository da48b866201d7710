"""Audit controls that reconcile window totals with their source events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.money import exact_sum, narrow_to_bigint, sum_where, widen
from paytally.functions.times import to_utc_text, utc_date
from paytally.operators.audit import (
    DUPLICATE,
    REASONS,
    TOO_LATE,
    accepted_payments,
    audit_payments,
)
from paytally.operators.running import group_sum, sum_before, with_running_aggregates
from paytally.operators.totals import format_window_start
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import WINDOW_KEY
from paytally.storage import materialize

# Up to this rank limit, Spark applies the per-group limit within each task, before the shuffle.
MAX_SAMPLE_SIZE = 1_000


def audit_control_counts(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count events, audit reasons, revisions and totals, and sum the accepted amount, per merchant and event date."""
    window_stats_df = (
        audit_payments(payments, policy)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("event_count"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in REASONS
            ),
            F.count_if("revision").alias("revisions"),
            F.sum(F.when(F.col("accepted"), widen("amount"))).alias("amount"),
        )
    )
    return window_stats_df.groupBy(
        "merchant_id", utc_date("window_start").alias("event_date")
    ).agg(
        *(F.sum(name).alias(name) for name in ("event_count", *REASONS, "revisions")),
        F.count("amount").alias("totals_produced"),
        F.zeroifnull(exact_sum()).alias("accepted_amount"),
    )


def totals_reconciliation(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Split gross totals into duplicate, too-late and accepted amounts for windows that rejected a confirmed row."""
    window_stats_df = (
        audit_payments(payments, policy)
        .filter("confirmed")
        .groupBy(*WINDOW_KEY)
        .agg(
            exact_sum().alias("gross_total"),
            sum_where(F.col("reason") == DUPLICATE).alias("duplicate_amount"),
            sum_where(F.col("reason") == TOO_LATE).alias("too_late_amount"),
            sum_where(F.col("accepted")).alias("accepted_total"),
            F.bool_and("accepted").alias("all_accepted"),
        )
    )
    return format_window_start(
        window_stats_df.filter(~F.col("all_accepted")).drop("all_accepted")
    )


def revision_history(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return every revision of a closed window, numbered in input order, with the total before and after it."""
    accepted_df = materialize(
        accepted_payments(payments, policy).select(*WINDOW_KEY, "seq", "amount", "late")
    )
    is_late = F.col("late")
    history_df = with_running_aggregates(
        accepted_df,
        WINDOW_KEY,
        ["seq"],
        at_close=group_sum(F.when(~is_late, widen("amount"))),
        revised_by=sum_before(F.when(is_late, widen("amount"))),
        earlier_revisions=sum_before(is_late.cast("int")),
    )
    total_before = F.col("at_close") + F.col("revised_by")
    return history_df.filter(is_late).select(
        "merchant_id",
        to_utc_text("window_start").alias("window_start"),
        (F.col("earlier_revisions") + 1).cast("int").alias("revision_no"),
        "seq",
        "amount",
        narrow_to_bigint(total_before).alias("total_before"),
        narrow_to_bigint(total_before + F.col("amount")).alias("total_after"),
    )


def sample_audit_decisions(
    payments: DataFrame,
    policy: WindowPolicy = DEFAULT_POLICY,
    per_reason: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return a stratified sample of audit decisions for manual review, with each reason's `population` size.

    Selects up to `per_reason` rows per reason by smallest hash of `seq`, so the sample does not depend on input
    partitioning or order.
    """
    if not 0 < per_reason <= MAX_SAMPLE_SIZE:
        raise ValueError(
            f"per_reason must be from 1 to {MAX_SAMPLE_SIZE}, got {per_reason}"
        )
    decisions_df = materialize(
        audit_payments(payments, policy).select(
            "seq", "merchant_id", "event_id", "reason"
        )
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("reason").orderBy(F.xxhash64(F.lit(seed), "seq"), "seq")
    )
    sample_df = decisions_df.withColumn("draw", sample_rank).filter(
        F.col("draw") <= per_reason
    )
    reason_counts_df = decisions_df.groupBy("reason").agg(
        F.count("*").alias("population")
    )
    return sample_df.join(F.broadcast(reason_counts_df), "reason").select(
        *decisions_df.columns, "population"
    )
