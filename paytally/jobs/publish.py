"""Publish accepted totals to a keyed sink, and apply corrections for late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions.money import exact_sum
from paytally.operators.audit import confirmed_first_copies
from paytally.operators.results import SINK_KEY, with_idempotency_key
from paytally.operators.totals import accepted_totals, format_results
from paytally.operators.validation import invalid_payments
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import TOTAL_FIELDS, WINDOW_KEY
from paytally.sinks.commits import CommitTable
from paytally.sinks.delivery import DEFAULT_ATTEMPTS, UpsertSink, validate_attempts
from paytally.storage import pin_settings


def open_totals_sink(
    spark: SparkSession, output: str, policy: WindowPolicy = DEFAULT_POLICY
) -> UpsertSink:
    """Open the keyed sink at `output`. Its keys omit the window end, so it is pinned to a single window size."""
    pin_settings(spark, output, window_seconds=policy.window_seconds)
    return UpsertSink(spark, output)


def quarantine_invalid_payments(payments: DataFrame, output: str) -> DataFrame:
    """Write the invalid payments and their validation errors to `<output>/quarantine`, and return that table."""
    return CommitTable(payments.sparkSession, f"{output}/quarantine").write(
        invalid_payments(payments)
    )


def publish_totals(
    payments: DataFrame,
    output: str,
    policy: WindowPolicy = DEFAULT_POLICY,
    attempts: int = DEFAULT_ATTEMPTS,
) -> DataFrame:
    """Upsert the accepted totals into the sink at `output`, and write invalid payments to `<output>/quarantine`.

    Returns the stored table, with the number of `attempts_logged` for each key in this run.
    """
    validate_attempts(attempts)
    sink = open_totals_sink(payments.sparkSession, output, policy)
    quarantine_invalid_payments(payments, output)
    write_log = sink.send(accepted_totals(payments, policy), attempts)
    attempt_counts = write_log.groupBy(SINK_KEY).agg(
        F.count("*").alias("attempts_logged")
    )
    return (
        sink.read()
        .join(attempt_counts, SINK_KEY, "left")
        .fillna({"attempts_logged": 0})
    )


def compute_too_late_corrections(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return published and corrected totals for windows where a confirmed, deduplicated payment missed the deadline."""
    windows = (
        confirmed_first_copies(payments, policy)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count_if("too_late").alias("corrections"),
            exact_sum(F.when(~F.col("too_late"), F.col("amount"))).alias(
                "published_total"
            ),
            exact_sum().alias("corrected_total"),
        )
    )
    return with_idempotency_key(
        format_results(windows.filter(F.col("corrections") > 0), policy)
    )


def apply_corrections(
    payments: DataFrame, output: str, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Upsert the corrected totals into the sink at `output`, and return the stored corrections table.

    Totals are fully recomputed from the log rather than added to the stored values, so this is idempotent.
    """
    spark = payments.sparkSession
    sink = open_totals_sink(spark, output, policy)
    corrections = CommitTable(spark, f"{output}/corrections").write(
        compute_too_late_corrections(payments, policy)
    )
    corrected_totals = corrections.withColumnRenamed("corrected_total", "total").select(
        *TOTAL_FIELDS
    )
    sink.send(corrected_totals, attempts=1)
    return corrections
