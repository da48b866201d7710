"""Aggregate JSON Lines files into totals, with a line-level audit trail."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.jobs.ingest import find_invalid_lines
from paytally.operators.audit import AUDIT_FIELDS, audit_payments
from paytally.operators.totals import format_results, sort_results, window_totals
from paytally.operators.validation import raise_if_invalid
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.sinks.commits import CommitTable
from paytally.sources.jsonl import read_payment_files


class SummaryTables(NamedTuple):
    """The output tables of one run. Every non-blank line is in either `audit` or `quarantine`."""

    totals: DataFrame
    audit: DataFrame
    quarantine: DataFrame


def summarize_files(
    spark: SparkSession,
    source: str,
    output: str,
    policy: WindowPolicy = DEFAULT_POLICY,
    *,
    deduplicate: bool = True,
    strict: bool = False,
) -> SummaryTables:
    """Summarize the files under `source`, in file name order, into three tables under `output`.

    With `strict`, a malformed line or invalid record raises `InvalidInputError` before any output is written.
    """
    parsed = read_payment_files(spark, source)
    invalid_lines = find_invalid_lines(parsed)
    if strict:
        raise_if_invalid(invalid_lines.orderBy("file_name", "line_no"))
    quarantine = CommitTable(spark, f"{output}/quarantine").write(invalid_lines)

    audited = audit_payments(
        parsed.filter(F.col("problem").isNull()), policy, deduplicate=deduplicate
    )
    audit = CommitTable(spark, f"{output}/audit").write(
        audited.select("file_name", "line_no", *AUDIT_FIELDS, "window_start", "amount")
    )
    # Aggregate from the stored audit table so that the totals always reconcile with it.
    totals = sort_results(
        format_results(window_totals(audit.filter("accepted")), policy)
    )
    return SummaryTables(
        CommitTable(spark, f"{output}/totals").write(totals), audit, quarantine
    )
