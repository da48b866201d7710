"""Load the parsed lines of payment files into tables, line by line or all-or-nothing per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.skew import join_lookup_table
from paytally.schemas import PAYMENT_FIELDS
from paytally.sinks.commits import CommitTable
from paytally.sources.jsonl import BLANK, BROKEN, INVALID, VALID

RECORD_COLUMNS = ("file_name", "line_no", *PAYMENT_FIELDS)


def find_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines and invalid records, with their file name, line number, raw text and error."""
    return parsed.filter(F.col("problem").isNotNull()).select(
        "file_name", "line_no", "line_text", "problem"
    )


def ingest_lines(parsed: DataFrame, output: str) -> DataFrame:
    """Write every record to `<output>/raw` and the malformed lines to `<output>/quarantine`; return the raw table.

    Timestamps are not validated here, so that the raw table preserves what the producers sent.
    """
    spark = parsed.sparkSession
    CommitTable(spark, f"{output}/quarantine").write(
        find_invalid_lines(parsed.filter(F.col("kind") == BROKEN))
    )
    records = parsed.filter(F.col("kind").isin(VALID, INVALID)).select(*RECORD_COLUMNS)
    return CommitTable(spark, f"{output}/raw").write(records)


def ingest_valid_files(parsed: DataFrame, output: str) -> DataFrame:
    """Load only the files in which every line is blank or valid, and return a per-file report.

    The report is written to `<output>/report` and the records of the loaded files to `<output>/raw`.
    """
    spark = parsed.sparkSession
    kind = F.col("kind")
    counts = parsed.groupBy("file_name").agg(
        F.count_if(kind == BLANK).alias("blank_lines"),
        F.count_if(kind == BROKEN).alias("broken_lines"),
        F.count_if(kind == INVALID).alias("invalid_records"),
        F.count_if(kind == VALID).alias("valid_records"),
        F.min(F.when(kind.isin(BROKEN, INVALID), F.col("line_no"))).alias(
            "first_bad_line"
        ),
    )
    report = CommitTable(spark, f"{output}/report").write(
        counts.withColumn("loaded", F.isnull("first_bad_line"))
    )
    records = join_lookup_table(
        parsed.filter(kind == VALID),
        report.select("file_name", "loaded"),
        "file_name",
        "line_no",
    )
    CommitTable(spark, f"{output}/raw").write(
        records.filter("loaded").select(*RECORD_COLUMNS)
    )
    return report
