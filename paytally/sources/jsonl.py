"""Read and write UTF-8 JSON Lines payment files.

A logical file is either a plain file or a `file_name=<name>` partition directory whose part files hold its lines in
name order. `restore_files` writes the partitioned form so that a very large file is not written by a single task.
Lines are read as text and then parsed, because Spark's JSON reader preserves neither line numbers nor JSON types.
Plain files whose names start with `_` or `.` are rejected, because Spark would skip them. A byte order mark (BOM) at
the start of a file is ignored. Anywhere else it is treated as part of the line and makes that line malformed.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally.functions.json_values import (
    is_string_or_null,
    parse_wrapped_json,
    extract_single_object,
    to_integer,
)
from paytally.operators.skew import join_lookup_table
from paytally.operators.validation import first_problem
from paytally.schemas import PAYMENT_FIELDS
from paytally.sources.landing import Landing, check_no_hidden_files
from paytally.storage import materialize

# Values of the `kind` column. BROKEN lines are malformed; INVALID and VALID lines both parse as records.
BLANK = "blank"
BROKEN = "broken"
INVALID = "invalid"
VALID = "valid"

_PARTITION_PREFIX = "file_name="
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_TEXT_FIELDS = tuple(name for name in PAYMENT_FIELDS if name != "amount")


def read_payment_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the files under `path`, adding `file_name`, `line_no` and a global sequence number `seq`.

    Large files are read in parallel, so each task knows only the line order within its own input split. The files
    are scanned only once, because a second scan could produce different splits if the cluster were resized.
    """
    check_no_hidden_files(spark, path)
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("value").alias("line_text"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    parsed_df = parse_and_materialize(lines_df)
    joined_df = join_lookup_table(
        parsed_df,
        materialize(_compute_split_offsets(parsed_df)),
        "split",
        spread_by="row_id",
    )
    position_columns = {
        "line_no": F.col("row_id") + F.col("to_line_no"),
        "seq": F.col("row_id") + F.col("to_seq"),
    }
    return joined_df.withColumns(position_columns).drop(
        "split", "row_id", "to_line_no", "to_seq"
    )


def stream_lines(
    spark: SparkSession, folder: str, landing: Landing = Landing()
) -> DataFrame:
    """Stream `file_name` and `line_text` from files arriving in `folder`."""
    lines_df = landing.reader(spark, folder).text(folder)
    return lines_df.select(
        _file_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("value").alias("line_text"),
    )


def stream_payment_files(
    spark: SparkSession, folder: str, landing: Landing = Landing()
) -> DataFrame:
    """Stream non-blank lines from plain files arriving in `folder` as raw payments with a `problem` column.

    `seq` is a struct of file name and line number. A streaming query can number lines only by reading each file
    whole, so every file must fit in a single task.
    """
    files_df = landing.reader(spark, folder).text(folder, wholetext=True)
    line_array = F.split(
        F.regexp_replace("value", rf"\A{_BYTE_ORDER_MARK}", ""), r"\r\n?|\n"
    )
    lines_df = files_df.select(
        F.col("_metadata.file_path"),
        F.posexplode(line_array).alias("place", "line_text"),
    )
    seq = F.struct(
        _file_name(F.col("file_path")).alias("file_name"),
        (F.col("place") + 1).alias("line_no"),
    )
    fields = (
        F.when(F.col("kind") != BROKEN, F.col(name)).alias(name)
        for name in PAYMENT_FIELDS
    )
    payment = F.struct(seq.alias("seq"), *fields, "line_text", "problem")
    # Drop blank lines with `inline`. A filter would be pushed down and would re-parse each line for every field.
    return parse_lines(lines_df).select(
        F.inline(F.when(F.col("kind") != BLANK, F.array(payment)))
    )


def restore_files(lines_df: DataFrame, folder: str, under: Sequence[str] = ()) -> None:
    """Write archived lines back to text files in a new `folder`, partitioned by the `under` columns and `file_name`.

    Lines that start with a BOM are prefixed with a space so that readers do not strip it as a file-level BOM.
    """
    text = F.col("line_text")
    escaped = (
        F.when(text.startswith(_BYTE_ORDER_MARK), F.concat(F.lit(" "), text))
        .otherwise(text)
        .alias("line_text")
    )
    sort_columns = (*under, "file_name", "line_no")
    sorted_df = lines_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    sorted_df.select(*under, "file_name", escaped).write.partitionBy(
        *under, "file_name"
    ).text(folder)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into raw payment fields, adding its `kind` and, if it is malformed or invalid, its `problem`.

    A record is exactly one strict JSON object whose text fields are strings or null, and whose amount is null,
    a number or a string of digits. Field names are case-sensitive, and unknown fields are ignored.
    Field values are undefined for malformed lines.
    """
    line, record = F.col("line_text"), F.col("record")
    fields = {name: record[name] for name in PAYMENT_FIELDS} | {
        "amount": to_integer(line, "amount", record.amount)
    }
    parsed_df = (
        lines_df.withColumn("enclosed", parse_wrapped_json(line, PAYMENT_FIELDS))
        .withColumn("record", extract_single_object(F.col("enclosed")))
        .withColumns(fields)
    )
    is_well_formed = reduce(
        and_,
        (is_string_or_null(line, name, record[name]) for name in _TEXT_FIELDS),
        record.isNotNull() & (F.col("amount").isNotNull() | record.amount.isNull()),
    )
    is_blank = F.btrim(line, F.lit(" \t")) == ""
    error_reason = F.when(is_well_formed, first_problem(parsed_df)).when(
        ~is_blank, "broken_line"
    )
    kind = (
        F.when(F.col("problem") == "broken_line", BROKEN)
        .when(F.col("problem").isNotNull(), INVALID)
        .when(record.isNotNull(), VALID)
        .otherwise(BLANK)
    )
    return (
        parsed_df.withColumn("problem", error_reason)
        .withColumn("kind", kind)
        .drop("enclosed", "record")
    )


def parse_and_materialize(lines_df: DataFrame) -> DataFrame:
    """Parse and materialize lines for reuse by multiple outputs, keeping the raw text only for lines with errors."""
    bad_line_text = F.when(F.col("problem").isNotNull(), F.col("line_text"))
    return materialize(parse_lines(lines_df).withColumn("line_text", bad_line_text))


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute the per-split offsets that convert row IDs to line numbers and global sequence numbers.

    The global window runs in a single task. This is safe because it has only one row per input split, so it is no
    larger than Spark's own scan plan.
    """
    splits_df = lines_df.groupBy("split").agg(
        F.count("*").alias("length"), F.max("row_id").alias("last_row_id")
    )
    path = F.col("split.file_path")
    logical_path = F.regexp_replace(path, f"(/{_PARTITION_PREFIX}[^/]*)/[^/]*$", "$1")
    split_order = (F.length(path), path, "split.file_block_start")
    file_window = Window.partitionBy("whole_file").orderBy(*split_order)
    global_window = Window.orderBy("file_name", "whole_file", *split_order)
    return splits_df.withColumns(
        {"file_name": _file_name(path), "whole_file": logical_path}
    ).select(
        "split",
        "file_name",
        (F.sum("length").over(file_window) - F.col("last_row_id")).alias("to_line_no"),
        (F.sum("length").over(global_window) - F.col("last_row_id")).alias("to_seq"),
    )


def _file_name(path: Column) -> Column:
    """Extract the logical file name from the URI `path`: its `file_name=` partition value, or else its base name."""
    parent_dir = F.split_part(path, F.lit("/"), F.lit(-2))
    partition = F.when(
        parent_dir.startswith(_PARTITION_PREFIX),
        _percent_decode(F.substring_index(parent_dir, "=", -1)),
    )
    return _percent_decode(F.coalesce(partition, F.substring_index(path, "/", -1)))


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
