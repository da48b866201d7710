"""Export totals as files that are globally sorted when read in file name order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.schemas import WINDOW_KEY
from paytally.session import get_shuffle_partitions
from paytally.sinks.commits import CommitTable

# Spark pads part numbers to five digits, so above this limit file name order would no longer match row order.
MAX_EXPORT_FILES = 100_000


def export_ordered(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write `df` sorted by merchant and window start, and return the exported rows with a global `row_no`.

    Each task sorts and writes one range partition. Row numbers are derived from per-file row counts, which avoids
    numbering all rows in a single partition.
    """
    spark = df.sparkSession
    if (files or get_shuffle_partitions(spark)) > MAX_EXPORT_FILES:
        raise ValueError(f"an ordered export can have at most {MAX_EXPORT_FILES} files")
    partitioned_df = (
        df.repartitionByRange(files, *WINDOW_KEY)
        if files
        else df.repartitionByRange(*WINDOW_KEY)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*WINDOW_KEY)
    exported_df = (
        CommitTable(spark, path)
        .write(sorted_df)
        .select("*", "_metadata.file_name", "_metadata.row_index")
    )

    row_counts_df = exported_df.groupBy("file_name").agg(F.count("*").alias("length"))
    row_offset = F.sum("length").over(Window.orderBy("file_name")) - F.col("length")
    offsets_df = row_counts_df.select("file_name", row_offset.alias("rows_before"))
    row_no = F.col("rows_before") + F.col("row_index") + 1
    return exported_df.join(F.broadcast(offsets_df), "file_name").select(
        row_no.alias("row_no"), *df.columns
    )
