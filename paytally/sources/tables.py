"""Schemas and readers for the Parquet tables in a payments data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally import schemas
from paytally.operators.validation import InvalidInputError
from paytally.sources.landing import Landing, check_no_hidden_files

TABLE_SCHEMAS = {
    "payments": schemas.RAW_PAYMENT_SCHEMA,
    "payment_backfill": schemas.RAW_PAYMENT_SCHEMA,
    "payment_lines": schemas.FILE_LINE_SCHEMA,
    "payment_feed": schemas.FEED_PAYMENT_SCHEMA,
    "window_results": schemas.WINDOW_RESULT_SCHEMA,
    "stored_totals": schemas.STORED_TOTAL_SCHEMA,
    "write_log": schemas.WRITE_ATTEMPT_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_payment_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet payment log. Raises `InvalidInputError` if a required column is missing or any `seq` is null."""
    check_no_hidden_files(spark, path)
    log_df = spark.read.parquet(path)
    required_columns = ("seq", *schemas.PAYMENT_FIELDS)
    if missing_columns := [
        name for name in required_columns if name not in log_df.columns
    ]:
        raise InvalidInputError(
            f"{path} lacks the columns: {', '.join(missing_columns)}"
        )
    if not log_df.filter(F.isnull("seq")).isEmpty():
        raise InvalidInputError(
            f"{path} has rows in which seq is null, so their order is unknown"
        )
    return log_df.select(*required_columns)


def stream_parquet(
    spark: SparkSession, directory: str, schema: str, options: Landing = Landing()
) -> DataFrame:
    """Read the Parquet files in `directory` as a stream."""
    return options.reader(spark, directory).schema(schema).parquet(directory)
