"""Landing directory options and validation. Rejects input files that Spark would silently skip."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from paytally.functions.times import DAY, plus_seconds
from paytally.operators.validation import InvalidInputError
from paytally.storage import find_paths_recursive, find_paths

# Hidden files that are safe to skip: markers, metadata, checksums and temporary files from common writers.
_NON_DATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(spark_|common_)?metadata|\..+\.(crc|tmp)"
)
_UNLIMITED_FILE_AGE_DAYS = 36_500


@dataclass(frozen=True)
class Landing:
    """Options for a streaming file source, which reads the oldest files first.

    `max_files` limits the files per micro-batch, so that state can expire while a backlog is processed.

    Spark tracks every file it has read, unless `max_age_days` lets it purge old entries. It would then skip any
    incoming file older than that limit, so the stream fails to start if the directory contains one. Set it only
    when a retention policy deletes files sooner.
    """

    max_files: int | None = None
    max_age_days: int | None = None

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value is not None and value <= 0:
                raise ValueError(f"{name} must be positive, got {value}")

    def reader(self, spark: SparkSession, directory: str) -> DataStreamReader:
        """Build a stream reader. Raises `InvalidInputError` if it would skip a file currently in `directory`."""
        check_no_hidden_files(spark, directory)
        if self.max_age_days:
            files = spark.read.format("binaryFile").load(
                directory, recursiveFileLookup=True
            )
            cutoff_time = plus_seconds(F.current_timestamp(), -self.max_age_days * DAY)
            if (
                stale_file := files.filter(F.col("modificationTime") < cutoff_time)
                .select("path")
                .first()
            ):
                raise InvalidInputError(
                    f"{stale_file.path} is over {self.max_age_days} days old and could be skipped"
                )
        max_file_age = f"{self.max_age_days or _UNLIMITED_FILE_AGE_DAYS}d"
        reader = spark.readStream.options(
            recursiveFileLookup="true", maxFileAge=max_file_age
        )
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )


def check_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise `InvalidInputError` if `path` is or contains input that Spark would skip for its `_` or `.` prefix."""
    hidden_paths = find_paths_recursive(spark, path, "[_.]*")
    if path.rstrip("/").rpartition("/")[2].startswith(("_", ".")) and not find_paths(
        spark, f"{path}/*"
    ):
        hidden_paths += find_paths(spark, path)
    for hidden_path in hidden_paths:
        if not _NON_DATA_FILE_PATTERN.fullmatch(hidden_path.rpartition("/")[2]):
            raise InvalidInputError(
                f"{hidden_path} would not be read, because its name starts with _ or a dot: rename it"
            )
