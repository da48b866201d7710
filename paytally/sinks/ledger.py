"""Ledger of accepted payments, partitioned by event date."""

import uuid
from datetime import date
from itertools import groupby
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions.times import utc_date
from paytally.operators.audit import accepted_payments
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.sinks.commits import SUCCESS_MARKER
from paytally.storage import create_marker, find_paths, move_folder

LEDGER_ENTRY_SCHEMA = (
    "merchant_id STRING, event_id STRING, seq BIGINT, event_date DATE, event_time TIMESTAMP, "
    "amount BIGINT, revision BOOLEAN"
)
_READY_MARKER = "_READY"


def build_ledger_entries(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build one entry per accepted payment. Pass the full log, since an ID may first occur on another date."""
    return accepted_payments(payments, policy).select(
        "merchant_id",
        "event_id",
        "seq",
        utc_date("event_time").alias("event_date"),
        "event_time",
        "amount",
        F.col("late").alias("revision"),
    )


class Ledger:
    """A standard Parquet table partitioned into `event_date=<date>` directories.

    New partitions are written under `_staged` and renamed into place, and replaced partitions are moved to
    `_superseded`. Plain Parquet readers skip both directories, so they never see a partition twice, but may miss one
    during a swap. `read` stays consistent during a swap, and the next write completes any interrupted swap.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def write(self, entries_df: DataFrame) -> None:
        """Overwrite the date partitions present in `entries_df`, leaving other partitions unchanged."""
        self._publish(self._stage(entries_df))

    def rewrite_date(self, entries_df: DataFrame, day: date) -> None:
        """Overwrite the partition for `day` with the matching rows of `entries_df`, even if there are none."""
        staging_dir = self._stage(
            entries_df.filter(
                F.col("event_date") == F.lit(day.isoformat()).cast("date")
            )
        )
        create_marker(
            self.spark, f"{staging_dir}/event_date={day.isoformat()}/{SUCCESS_MARKER}"
        )
        self._publish(staging_dir)

    def read(self) -> DataFrame:
        """Return the current entries. Filters on `event_date` use partition pruning."""
        published_paths = find_paths(self.spark, f"{self.path}/event_date=*")
        latest_paths = {
            basename(path): path for path in (*published_paths, *self._ready_dates())
        }
        entries_df = self.spark.createDataFrame([], LEDGER_ENTRY_SCHEMA).limit(0)
        for base_path, partition_paths in groupby(
            sorted(latest_paths.values()), dirname
        ):
            reader = self.spark.read.schema(LEDGER_ENTRY_SCHEMA).option(
                "basePath", base_path
            )
            entries_df = entries_df.unionByName(reader.parquet(*partition_paths))
        return entries_df

    def _stage(self, entries_df: DataFrame) -> str:
        self._swap_ready_dates()
        staging_dir = f"{self.path}/_staged/{uuid.uuid4().hex}"
        # Range partitioning avoids one small file per task and date, while spreading a skewed date across tasks.
        entries_df.repartitionByRange("event_date", "seq").write.partitionBy(
            "event_date"
        ).parquet(staging_dir)
        return staging_dir

    def _publish(self, staging_dir: str) -> None:
        create_marker(self.spark, f"{staging_dir}/{_READY_MARKER}")
        self._swap_ready_dates()

    def _ready_dates(self) -> list[str]:
        """Return the paths of staged partitions that are fully written but not yet moved into place."""
        ready_dirs = set(
            map(
                dirname,
                find_paths(self.spark, f"{self.path}/_staged/*/{_READY_MARKER}"),
            )
        )
        staged_paths = find_paths(self.spark, f"{self.path}/_staged/*/event_date=*")
        return [path for path in staged_paths if dirname(path) in ready_dirs]

    def _swap_ready_dates(self) -> None:
        for staged_path in self._ready_dates():
            write_id, partition = staged_path.split("/")[-2:]
            if find_paths(self.spark, f"{self.path}/{partition}"):
                move_folder(
                    self.spark,
                    f"{self.path}/{partition}",
                    f"{self.path}/_superseded/{write_id}/{partition}",
                )
            move_folder(self.spark, staged_path, f"{self.path}/{partition}")
