"""Persist the totals of open windows across micro-batches.

Spark does not support a second aggregation after an update-mode one, and its per-key stateful processors would
route every row of a hot window through one Python task. The large set of deduplication ids therefore stays in the
state store, while a small table holds one row per open window and each micro-batch updates it with batch aggregations.
"""

from abc import abstractmethod

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paytally.functions.money import exact_add
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import WINDOW_KEY
from paytally.sinks.commits import CommitTable
from paytally.storage import create_marker, find_paths, remove_folder
from paytally.streaming.job import PolicyJob, cached

# Sentinel watermarks, in microseconds, before and after every valid timestamp.
MIN_WATERMARK = -(2**63)
MAX_WATERMARK = 2**63 - 1
# The batch id reserved for end-of-input processing.
FINAL_BATCH_ID = 10**12 - 1


class StateSnapshotTable:
    """Store one state snapshot per micro-batch. A replayed batch reuses the snapshot from its first attempt."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._snapshots = CommitTable(spark, path)

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the latest snapshot before `batch_id`, or None if there is none."""
        commits = self._snapshots.commits()
        if commits and commits[-1].number > batch_id:
            raise RuntimeError(
                f"{self._snapshots.path} belongs to a finished job or to another checkpoint"
            )
        prior_commits = [commit for commit in commits if commit.number < batch_id]
        return self._snapshots.read(prior_commits[-1:]) if prior_commits else None

    def store(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the snapshot for `batch_id`. Of the snapshots this run wrote, the last two are retained."""
        snapshot_df = self._snapshots.write_once(df, batch_id)
        self._snapshots.discard_own_commits(keep=2)
        return snapshot_df

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        return self._snapshots.read_latest()


class WatermarkLog:
    """Track the watermark after each micro-batch, encoded in the names of empty marker files.

    The watermark never decreases, even when a file with older watermarks arrives out of order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._own_markers: list[str] = []

    def before(self, batch_id: int) -> int:
        """Return the highest watermark of the micro-batches before `batch_id`."""
        log = (
            map(int, path.rpartition("/")[2].split("="))
            for path in find_paths(self._spark, f"{self._path}/*=*")
        )
        return max(
            (watermark for logged_id, watermark in log if logged_id < batch_id),
            default=MIN_WATERMARK,
        )

    def advance(self, batch_id: int, watermark: int) -> int:
        """Record a micro-batch's watermark and return the highest so far. This run retains its last two markers."""
        watermark = max(watermark, self.before(batch_id))
        marker = f"{self._path}/{batch_id}={watermark}"
        if not find_paths(self._spark, marker):
            create_marker(self._spark, marker)
            self._own_markers.append(marker)
        if len(self._own_markers) > 2:
            remove_folder(self._spark, self._own_markers.pop(0))
        return watermark

    def had_expired(self, batch_id: int, policy: WindowPolicy) -> Column:
        """Return whether a row's window expired before `batch_id`, meaning its ids and total have been evicted."""
        return F.unix_micros(policy.deadline()) <= self.before(batch_id)


class WindowJob(PolicyJob):
    """Base class for jobs that maintain state for each open window in `<output>/open_windows`."""

    _BATCH_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

    def __init__(
        self, source: DataFrame, output: str, policy: WindowPolicy = DEFAULT_POLICY
    ) -> None:
        super().__init__(source, output, policy)
        self.open_windows = StateSnapshotTable(self.spark, f"{output}/open_windows")
        self.watermarks = WatermarkLog(self.spark, f"{output}/watermarks")

    @abstractmethod
    def _updates(self) -> DataFrame:
        """Return the job's stream. Each micro-batch's maximum `watermark` (microseconds) must match its input's."""

    @abstractmethod
    def _advance(self, batch_df: DataFrame, batch_id: int, watermark: int) -> None:
        """Apply one micro-batch, advance to its watermark and publish the results. Must be idempotent."""

    def writers(self) -> dict[str, DataStreamWriter]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._on_batch(self._needed(batch_df, batch_id), batch_id)

        return {
            "windows": self._updates()
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        }

    def _needed(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the subset of a micro-batch to cache for `_advance`. It must preserve the maximum `watermark`."""
        return batch_df

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df, self._BATCH_STORAGE):
            watermark = batch_df.agg(F.max("watermark")).first()[0]
            if watermark is not None:
                self._advance(
                    batch_df, batch_id, self.watermarks.advance(batch_id, watermark)
                )
            elif batch_id == 0:
                # The first batch creates the output tables even when it is empty.
                self._advance(batch_df, batch_id, MIN_WATERMARK)

    def _close_all_windows(self) -> None:
        empty_df = self.spark.createDataFrame([], self._updates().schema).limit(0)
        self._advance(
            self._needed(empty_df, FINAL_BATCH_ID), FINAL_BATCH_ID, MAX_WATERMARK
        )

    def _in_remembered_windows(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Filter out rows that arrived after their window's state was evicted, since they would reset its total."""
        return df.filter(~self.watermarks.had_expired(batch_id, self.policy))

    def _accumulate(
        self, delta_df: DataFrame, expires_at: Column, batch_id: int, watermark: int
    ) -> DataFrame:
        """Merge per-window sums into the running state and evict the windows that expired before this batch.

        For each sum `x` and for `watermark`, the result also holds the pre-batch value in a `_before` column.
        """
        sum_cols = [name for name in delta_df.columns if name not in WINDOW_KEY]
        state_df = self.open_windows.before(batch_id)
        if state_df is None:
            state_df = delta_df.limit(0).withColumn("watermark", F.lit(MIN_WATERMARK))
        open_df = state_df.filter(F.unix_micros(expires_at) > F.col("watermark"))
        prev_df = open_df.select(
            *WINDOW_KEY,
            *(F.col(c).alias(f"{c}_before") for c in (*sum_cols, "watermark")),
        )
        merged_df = delta_df.join(prev_df, list(WINDOW_KEY), "full").select(
            *WINDOW_KEY,
            *(exact_add(name, f"{name}_before").alias(name) for name in sum_cols),
            *(
                F.zeroifnull(f"{name}_before").alias(f"{name}_before")
                for name in sum_cols
            ),
            F.lit(watermark).cast("bigint").alias("watermark"),
            F.coalesce("watermark_before", F.lit(MIN_WATERMARK)).alias(
                "watermark_before"
            ),
        )
        return self.open_windows.store(merged_df, batch_id)


def count_increased(column_name: str) -> Column:
    """Return whether the running count in `column_name` increased in this micro-batch."""
    return F.col(column_name) > F.col(f"{column_name}_before")
