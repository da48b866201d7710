"""Replay a captured table through a streaming job, to reprocess historical data or test different settings."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytally.functions.times import DAY, HOUR
from paytally.operators.skew import MAX_ROWS_PER_TASK
from paytally.operators.validation import parse_time_column
from paytally.session import get_shuffle_partitions
from paytally.sources.jsonl import restore_files, stream_lines
from paytally.sources.tables import stream_parquet
from paytally.storage import (
    create_marker,
    find_paths,
    move_folder,
    create_scratch_folder,
)
from paytally.streaming.job import TRIGGER_SECONDS, StreamJob, stopping

MIN_SLICES = 2

_STATE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"


@dataclass(frozen=True)
class SliceInterval:
    """Slice boundaries every `seconds`, offset from the epoch by `offset_seconds`. Defaults to daily at noon UTC."""

    seconds: int = DAY
    offset_seconds: int = 12 * HOUR

    def __post_init__(self) -> None:
        if self.seconds <= 0:
            raise ValueError(f"seconds must be positive, got {self.seconds}")


class Replay:
    """Split a table into consecutive slices and move them one at a time into the directory that `stream` reads.

    Each slice is one micro-batch. By default the slice count scales with table size, which bounds per-task state.
    This suits jobs whose output does not depend on batch boundaries. Use `by_clock` for other jobs.
    """

    def __init__(
        self,
        table: DataFrame,
        sort_key: Column,
        slices: int | SliceInterval | None,
        write: Callable[[DataFrame, str], None],
        read: Callable[[str], DataFrame],
    ) -> None:
        self.spark = table.sparkSession
        row_count = table.count()
        shuffle_partitions = get_shuffle_partitions(self.spark)
        slices = slices or max(
            MIN_SLICES, math.ceil(row_count / (shuffle_partitions * MAX_ROWS_PER_TASK))
        )
        scratch_dir = create_scratch_folder(self.spark)
        write(_with_slice(table, sort_key, slices), f"{scratch_dir}/waiting")
        slice_paths = find_paths(self.spark, f"{scratch_dir}/waiting/slice=*")
        self._waiting = sorted(
            slice_paths, key=lambda path: int(path.rpartition("=")[2])
        )

        # Each state partition writes files in every micro-batch, so small tables get at most one partition per core.
        required_partitions = math.ceil(
            row_count / max(len(slice_paths), 1) / MAX_ROWS_PER_TASK
        )
        self._partitions = min(
            shuffle_partitions,
            max(self.spark.sparkContext.defaultParallelism, required_partitions),
        )
        self._inbox = f"{scratch_dir}/inbox"
        # An empty marker file ensures that one micro-batch runs even if the table is empty.
        create_marker(self.spark, f"{self._inbox}/start")
        self.stream = read(self._inbox)

    @classmethod
    def by_seq(cls, table: DataFrame, slices: int | None = None) -> "Replay":
        """Replay a table in `seq` order."""
        return cls._of_parquet(table, F.col("seq"), slices)

    @classmethod
    def by_clock(
        cls, feed: DataFrame, interval: SliceInterval = SliceInterval()
    ) -> "Replay":
        """Replay a feed in fixed arrival-time intervals, independent of its size and the cluster configuration."""
        return cls._of_parquet(feed, F.unix_seconds("arrival_time"), interval)

    @classmethod
    def by_arrival(cls, payments: DataFrame, slices: int | None = None) -> "Replay":
        """Replay raw payments in arrival order. Rows with an invalid arrival time may appear in any slice."""
        return cls._of_parquet(
            payments,
            F.unix_seconds(parse_time_column(payments, "arrival_time").instant),
            slices,
        )

    @classmethod
    def by_file(cls, lines: DataFrame, slices: int | None = None) -> "Replay":
        """Replay a table of archived lines as whole JSON Lines files."""
        return cls(
            lines,
            F.hash("file_name"),
            slices,
            write=lambda sliced_df, directory: restore_files(
                sliced_df, directory, under=["slice"]
            ),
            read=lambda directory: stream_lines(lines.sparkSession, directory),
        )

    @classmethod
    def _of_parquet(
        cls, table: DataFrame, sort_key: Column, slices: int | SliceInterval | None
    ) -> "Replay":
        return cls(
            table,
            sort_key,
            slices,
            write=lambda sliced_df, directory: sliced_df.write.partitionBy(
                "slice"
            ).parquet(directory),
            read=lambda directory: stream_parquet(
                table.sparkSession, directory, table.schema.toDDL()
            ),
        )

    def land_next(self) -> bool:
        """Move the next slice into the stream's input directory. Return False if no slices remain."""
        if not self._waiting:
            return False
        path = self._waiting.pop(0)
        move_folder(self.spark, path, f"{self._inbox}/{path.rpartition('/')[2]}")
        return True

    def run(self, job: StreamJob) -> DataFrame:
        """Run `job` over all remaining slices, resuming from its checkpoint for each one, and return its output."""
        job.settings[_STATE_PARTITIONS_CONF] = str(self._partitions)
        while True:
            self.land_next()
            # No-data micro-batches only evict state, so skip them while there is another slice to do that.
            job.settings[_NO_DATA_BATCHES_CONF] = str(
                job.emits_on_expiry and not self._waiting
            )
            job.drain()
            if not self._waiting:
                job.finish()
                return job.read()

    def run_live(
        self, job: StreamJob, trigger_seconds: int = TRIGGER_SECONDS
    ) -> DataFrame:
        """Like `run`, but keep `job` running on a processing-time trigger, with one slice per trigger.

        Slices are moved in while the job is running, which requires a file system with atomic renames.
        """
        job.settings[_STATE_PARTITIONS_CONF] = str(self._partitions)
        self.land_next()
        with stopping(job.start(trigger_seconds)) as queries:
            offsets = [_await_input(query, None) for query in queries]
            while self.land_next():
                offsets = [
                    _await_input(query, offset)
                    for query, offset in zip(queries, offsets)
                ]
        return self.run(job)


def _with_slice(
    table: DataFrame, sort_key: Column, slices: int | SliceInterval
) -> DataFrame:
    """Add a `slice` column that is non-decreasing in `sort_key`. An integer `slices` splits the rows roughly evenly."""
    if isinstance(slices, SliceInterval):
        return table.withColumn(
            "slice",
            F.floor((F.zeroifnull(sort_key) - slices.offset_seconds) / slices.seconds),
        )
    keyed_df = table.withColumn("position", F.zeroifnull(sort_key).cast("double"))
    quantiles = [i / slices for i in range(slices)]
    boundaries = sorted(
        set(keyed_df.approxQuantile("position", quantiles, 0.1 / slices))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="position",
        outputCol="slice",
    )
    return (
        bucketizer.transform(keyed_df)
        .withColumn("slice", F.col("slice").cast("int"))
        .drop("position")
    )


def _await_input(query: StreamingQuery, offset: str | None) -> str:
    """Wait until `query` has processed input beyond `offset`, and return its new end offset."""
    while not query.awaitTermination(0.1):
        progress = query.lastProgress
        if progress is not None and progress.sources[0].endOffset != offset:
            return progress.sources[0].endOffset
    raise RuntimeError("the job was stopped before the replay ended")
