"""Base classes and helpers for starting, draining and resuming streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.session import STATE_DEFAULTS, get_unset_defaults, session_settings
from paytally.storage import pin_settings

# Default processing-time trigger interval, which also sets how often provisional totals are emitted.
TRIGGER_SECONDS = 10


class StreamJob(ABC):
    """A set of streaming queries that store their tables and checkpoints under one output directory.

    A job recreated with the same source and output directory resumes from its checkpoints.
    """

    # Whether state eviction emits output, in which case a no-data micro-batch must follow the final input.
    emits_on_expiry = False

    def __init__(self, source: DataFrame, output: str) -> None:
        if not source.isStreaming:
            raise ValueError(
                "the source of a streaming job must be a streaming DataFrame"
            )
        if not output:
            raise ValueError("a streaming job needs an output folder")
        self.spark = source.sparkSession
        self.source = source
        self.output = output
        # Spark SQL settings that apply only to this job's queries.
        self.settings = get_unset_defaults(self.spark, STATE_DEFAULTS)

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output committed so far."""

    def finish(self) -> None:
        """Signal the permanent end of input. Jobs that buffer output for open windows flush it."""

    def start(self, trigger_seconds: int = TRIGGER_SECONDS) -> list[StreamingQuery]:
        """Start the queries, which run one micro-batch every `trigger_seconds` until stopped."""
        if trigger_seconds <= 0:
            raise ValueError(f"trigger_seconds must be positive, got {trigger_seconds}")
        return self._start(processingTime=f"{trigger_seconds} seconds")

    def drain(self) -> list[StreamingQuery]:
        """Process all currently available input and return the stopped queries."""
        with stopping(self._start(availableNow=True)) as queries:
            for query in queries:
                query.awaitTermination()
        return queries

    def _start(self, **trigger_options: str | bool) -> list[StreamingQuery]:
        queries: list[StreamingQuery] = []
        try:
            with session_settings(self.spark, self.settings):
                for name, writer in self.writers().items():
                    checkpointed_writer = writer.option(
                        "checkpointLocation", f"{self.output}/checkpoints/{name}"
                    )
                    queries.append(
                        checkpointed_writer.trigger(**trigger_options).start()
                    )
        except Exception:
            for query in queries:
                query.stop()
            raise
        return queries


class PolicyJob(StreamJob):
    """A job whose state depends on a window policy, so it can only resume with the same policy."""

    def __init__(
        self, source: DataFrame, output: str, policy: WindowPolicy = DEFAULT_POLICY
    ) -> None:
        super().__init__(source, output)
        pin_settings(self.spark, output, **asdict(policy))
        self.policy = policy


class AppendJob(StreamJob):
    """Append a stream's rows exactly once to the Parquet table `<output>/table`.

    Uses Spark's built-in file sink, whose metadata log hides files left by failed or retried micro-batches.
    """

    emits_on_expiry = True

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "table": self.source.writeStream.format("parquet").option(
                "path", f"{self.output}/table"
            )
        }

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.source.schema).parquet(
            f"{self.output}/table"
        )


@contextmanager
def stopping(queries: list[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop all `queries` when the block exits, even if one of them fails."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


@contextmanager
def cached(
    batch: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a micro-batch within the block, so that multiple writes update its state only once."""
    batch.persist(level)
    try:
        yield batch
    finally:
        batch.unpersist()
