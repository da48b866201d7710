"""Streaming jobs that append one row per event: deduplication, audit and file ingestion."""

from abc import abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paytally.operators.audit import ACCEPTED, DUPLICATE, NOT_CONFIRMED, TOO_LATE
from paytally.operators.feed import STREAM_PAYMENT_KEY, flag_feed
from paytally.operators.totals import format_window_start
from paytally.operators.validation import valid_payments
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import PAYMENT_FIELDS, PAYMENT_KEY
from paytally.sinks.commits import CommitTable
from paytally.sources.jsonl import VALID, parse_lines
from paytally.streaming.job import PolicyJob, StreamJob, cached
from paytally.streaming.state import deduplicate_feed
from paytally.streaming.windows import WatermarkLog


class _FirstSeenJob(PolicyJob):
    """Base class for jobs that append to `<output>/table`. Commits are keyed by batch ID, so retries are idempotent."""

    def __init__(
        self, feed: DataFrame, output: str, policy: WindowPolicy = DEFAULT_POLICY
    ) -> None:
        super().__init__(feed, output, policy)
        self.table = CommitTable(self.spark, f"{output}/table")

    @abstractmethod
    def _updates(self) -> DataFrame:
        """Build the job's update-mode stream."""

    @abstractmethod
    def _rows_of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to append to the table for one micro-batch."""

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "table": self._updates()
            .writeStream.outputMode("update")
            .foreachBatch(self._append)
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.commits(batch_id):
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            batch.count()
        else:
            self.table.write(self._rows_of(batch, batch_id), batch_id)


class DedupJob(_FirstSeenJob):
    """Deduplicate payments, keeping the first occurrence of each event ID per merchant and window."""

    _PAYLOAD = ("event_time", "arrival_time", "amount", "status")

    def _updates(self) -> DataFrame:
        return deduplicate_feed(self.source, self.policy, self._PAYLOAD)

    def _rows_of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return format_window_start(
            batch.filter(F.col("seq").isNotNull()).select(
                "seq", *STREAM_PAYMENT_KEY, *self._PAYLOAD
            )
        )


class AuditJob(_FirstSeenJob):
    """Record whether each valid payment was counted, and why.

    Unlike in the batch audit, `TOO_LATE` takes precedence over `DUPLICATE`, because an expired window's IDs have
    been evicted from state. A row is also too late if its file arrives after later files have expired its window.
    """

    def __init__(
        self, feed: DataFrame, output: str, policy: WindowPolicy = DEFAULT_POLICY
    ) -> None:
        super().__init__(feed, output, policy)
        self.watermarks = WatermarkLog(self.spark, f"{output}/watermarks")

    def _updates(self) -> DataFrame:
        events = (
            flag_feed(self.source, self.policy)
            .filter("valid")
            .select(
                "seq",
                *STREAM_PAYMENT_KEY,
                "delay_seconds",
                "confirmed",
                "late",
                "expired",
            )
        )
        first_occurrences = deduplicate_feed(self.source, self.policy).select(
            "seq", "watermark", F.lit(True).alias("first")
        )
        # Repartition before the micro-batch is cached: each task's compressed input would expand many times over.
        return events.repartition("seq").unionByName(
            first_occurrences, allowMissingColumns=True
        )

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if (watermark := batch.agg(F.max("watermark")).first()[0]) is not None:
                self.watermarks.advance(batch_id, watermark)
            self.table.write_once(self._rows_of(batch, batch_id), batch_id)

    def _rows_of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        # Events are matched to their first-occurrence flag on `seq`, so each window partition has at most two rows.
        flagged_df = batch.dropna(subset="seq").withColumn(
            "first", F.max("first").over(Window.partitionBy("seq"))
        )
        reason = (
            F.when(
                F.col("expired") | self.watermarks.had_expired(batch_id, self.policy),
                TOO_LATE,
            )
            .when(F.col("first").isNull(), DUPLICATE)
            .when(F.col("confirmed"), ACCEPTED)
            .otherwise(NOT_CONFIRMED)
        )
        is_revision = (reason == ACCEPTED) & F.col("late")
        events = flagged_df.filter(F.col("event_id").isNotNull())
        return events.select(
            "seq",
            *PAYMENT_KEY,
            "delay_seconds",
            is_revision.alias("revision"),
            reason.alias("reason"),
        )


class IngestJob(StreamJob):
    """Parse a JSON Lines stream, appending valid records to a typed table and invalid lines to a quarantine table."""

    def __init__(self, lines: DataFrame, output: str) -> None:
        super().__init__(lines, output)
        self.table = CommitTable(self.spark, f"{output}/table")
        self.quarantine = CommitTable(self.spark, f"{output}/quarantine")

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "table": parse_lines(self.source).writeStream.foreachBatch(self._append)
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            invalid_df = batch.filter(F.col("problem").isNotNull())
            self.quarantine.write_once(
                invalid_df.select("file_name", "line_text", "problem"), batch_id
            )
            valid_df = valid_payments(batch.filter(F.col("kind") == VALID))
            self.table.write_once(
                valid_df.select("file_name", *PAYMENT_FIELDS), batch_id
            )
