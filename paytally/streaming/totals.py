"""Streaming jobs that keep a keyed table of totals up to date."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paytally.functions.money import exact_sum
from paytally.functions.times import plus_seconds
from paytally.operators.audit import TOO_LATE
from paytally.operators.feed import flag_feed, with_arrival_watermark
from paytally.operators.totals import format_results
from paytally.operators.validation import first_problem
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import WINDOW_KEY
from paytally.sinks.commits import CommitTable
from paytally.sinks.delivery import UpsertSink
from paytally.sinks.keyed import KeyedTable
from paytally.storage import pin_settings
from paytally.streaming.job import PolicyJob, StreamJob
from paytally.streaming.state import deduplicate_feed, self_watermarked_totals
from paytally.streaming.windows import FINAL_BATCH_ID, WindowJob, count_increased

OUT_OF_ORDER = "out_of_order"


def _count_and_sum(payments: DataFrame) -> DataFrame:
    return payments.groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("event_count"), exact_sum().alias("total")
    )


class FeedTotalsJob(WindowJob):
    """Validate a feed, deduplicate it per window, and upsert the full total of every window that changes.

    The sink and its write log are stored at `output`. Invalid rows go to `quarantine` with their validation error.
    Valid rows that are rejected go to `dead_letters` with a reason: `too_late` if they arrived after their deadline,
    or `out_of_order` if they were on time but their file arrived after later files had expired their window. A
    pre-validated source, such as `stream_payment_files`, reports its validation errors in a `problem` column.
    """

    _PAYLOAD = ("amount", "confirmed")
    # Rejected rows stay in the task that read them, so a whole compressed file of them would cause memory pressure.
    _BATCH_STORAGE = StorageLevel.DISK_ONLY

    def __init__(
        self, source: DataFrame, output: str, policy: WindowPolicy = DEFAULT_POLICY
    ) -> None:
        super().__init__(source, output, policy)
        self.sink = UpsertSink(self.spark, output)
        self.quarantine = CommitTable(self.spark, f"{output}/quarantine")
        self.dead_letters = CommitTable(self.spark, f"{output}/dead_letters")

    def read(self) -> DataFrame:
        return self.sink.read()

    def _as_feed(self, df: DataFrame) -> DataFrame:
        """Return the source rows with typed timestamps and a `source_watermark` column."""
        return df

    def _updates(self) -> DataFrame:
        """Union the deduplicated rows with every input row as `delivered`, since stateful operators drop rows silently."""
        problem = (
            F.col("problem")
            if "problem" in self.source.columns
            else first_problem(self.source)
        )
        columns = self.source.drop("problem").columns
        feed_df = self._as_feed(
            self.source.withColumn(
                "delivered", F.struct(*columns, problem.alias("problem"))
            )
        )
        flagged_df = flag_feed(feed_df, self.policy).select(
            "delivered", "window_start", "expired"
        )
        deduped_df = deduplicate_feed(
            self._as_feed(self.source), self.policy, self._PAYLOAD
        )
        return deduped_df.unionByName(flagged_df, allowMissingColumns=True)

    def _needed(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Keep the deduplicated rows without their ids, plus the `delivered` rows that are invalid or rejected."""
        is_evicted = self.watermarks.had_expired(batch_id, self.policy)
        reason = (
            F.when(F.col("expired"), TOO_LATE)
            .when(is_evicted, OUT_OF_ORDER)
            .alias("reason")
        )
        classified_df = batch_df.select(
            *WINDOW_KEY, *self._PAYLOAD, "watermark", "delivered", reason
        )
        return classified_df.filter(
            "delivered IS NULL OR delivered.problem IS NOT NULL OR reason IS NOT NULL"
        )

    def _advance(self, batch_df: DataFrame, batch_id: int, watermark: int) -> None:
        df = batch_df.filter(F.isnotnull("delivered")).select("delivered.*", "reason")
        if batch_id != FINAL_BATCH_ID:
            self.quarantine.write_once(
                df.filter("problem IS NOT NULL").drop("reason"), batch_id
            )
            self.dead_letters.write_once(
                df.filter("problem IS NULL AND reason IS NOT NULL").drop("problem"),
                batch_id,
            )
        changed_df = self._changed_windows(
            batch_df.filter("confirmed AND reason IS NULL"), batch_id, watermark
        )
        self.sink.send(
            format_results(changed_df, self.policy), attempts=1, delivery=batch_id
        )

    def _changed_windows(
        self, payments: DataFrame, batch_id: int, watermark: int
    ) -> DataFrame:
        """Add the micro-batch's accepted payments to their window totals and return the results to publish."""
        windows_df = self._accumulate(
            _count_and_sum(payments), self.policy.deadline(), batch_id, watermark
        )
        return windows_df.filter(count_increased("event_count")).select(
            *WINDOW_KEY, "total"
        )


class RawTotalsJob(FeedTotalsJob):
    """A `FeedTotalsJob` for raw payments that have no watermark but are ordered by arrival time.

    As in the batch summary, lateness is determined by each payment's own arrival time.
    """

    def _as_feed(self, df: DataFrame) -> DataFrame:
        return with_arrival_watermark(df)


class SlidingTotalsJob(WindowJob):
    """Maintain deduplicated per-merchant totals over sliding spans of `span_windows` windows, sliding by one window."""

    def __init__(
        self,
        feed: DataFrame,
        output: str,
        policy: WindowPolicy = DEFAULT_POLICY,
        span_windows: int = 5,
    ) -> None:
        super().__init__(feed, output, policy)
        if span_windows <= 0:
            raise ValueError(f"span_windows must be positive, got {span_windows}")
        pin_settings(self.spark, output, span_windows=span_windows)
        self.span = WindowPolicy(
            span_windows * policy.window_seconds, policy.lateness_seconds
        )
        self.table = KeyedTable(
            self.spark, f"{output}/table", ["merchant_id", "span_start"]
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _updates(self) -> DataFrame:
        return deduplicate_feed(self.source, self.policy, ("amount", "confirmed"))

    def _advance(self, batch_df: DataFrame, batch_id: int, watermark: int) -> None:
        offsets = F.lit(
            list(range(0, self.span.window_seconds, self.policy.window_seconds))
        )
        payments = self._in_remembered_windows(batch_df.filter("confirmed"), batch_id)
        exploded_df = payments.withColumn("offset", F.explode(offsets))
        sums_df = _count_and_sum(
            exploded_df.withColumn(
                "window_start", plus_seconds("window_start", -F.col("offset"))
            )
        )
        spans_df = self._accumulate(sums_df, self.span.deadline(), batch_id, watermark)
        changed_df = spans_df.filter(count_increased("event_count")).select(
            "merchant_id",
            F.col("window_start").alias("span_start"),
            self.span.window_end().alias("span_end"),
            "event_count",
            "total",
        )
        self.table.upsert(changed_df, version=batch_id)


class SelfWatermarkedTotalsJob(PolicyJob):
    """Upsert running totals of confirmed payments, measuring lateness against the maximum event time seen."""

    def __init__(
        self, payments: DataFrame, output: str, policy: WindowPolicy = DEFAULT_POLICY
    ) -> None:
        super().__init__(payments, output, policy)
        self.table = KeyedTable(self.spark, f"{output}/table", WINDOW_KEY)

    def writers(self) -> dict[str, DataStreamWriter]:
        writer = self_watermarked_totals(
            self.source, self.policy
        ).writeStream.outputMode("update")
        return {
            "totals": writer.foreachBatch(
                lambda totals_df, _: self.table.upsert(totals_df)
            )
        }

    def read(self) -> DataFrame:
        return self.table.read()


class ResultUpsertJob(StreamJob):
    """Upsert a stream of final window totals into the sink at `output`, keeping the highest `seq` per key.

    Deliveries are numbered by micro-batch id, so the sink must not be shared. Seed it with `sink.start_from`.
    """

    def __init__(self, results: DataFrame, output: str) -> None:
        super().__init__(results, output)
        self.sink = UpsertSink(self.spark, output, order_by="seq")

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"results": self.source.writeStream.foreachBatch(self._deliver)}

    def read(self) -> DataFrame:
        return self.sink.read().withColumn("last_seq", F.col("seq")).drop("seq")

    def _deliver(self, results: DataFrame, batch_id: int) -> None:
        self.sink.deliver(results, attempts=1, delivery=batch_id)
