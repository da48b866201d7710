"""Early panes triggered by a feed's recorded processing time, which unlike wall-clock time is deterministic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.money import narrow_to_bigint, widen
from paytally.functions.times import MICROS_PER_SECOND
from paytally.operators.feed import flag_feed
from paytally.operators.skew import join_lookup_table
from paytally.operators.timers import with_timer_start
from paytally.operators.totals import format_window_start
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import WINDOW_KEY
from paytally.sinks.commits import CommitTable
from paytally.storage import pin_settings, temporary_tables
from paytally.streaming.job import TRIGGER_SECONDS
from paytally.streaming.windows import MAX_WATERMARK, WindowJob


class EarlyPaneJob(WindowJob):
    """Append a provisional total `delay_seconds` after a confirmed payment arrives in an open window.

    The first payment not yet included in a pane starts the window's timer. The pane includes all payments that
    arrive before the timer fires, and is cancelled if the watermark closes the window first. Only the latest pane
    of each open window is carried over to the next micro-batch. A window's payments are distributed across tasks;
    only its timers are shuffled to a single partition.
    """

    def __init__(
        self,
        feed: DataFrame,
        output: str,
        policy: WindowPolicy = DEFAULT_POLICY,
        delay_seconds: int = TRIGGER_SECONDS,
    ) -> None:
        super().__init__(feed, output, policy)
        if delay_seconds <= 0:
            raise ValueError(f"delay_seconds must be positive, got {delay_seconds}")
        pin_settings(self.spark, output, delay_seconds=delay_seconds)
        self.delay = delay_seconds * MICROS_PER_SECOND
        self.table = CommitTable(self.spark, f"{output}/table")

    def finish(self) -> None:
        self._close_all_windows()

    def read(self) -> DataFrame:
        return self.table.read()

    def _updates(self) -> DataFrame:
        is_on_time = F.col("valid") & F.col("confirmed") & ~F.col("late")
        return flag_feed(self.source, self.policy).select(
            *WINDOW_KEY,
            F.unix_micros("arrival_time").alias("arrival"),
            F.when(is_on_time, F.col("amount")).alias("amount"),
            F.unix_micros("source_watermark").alias("watermark"),
        )

    def _advance(self, batch: DataFrame, batch_id: int, watermark: int) -> None:
        processing_time = batch.agg(
            F.coalesce(F.max("arrival"), F.lit(MAX_WATERMARK))
        ).first()[0]
        window_end = F.unix_micros(self.policy.window_end())
        arrivals = self._arrivals(batch, self.open_windows.before(batch_id))
        with temporary_tables(self.spark) as materialize:
            timed_arrivals = with_timer_start(arrivals, self.delay, materialize)
            status_columns = {
                "due": F.col("fires_at") <= processing_time,
                "carried": F.col("last") & (window_end > watermark),
            }
            timers = self.open_windows.store(
                self._timers(timed_arrivals).withColumns(status_columns), batch_id
            )

        newly_due = timers.filter(F.col("due") & ~F.col("was_due")).withColumn(
            "window_end", window_end
        )
        with_close_times = join_lookup_table(
            newly_due,
            self._closings(batch, newly_due),
            "window_end",
            spread_by="merchant_id",
        )
        fired_timers = with_close_times.filter(
            F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("fires_at"))
        )
        panes = fired_timers.select(
            *WINDOW_KEY,
            "pane_index",
            F.timestamp_micros("fires_at").alias("fired_at"),
            "total",
        )
        self.table.write_once(format_window_start(panes), batch_id)

    def _arrivals(
        self, batch: DataFrame, previous_timers: DataFrame | None
    ) -> DataFrame:
        """Aggregate the batch's payments by window and arrival time.

        A carried-over pane represents all earlier payments as a single arrival at its timer's start time.
        """
        arrivals = batch.dropna(subset="amount").select(
            *WINDOW_KEY,
            "arrival",
            "amount",
            F.lit(0).alias("pane_index"),
            F.lit(False).alias("due"),
        )
        if previous_timers is not None:
            timer_start = F.col("fires_at") - self.delay
            arrivals = arrivals.union(
                previous_timers.filter("carried").select(
                    *WINDOW_KEY, timer_start, "total", "pane_index", "due"
                )
            )
        return _aggregate_by_arrival(arrivals)

    def _timers(self, timed_arrivals: DataFrame) -> DataFrame:
        """Return one row per new or carried-over timer in this micro-batch, with its running total."""
        window_spec = Window.partitionBy(*WINDOW_KEY).orderBy("arrival")
        timer_index = F.row_number().over(window_spec) - 1
        return _aggregate_by_arrival(
            timed_arrivals.withColumn("arrival", F.col("timer_start"))
        ).select(
            *WINDOW_KEY,
            (F.max("pane_index").over(window_spec) + timer_index).alias("pane_index"),
            (F.col("arrival") + self.delay).alias("fires_at"),
            narrow_to_bigint(F.sum("amount").over(window_spec)).alias("total"),
            F.col("due").alias("was_due"),
            F.isnull(F.lead("arrival").over(window_spec)).alias("last"),
        )

    def _closings(self, batch: DataFrame, timers: DataFrame) -> DataFrame:
        """For each window end, return the earliest arrival time at which the watermark reached or passed it, if any."""
        last_closed_end = F.unix_micros(
            self.policy.window_start(F.timestamp_micros("watermark"))
        )
        window_ends = batch.select(
            last_closed_end.alias("window_end"), "arrival"
        ).unionByName(timers.select("window_end"), allowMissingColumns=True)
        first_arrivals = window_ends.groupBy("window_end").agg(
            F.min("arrival").alias("arrival")
        )
        closed_at = F.min("arrival").over(Window.orderBy(F.desc("window_end")))
        return first_arrivals.select("window_end", closed_at.alias("closed_at"))


def _aggregate_by_arrival(df: DataFrame) -> DataFrame:
    return df.groupBy(*WINDOW_KEY, "arrival").agg(
        F.sum(widen("amount")).alias("amount"),
        F.max("pane_index").alias("pane_index"),
        F.max("due").alias("due"),
    )
