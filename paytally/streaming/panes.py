"""Early, on-time and late panes. A pane is one emission of a window's cumulative total.

- EARLY: once per trigger in which an open window received payments.
- ON_TIME: when the watermark reaches the end of a window that has on-time payments.
- LATE: for each payment that arrives after that, until the window expires.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.money import exact_sum, narrow_to_bigint, sum_where, widen
from paytally.functions.reuse import reusable
from paytally.operators.feed import flag_feed
from paytally.operators.running import group_sum, sum_before, with_running_aggregates
from paytally.operators.totals import format_results
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.schemas import WINDOW_KEY
from paytally.sinks.commits import CommitTable
from paytally.streaming.totals import FeedTotalsJob
from paytally.streaming.windows import WindowJob, count_increased

EARLY = "EARLY"
ON_TIME = "ON_TIME"
LATE = "LATE"


def _is_window_open(policy: WindowPolicy, watermark: Column | int) -> Column:
    return F.unix_micros(policy.window_end()) > watermark


@reusable
def _pane_aggregates() -> tuple[Column, ...]:
    is_late = F.col("late")
    return (
        F.count_if(~is_late).alias("on_time_events"),
        F.count_if(is_late).alias("late_panes"),
        sum_where(~is_late).alias("on_time_total"),
        exact_sum().alias("total"),
    )


def _closes_in_batch(policy: WindowPolicy) -> Column:
    """Return whether the watermark reached the end of a window with on-time payments in this micro-batch."""
    just_closed = _is_window_open(policy, F.col("watermark_before")) & ~_is_window_open(
        policy, F.col("watermark")
    )
    return just_closed & (F.col("on_time_events") > 0)


def _select_panes(
    df: DataFrame, timing: str, pane_index: Column, total: Column
) -> DataFrame:
    return df.select(
        *WINDOW_KEY,
        pane_index.cast("int").alias("pane_index"),
        F.lit(timing).alias("timing"),
        total.alias("total"),
    )


class PaneJob(WindowJob):
    """Append every pane of a feed's confirmed payments to `<output>/table`, without deduplicating the payments.

    `pane_index` numbers a window's panes from 0. Early panes depend on trigger timing, so they are optional.
    """

    def __init__(
        self,
        feed: DataFrame,
        output: str,
        policy: WindowPolicy = DEFAULT_POLICY,
        *,
        early: bool = False,
    ) -> None:
        super().__init__(feed, output, policy)
        self.early = early
        self.table = CommitTable(self.spark, f"{output}/table")

    def finish(self) -> None:
        self._close_all_windows()

    def read(self) -> DataFrame:
        return self.table.read()

    def _updates(self) -> DataFrame:
        return flag_feed(self.source, self.policy).select(
            *WINDOW_KEY,
            "seq",
            "amount",
            "late",
            (F.col("live") & F.col("confirmed")).alias("counted"),
            F.unix_micros("source_watermark").alias("watermark"),
        )

    def _advance(self, batch: DataFrame, batch_id: int, watermark: int) -> None:
        payments = self._in_remembered_windows(batch.filter("counted"), batch_id).drop(
            "counted", "watermark"
        )
        fires_early = _is_window_open(self.policy, watermark) & F.lit(self.early)
        increments = payments.groupBy(*WINDOW_KEY).agg(
            *_pane_aggregates(), fires_early.cast("bigint").alias("early_panes")
        )
        windows = self._accumulate(
            increments, self.policy.deadline(), batch_id, watermark
        )

        early_panes = F.col("early_panes")
        on_time_total = F.col("on_time_total")
        panes = _select_panes(
            windows.filter(_closes_in_batch(self.policy)),
            ON_TIME,
            early_panes,
            on_time_total,
        )
        if self.early:
            panes = panes.union(
                _select_panes(
                    windows.filter(count_increased("early_panes")),
                    EARLY,
                    early_panes - 1,
                    on_time_total,
                )
            )
        if not payments.filter("late").isEmpty():
            panes = panes.union(self._late_panes(payments, windows))
        self.table.write_once(format_results(panes, self.policy), batch_id)

    @staticmethod
    def _late_panes(payments: DataFrame, windows: DataFrame) -> DataFrame:
        """Return one pane per late payment in the micro-batch, continuing each window's pane index and running total.

        Each window's starting values are unioned in as a seed row, because a join would be skewed by a hot window.
        """
        has_on_time_pane = (F.col("on_time_events") > 0).cast("int")
        seed_df = windows.filter(count_increased("late_panes")).select(
            *WINDOW_KEY,
            F.lit(0).alias("seq"),
            (
                F.col("early_panes") + has_on_time_pane + F.col("late_panes_before")
            ).alias("start_index"),
            (
                widen("total_before")
                + F.col("on_time_total")
                - F.col("on_time_total_before")
            ).alias("start_total"),
        )
        running_df = with_running_aggregates(
            seed_df.unionByName(payments.filter("late"), allowMissingColumns=True),
            WINDOW_KEY,
            ["seq"],
            first_index=group_sum("start_index"),
            base=group_sum("start_total"),
            earlier=sum_before(F.col("late").cast("int")),
            added=sum_before(widen("amount")),
        )
        total = narrow_to_bigint(F.col("base") + F.col("added") + F.col("amount"))
        return _select_panes(
            running_df.filter("late"),
            LATE,
            F.col("first_index") + F.col("earlier"),
            total,
        )


class PaneUpsertJob(FeedTotalsJob):
    """Deduplicate a feed and upsert each window's latest pane, with its `timing` and `late_panes` count."""

    _PAYLOAD = ("amount", "confirmed", "late")

    def finish(self) -> None:
        self._close_all_windows()

    def _changed_windows(
        self, payments: DataFrame, batch_id: int, watermark: int
    ) -> DataFrame:
        increments = payments.groupBy(*WINDOW_KEY).agg(*_pane_aggregates())
        windows = self._accumulate(
            increments, self.policy.deadline(), batch_id, watermark
        )
        timing = (
            F.when(F.col("late_panes") > 0, LATE)
            .when(_is_window_open(self.policy, watermark), EARLY)
            .otherwise(ON_TIME)
        )
        fired_windows = windows.filter(
            count_increased("on_time_events")
            | _closes_in_batch(self.policy)
            | count_increased("late_panes")
        )
        return fired_windows.select(
            *WINDOW_KEY, "total", timing.alias("timing"), "late_panes"
        )
