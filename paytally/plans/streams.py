"""Run the streaming jobs to completion by replaying recorded tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paytally.analytics.comparisons import find_totals_mismatches
from paytally.functions.times import DAY
from paytally.operators.totals import accepted_totals
from paytally.sources.tables import read_table
from paytally.storage import create_scratch_folder
from paytally.streaming import state
from paytally.streaming.early import EarlyPaneJob
from paytally.streaming.events import AuditJob, DedupJob
from paytally.streaming.job import AppendJob, StreamJob
from paytally.streaming.panes import PaneJob, PaneUpsertJob
from paytally.streaming.replay import SliceInterval, Replay
from paytally.streaming.totals import (
    FeedTotalsJob,
    RawTotalsJob,
    ResultUpsertJob,
    SelfWatermarkedTotalsJob,
    SlidingTotalsJob,
)

# Two queries have results that depend on micro-batch boundaries. For those, split the feed at noon every other day.
REPLAY_SLICE_INTERVAL = SliceInterval(2 * DAY)


def _run_on_feed(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    replay = Replay.by_seq(read_table(spark, data_dir, "payment_feed"))
    return replay.run(job(replay.stream, create_scratch_folder(spark)))


def _append_from_feed(
    spark: SparkSession, data_dir: str, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return _run_on_feed(
        spark,
        data_dir,
        lambda feed_df, output_dir: AppendJob(operator(feed_df), output_dir),
    )


def stream_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw payments in arrival order through the end-to-end streaming job and return its keyed sink."""
    replay = Replay.by_arrival(read_table(spark, data_dir, "payments"))
    return replay.run(RawTotalsJob(replay.stream, create_scratch_folder(spark)))


def stream_pane_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every early, on-time and late total of the deduplicated feed and return the keyed sink."""
    return _run_on_feed(spark, data_dir, PaneUpsertJob)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by event ID within each merchant and window."""
    return _run_on_feed(spark, data_dir, DedupJob)


def stream_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each valid feed row was counted, and why."""
    return _run_on_feed(spark, data_dir, AuditJob)


def stream_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each window's total when the watermark closes the window, and again for every late payment."""
    return _run_on_feed(spark, data_dir, PaneJob)


def stream_live_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit all panes as a live job would, including early panes on a ten-second processing-time trigger."""
    replay = Replay.by_clock(
        read_table(spark, data_dir, "payment_feed"), REPLAY_SLICE_INTERVAL
    )
    return replay.run_live(
        PaneJob(replay.stream, create_scratch_folder(spark), early=True)
    )


def stream_early_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit provisional totals ten seconds after payments arrive in an open window, using the feed's recorded clock."""
    return _run_on_feed(spark, data_dir, EarlyPaneJob)


def stream_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deduplicated totals per merchant over five-minute windows that slide every minute."""
    return _run_on_feed(spark, data_dir, SlidingTotalsJob)


def stream_self_watermarked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running confirmed totals, deriving the watermark from the max event time instead of the source."""
    replay = Replay.by_clock(
        read_table(spark, data_dir, "payment_feed"), REPLAY_SLICE_INTERVAL
    )
    return replay.run(
        SelfWatermarkedTotalsJob(replay.stream, create_scratch_folder(spark))
    )


def stream_final_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each window's total once, when it is final, for consumers that cannot upsert."""
    return _append_from_feed(spark, data_dir, state.final_totals)


def stream_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the IDs evicted from deduplication state as each window expires."""
    return _append_from_feed(spark, data_dir, state.cleared_state)


def stream_pending_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each payment that is still pending when its window expires."""
    return _append_from_feed(spark, data_dir, state.pending_timeouts)


def stream_expired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter table of events that arrived after their window expired."""
    return _append_from_feed(spark, data_dir, state.expired_events)


def stream_batch_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows whose streaming and batch totals differ for the same feed."""
    batch_totals_df = accepted_totals(read_table(spark, data_dir, "payment_feed"))
    return find_totals_mismatches(
        _run_on_feed(spark, data_dir, FeedTotalsJob), batch_totals_df
    )


def stream_upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of window results into the stored totals and return the updated table."""
    replay = Replay.by_seq(read_table(spark, data_dir, "window_results"))
    job = ResultUpsertJob(replay.stream, create_scratch_folder(spark))
    job.sink.start_from(read_table(spark, data_dir, "stored_totals"))
    return replay.run(job)
