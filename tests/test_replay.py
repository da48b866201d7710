"""Tests that streaming results are independent of micro-batch boundaries."""

import pytest
from pyspark.errors import StreamingQueryException

from paytally.plans.expected import expected_sql
from paytally.schemas import FEED_PAYMENT_SCHEMA
from paytally.sources.tables import read_table
from paytally.storage import create_scratch_folder
from paytally.streaming import state
from paytally.streaming.early import EarlyPaneJob
from paytally.streaming.events import AuditJob, DedupJob
from paytally.streaming.job import AppendJob
from paytally.streaming.panes import PaneJob, PaneUpsertJob
from paytally.streaming.replay import SliceInterval, Replay
from paytally.streaming.totals import (
    RawTotalsJob,
    SelfWatermarkedTotalsJob,
    SlidingTotalsJob,
)
from tests.helpers import (
    assert_same_rows,
    feed_row,
    fail_on_call,
    make_df,
    with_seq,
    collect_rows,
    prefetch_results,
    run_sql,
    sql_rows,
    watermark_row,
)

JOBS = {
    "stream_totals_job": RawTotalsJob,
    "stream_pane_upsert_job": PaneUpsertJob,
    "stream_panes": PaneJob,
    "stream_early_panes": EarlyPaneJob,
    "stream_sliding_totals": SlidingTotalsJob,
    "stream_dedup": DedupJob,
    "stream_event_audit": AuditJob,
    "stream_final_totals": lambda feed, output: AppendJob(
        state.final_totals(feed), output
    ),
    "stream_state_expiry": lambda feed, output: AppendJob(
        state.cleared_state(feed), output
    ),
    "stream_pending_timeouts": lambda feed, output: AppendJob(
        state.pending_timeouts(feed), output
    ),
}


@pytest.fixture(scope="module")
def replayed(request, spark, odd_dir):
    def run_replay(name: str, slices: int):
        if JOBS[name] is RawTotalsJob:
            replay = Replay.by_arrival(read_table(spark, odd_dir, "payments"), slices)
        else:
            replay = Replay.by_seq(read_table(spark, odd_dir, "payment_feed"), slices)
        return replay.run(
            JOBS[name](replay.stream, create_scratch_folder(spark))
        ).toArrow()

    yield from prefetch_results(request, run_replay)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("slices", [5, 1])
def test_result_is_independent_of_batch_count(replayed, odd_dir, name, slices):
    assert_same_rows(
        replayed(name=name, slices=slices), run_sql(odd_dir, expected_sql(name))
    )


@pytest.mark.parametrize(
    "name", ["stream_panes", "stream_early_panes", "stream_sliding_totals"]
)
def test_failure_between_state_and_output_writes_does_not_double_count(
    spark, odd_dir, output, monkeypatch, name
):
    replay = Replay.by_seq(read_table(spark, odd_dir, "payment_feed"))
    failing_job = JOBS[name](replay.stream, output)
    fail_on_call(monkeypatch, failing_job.open_windows, "store", number=2, after=True)
    with pytest.raises(StreamingQueryException, match="made-up storage failure"):
        replay.run(failing_job)

    resumed_df = replay.run(JOBS[name](replay.stream, output))

    assert_same_rows(resumed_df.toArrow(), run_sql(odd_dir, expected_sql(name)))


@pytest.mark.parametrize("partitions, padding", [(1, 0), (3, 50)])
def test_time_based_slicing_is_independent_of_partition_and_row_counts(
    spark, output, partitions, padding
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    # Spark only drops late rows starting with the second micro-batch after the one that advanced the watermark.
    initial_rows = [
        feed_row("clock", 900, 0, 1, arrived=1),
        feed_row("kept", 5, 0, 10, arrived=119.999999),
    ]
    rows = [
        *initial_rows,
        feed_row("dropped", 5, 0, 100, arrived=120),
        *[watermark_row(0, arrived=121)] * padding,
    ]
    replay = Replay.by_clock(
        make_df(session, with_seq(rows), FEED_PAYMENT_SCHEMA), SliceInterval(60)
    )

    assert collect_rows(
        replay.run(SelfWatermarkedTotalsJob(replay.stream, output)), "total"
    ) == [(1,), (10,)]


def test_live_replay_emits_early_panes_before_on_time_and_late_panes(
    spark, odd_dir, output
):
    replay = Replay.by_seq(read_table(spark, odd_dir, "payment_feed"), slices=3)
    panes_df = replay.run_live(
        PaneJob(replay.stream, output, early=True), trigger_seconds=1
    )

    non_early_df = panes_df.filter("timing != 'EARLY'").drop("pane_index")
    assert_same_rows(
        non_early_df.toArrow(),
        run_sql(odd_dir, expected_sql("stream_panes")).drop_columns("pane_index"),
    )
    timings_by_window: dict[tuple, list[str]] = {}
    for merchant, start, index, timing in collect_rows(
        panes_df, "merchant_id", "window_start", "pane_index", "timing"
    ):
        assert index == len(timings_by_window.setdefault((merchant, start), []))
        timings_by_window[merchant, start].append(timing)
    assert all(
        timings == sorted(timings, key=["EARLY", "ON_TIME", "LATE"].index)
        for timings in timings_by_window.values()
    )
    assert any("EARLY" in timings for timings in timings_by_window.values())


def test_event_time_watermark_counts_all_rows_received_before_window_expiry(
    spark, sample_dir, output
):
    replay = Replay.by_seq(read_table(spark, sample_dir, "payment_feed"), slices=4)
    totals_df = replay.run(SelfWatermarkedTotalsJob(replay.stream, output))
    actual_by_window = {
        row[:2]: row[2:]
        for row in collect_rows(
            totals_df, "merchant_id", "window_start", "event_count", "total"
        )
    }

    expected_windows = sql_rows(
        sample_dir,
        """
        SELECT merchant_id, window_start, count(*) FILTER (newest < expires_at), count(*), sum(amount)::BIGINT
        FROM (SELECT *, max(event_time) OVER (ORDER BY seq) AS newest FROM feed WHERE valid)
        WHERE confirmed GROUP BY ALL
        """,
    )
    for merchant, start, min_count, max_count, expected_total in expected_windows:
        actual_count, actual_total = actual_by_window.pop((merchant, start), (0, 0))
        assert min_count <= actual_count <= max_count
        assert actual_count < max_count or actual_total == expected_total
    assert not actual_by_window
