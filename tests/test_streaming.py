"""Tests for streaming job output after each step of a handwritten feed. Each step restarts from the checkpoint."""

import os
import time
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paytally import WindowPolicy, accepted_totals
from paytally.schemas import (
    FEED_PAYMENT_SCHEMA,
    RAW_PAYMENT_SCHEMA,
    TOTAL_FIELDS,
    WINDOW_RESULT_SCHEMA,
)
from paytally.sources.jsonl import stream_lines
from paytally.sources.tables import stream_parquet
from paytally.streaming import state
from paytally.streaming.early import EarlyPaneJob
from paytally.streaming.events import AuditJob, DedupJob, IngestJob
from paytally.streaming.job import AppendJob, stopping
from paytally.streaming.panes import PaneJob, PaneUpsertJob
from paytally.streaming.totals import (
    RawTotalsJob,
    ResultUpsertJob,
    SelfWatermarkedTotalsJob,
)
from tests.helpers import (
    BASE_TIME,
    SAMPLE_PAYMENTS,
    arrow_table,
    instant_at,
    window_bound,
    feed_row,
    fail_on_call,
    json_line,
    payment,
    make_payments_df,
    collect_rows,
    watermark_row,
    write_lines,
)

EPOCH_OFFSET_SECONDS = (datetime(1970, 1, 1, tzinfo=UTC) - BASE_TIME).total_seconds()


class LandingFolder:
    """A streaming source folder for tests that assigns each row a `seq` in insertion order."""

    def __init__(self, spark, folder: Path, schema: str) -> None:
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.numbers = count(1)
        self.stream = stream_parquet(spark, str(folder), schema)

    def land(self, *rows: tuple) -> None:
        """Write one Parquet file, reversing the rows so that ordering within a micro-batch must rely on `seq`."""
        sequenced_rows = [(next(self.numbers), *row) for row in rows]
        staging_path = self.folder / "_landing"
        pq.write_table(arrow_table(reversed(sequenced_rows), self.schema), staging_path)
        staging_path.rename(self.folder / f"{sequenced_rows[0][0]}.parquet")

    def feed(self, job, *rows: tuple):
        """Write the rows, run `job` on all available input, and return its main query."""
        self.land(*rows)
        return job.drain()[0]


@pytest.fixture
def session(spark):
    """Return a session with few state partitions, since each one adds overhead to every micro-batch."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def inbox(session, tmp_path) -> LandingFolder:
    return LandingFolder(session, tmp_path / "inbox", FEED_PAYMENT_SCHEMA)


def count_evicted_state_rows(query) -> int:
    return sum(
        progress.stateOperators[0].numRowsRemoved for progress in query.recentProgress
    )


def test_dedup_keeps_first_occurrence_per_merchant_and_window_until_expiry(
    inbox, output
):
    job = DedupJob(inbox.stream, output)
    inbox.feed(
        job,
        feed_row("a", 5, 0, 1, "PENDING"),
        feed_row("a", 5, 0, 2),
        feed_row("a", 5, 0, 3, merchant="m-b"),
    )
    query = inbox.feed(
        job,
        feed_row("a", 6, 150, 4),
        feed_row("a", 65, 150, 5),
        feed_row("behind", 10, 179.999999, 6),
    )
    assert (
        query.lastProgress.stateOperators[0].numRowsTotal,
        count_evicted_state_rows(query),
    ) == (4, 0)

    query = inbox.feed(job, watermark_row(180), feed_row("expired", 59, 180, 7))
    assert count_evicted_state_rows(query) == 3
    assert collect_rows(job.read(), "amount") == [(1,), (3,), (5,), (6,)]


@pytest.mark.parametrize(
    "after", [False, True], ids=["before-the-write", "after-the-write"]
)
def test_dedup_writes_rows_exactly_once_after_failure(
    inbox, output, monkeypatch, after
):
    failing_job = DedupJob(inbox.stream, output)
    fail_on_call(monkeypatch, failing_job.table, "write", after=after)
    with pytest.raises(StreamingQueryException, match="made-up storage failure"):
        inbox.feed(failing_job, feed_row("a", 5, 0, 1))

    job = DedupJob(inbox.stream, output)
    inbox.feed(job, feed_row("a", 5, 1, 2), feed_row("b", 5, 1, 3))

    assert collect_rows(job.read(), "event_id", "amount") == [("a", 1), ("b", 3)]


def test_restart_with_different_window_policy_raises(inbox, output):
    DedupJob(inbox.stream, output, WindowPolicy(60, 120))

    with pytest.raises(ValueError, match="lateness_seconds=120"):
        DedupJob(inbox.stream, output, WindowPolicy(60, 300))


def test_late_payment_revises_on_time_pane(inbox, output):
    job = PaneJob(inbox.stream, output)

    inbox.feed(
        job, feed_row("a", 5, 0, 10), feed_row("b", 20, 0, 20), watermark_row(59.999999)
    )
    assert job.read().isEmpty()
    inbox.feed(job, watermark_row(60))
    assert collect_rows(job.read(), "pane_index", "timing", "total") == [
        (0, "ON_TIME", 30)
    ]
    inbox.feed(job, feed_row("c", 40, 60, 30), watermark_row(180))
    inbox.feed(job, feed_row("expired", 40, 180, 1_000))

    assert collect_rows(job.read(), "pane_index", "timing", "total") == [
        (0, "ON_TIME", 30),
        (1, "LATE", 60),
    ]
    assert job.open_windows.read().isEmpty()
    assert len(list(Path(output, "open_windows").iterdir())) == 2


def test_finish_closes_open_windows_idempotently_and_rejects_new_input(inbox, output):
    job = PaneJob(
        inbox.stream, output, WindowPolicy(window_seconds=10, lateness_seconds=0)
    )
    inbox.feed(job, feed_row("expired", 5, 10, 1), feed_row("a", 15, 10, 2))
    job.finish()
    job.finish()

    assert collect_rows(job.read()) == [
        ("m-a", window_bound(10), window_bound(20), 0, "ON_TIME", 2)
    ]
    with pytest.raises(StreamingQueryException, match="finished job"):
        inbox.feed(job, feed_row("b", 15, 10, 4))


def test_early_panes_fire_on_processing_time_trigger(inbox, output):
    job = PaneJob(inbox.stream, output, early=True)
    with stopping(job.start(trigger_seconds=1)) as (query,):
        for expected_commits, row in enumerate(
            [
                feed_row("a", 5, 0, 10),
                feed_row("b", 6, 1, 20),
                feed_row("c", 7, 61, 30),
            ],
            1,
        ):
            inbox.land(row)
            deadline = time.monotonic() + 120
            while len(job.table.commits()) < expected_commits:
                assert not query.awaitTermination(0.1) and time.monotonic() < deadline

    assert collect_rows(job.read(), "pane_index", "timing", "total") == [
        (0, "EARLY", 10),
        (1, "EARLY", 30),
        (2, "ON_TIME", 30),
        (3, "LATE", 60),
    ]


def test_early_pane_timer_persists_across_batches_and_is_cancelled_on_window_close(
    inbox, output
):
    job = EarlyPaneJob(inbox.stream, output)

    inbox.feed(job, feed_row("a", 1, 0, 1, arrived=2))
    assert job.read().isEmpty()
    inbox.feed(job, feed_row("b", 1, 0, 2, arrived=11.5), watermark_row(0, arrived=12))
    assert collect_rows(job.read(), "pane_index", "fired_at", "total") == [
        (0, instant_at(12), 3)
    ]
    inbox.feed(
        job,
        feed_row("c", 1, 0, 4, arrived=12),
        feed_row("cancelled", 1, 50, 8, arrived=55),
    )
    inbox.feed(job, feed_row("next-window", 61, 60, 16, arrived=64))
    job.finish()

    assert collect_rows(job.read(), "fired_at", "pane_index", "total") == [
        (instant_at(12), 0, 3),
        (instant_at(22), 1, 7),
        (instant_at(74), 0, 16),
    ]


def test_pane_upsert_keeps_latest_pane(inbox, output):
    job = PaneUpsertJob(inbox.stream, output)
    steps = [
        ([feed_row("a", 5, 0, 10)], (10, "EARLY", 0)),
        ([feed_row("a", 5, 60, 10)], (10, "ON_TIME", 0)),
        (
            [feed_row("b", 5, 61, 5), feed_row("c", 5, 62, -20), watermark_row(63)],
            (-5, "LATE", 2),
        ),
    ]
    for rows, expected in steps:
        inbox.feed(job, *rows)
        assert collect_rows(job.read(), "total", "timing", "late_panes") == [expected]

    assert collect_rows(job.sink.write_log.read(), "timing") == [
        ("EARLY",),
        ("LATE",),
        ("ON_TIME",),
    ]
    assert collect_rows(job.quarantine.read(), "problem") == [("no_event_id",)]


def test_raw_job_matches_batch_summary_after_failed_write(
    session, tmp_path, output, monkeypatch
):
    inbox = LandingFolder(session, tmp_path / "raw", RAW_PAYMENT_SCHEMA)
    first_batch = [
        payment("far-ahead", 86_400, 1, 1),
        *SAMPLE_PAYMENTS[:7],
        payment("on-deadline", 0, 180, 2),
    ]
    second_batch = [
        payment("on-deadline", 0, 180, 2),
        payment("also-on-deadline", 0, 180, 4),
        SAMPLE_PAYMENTS[7],
    ]
    failing_job = RawTotalsJob(inbox.stream, output)
    fail_on_call(monkeypatch, failing_job.sink, "store", number=2)
    inbox.feed(failing_job, *first_batch, payment(None, 0, 86_400, 8))
    with pytest.raises(StreamingQueryException, match="made-up storage failure"):
        inbox.feed(failing_job, *second_batch)

    job = RawTotalsJob(inbox.stream, output)
    job.drain()

    assert collect_rows(job.read(), *TOTAL_FIELDS) == collect_rows(
        accepted_totals(make_payments_df(session, first_batch + second_batch))
    )
    assert collect_rows(job.sink.write_log.read().filter("total = 6"), "attempt") == [
        (1,),
        (2,),
    ]


def test_raw_job_routes_rejected_payments_to_dead_letters_or_quarantine(
    session, tmp_path, output
):
    inbox = LandingFolder(session, tmp_path / "raw", RAW_PAYMENT_SCHEMA)
    job = RawTotalsJob(inbox.stream, output)

    inbox.feed(job, payment("counted", 5, 6, 1), payment("ahead", 7_200, 7_200, 2))
    inbox.feed(job, payment("overtaken", 10, 11, 4), payment("slow", 10, 181, 8))
    inbox.feed(job, payment(None, 10, 11, 16))

    assert collect_rows(job.read(), "total") == [(1,), (2,)]
    assert collect_rows(job.dead_letters.read(), "amount", "reason") == [
        (4, "out_of_order"),
        (8, "too_late"),
    ]
    assert collect_rows(job.quarantine.read(), "amount") == [(16,)]


def test_raw_job_records_rejected_rows_unmodified_including_duplicates(
    session, tmp_path, output
):
    inbox = LandingFolder(session, tmp_path / "raw", RAW_PAYMENT_SCHEMA)
    job = RawTotalsJob(inbox.stream, output)
    # The malformed timestamp is synthetic test data.
    null_row = (None,) * 6
    malformed_row = ("bad", "m-a", "yesterday", None, 1, "CONFIRMED")
    out_of_order_row = payment("counted", 5, 7, None, status=None)
    late_row = payment("", 10, 181, 8)
    future_row = payment("ahead", 7_200, 7_200, 2)

    inbox.feed(
        job,
        payment("counted", 5, 6, 1),
        payment("no-status", 7_200, 7_200, None, status=None),
    )
    inbox.feed(
        job,
        null_row,
        null_row,
        malformed_row,
        out_of_order_row,
        out_of_order_row,
        late_row,
        late_row,
        future_row,
        future_row,
    )

    assert collect_rows(job.read(), "total") == [(1,), (2,)]
    assert collect_rows(job.quarantine.read()) == [
        (3, *null_row, "no_event_id"),
        (4, *null_row, "no_event_id"),
        (5, *malformed_row, "bad_event_time"),
    ]
    assert collect_rows(job.dead_letters.read()) == [
        (6, *out_of_order_row, "out_of_order"),
        (7, *out_of_order_row, "out_of_order"),
        (8, *late_row, "too_late"),
        (9, *late_row, "too_late"),
    ]


def test_out_of_order_rows_are_dead_lettered_and_not_flagged_as_duplicates(
    inbox, output
):
    totals_job = PaneUpsertJob(inbox.stream, f"{output}/totals")
    audit_job = AuditJob(inbox.stream, f"{output}/audit")
    steps = [
        [feed_row("counted", 5, 0, 1), watermark_row(180)],
        [
            feed_row("overtaken", 6, 1, 2),
            feed_row("next-window", 60, 1, 4),
            feed_row("expired", 7, 180, 8),
        ],
    ]
    for rows in steps:
        inbox.feed(totals_job, *rows)
        audit_job.drain()

    assert collect_rows(totals_job.read(), "total", "timing") == [
        (1, "ON_TIME"),
        (4, "ON_TIME"),
    ]
    assert collect_rows(totals_job.dead_letters.read(), "amount", "reason") == [
        (2, "out_of_order"),
        (8, "too_late"),
    ]
    assert dict(collect_rows(audit_job.read(), "seq", "reason")) == {
        1: "accepted",
        3: "too_late",
        4: "accepted",
        5: "too_late",
    }


def test_state_store_defaults_to_rocksdb_unless_provider_is_configured(
    session, inbox, output
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.unset(provider_key)
    query = inbox.feed(DedupJob(inbox.stream, output), feed_row("a", 5, 0, 1))
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )

    session.conf.set(
        provider_key,
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    )
    assert provider_key not in DedupJob(inbox.stream, output).settings


@pytest.mark.parametrize(
    "operator, rest_of_row",
    [
        (state.final_totals, (window_bound(EPOCH_OFFSET_SECONDS - 540), 10)),
        (state.cleared_state, (instant_at(EPOCH_OFFSET_SECONDS - 420), 2, 1)),
        (state.pending_timeouts, ("b", 3, 20)),
    ],
)
def test_windows_expire_when_all_event_times_precede_unix_epoch(
    inbox, output, operator, rest_of_row
):
    start = EPOCH_OFFSET_SECONDS - 600
    job = AppendJob(operator(inbox.stream), output)
    duplicate_row = feed_row("a", start, start, 10)
    pending_row = feed_row("b", start, start, 20, "PENDING")

    inbox.feed(
        job,
        duplicate_row,
        duplicate_row,
        pending_row,
        feed_row("held", start + 60, start + 180, 40),
    )

    assert collect_rows(job.read()) == [
        ("m-a", "1969-12-31T23:50:00+00:00", *rest_of_row)
    ]


def test_streamed_results_converge_after_unacknowledged_write(
    session, tmp_path, output, monkeypatch
):
    inbox = LandingFolder(session, tmp_path / "results", WINDOW_RESULT_SCHEMA)
    failing_job = ResultUpsertJob(inbox.stream, output)
    fail_on_call(monkeypatch, failing_job.sink, "store", after=True)
    with pytest.raises(StreamingQueryException, match="made-up storage failure"):
        inbox.feed(
            failing_job,
            ("m-a", window_bound(0), window_bound(60), 60),
            (None, window_bound(0), window_bound(60), 1),
        )

    job = ResultUpsertJob(inbox.stream, output)
    inbox.feed(job, ("m-a", window_bound(0), window_bound(60), 30))

    assert collect_rows(job.read(), "total", "last_seq") == [(30, 3)]
    assert collect_rows(job.sink.write_log.read(), "seq", "attempt") == [
        (1, 1),
        (1, 2),
        (3, 1),
    ]
    assert collect_rows(job.sink.rejected.read(), "seq") == [(2,)]


def test_final_total_is_emitted_when_any_row_advances_watermark_to_window_expiry(
    inbox, output
):
    job = AppendJob(
        state.final_totals(inbox.stream).filter("merchant_id = 'm-a'"), output
    )

    inbox.feed(
        job, feed_row("a", 5, 0, 10), feed_row("far-ahead", 86_400, 179.999999, 1)
    )
    assert job.read().isEmpty()
    inbox.feed(
        job, feed_row("b", 5, 179.999999, 20), feed_row(None, 0, 180, 1, merchant="m-b")
    )
    assert collect_rows(job.read()) == [("m-a", window_bound(0), window_bound(60), 30)]


def test_event_time_watermark_accepts_rows_until_window_expiry(inbox, output):
    job = SelfWatermarkedTotalsJob(inbox.stream.drop("source_watermark"), output)
    inbox.feed(
        job,
        feed_row("before-1970", EPOCH_OFFSET_SECONDS - 600, 0, 7),
        feed_row("a", 5, 0, 1),
        feed_row("b", 179, 0, 10),
    )
    query = inbox.feed(
        job, feed_row("behind", 10, 0, 100), feed_row("clock", 180, 0, 1, "PENDING")
    )
    inbox.feed(job, feed_row("expired", 59, 0, 1_000))

    assert (
        query.lastProgress.stateOperators[0].numRowsTotal,
        count_evicted_state_rows(query),
    ) == (1, 1)
    assert collect_rows(job.read(), "window_start", "event_count", "total") == [
        ("1969-12-31T23:50:00+00:00", 1, 7),
        (window_bound(0), 2, 101),
        (window_bound(120), 1, 10),
    ]


def test_ingestion_processes_each_file_once_regardless_of_age(
    session, tmp_path, output, monkeypatch
):
    landing_folder = tmp_path / "landing"
    write_lines(
        landing_folder / "b.jsonl", [json_line(payment("first", 1, 2, 1)), "", "{cut"]
    )
    failing_job = IngestJob(stream_lines(session, str(landing_folder)), output)
    fail_on_call(monkeypatch, failing_job.table, "write")
    with pytest.raises(StreamingQueryException, match="made-up storage failure"):
        failing_job.drain()

    write_lines(landing_folder / "a.jsonl", [json_line(payment("second", 3, 4, 2))])
    os.utime(landing_folder / "a.jsonl", (1_000_000_000, 1_000_000_000))
    job = IngestJob(stream_lines(session, str(landing_folder)), output)
    job.drain()

    assert collect_rows(job.read(), "file_name", "event_time") == [
        ("a.jsonl", instant_at(3)),
        ("b.jsonl", instant_at(1)),
    ]
    assert collect_rows(job.quarantine.read()) == [("b.jsonl", "{cut", "broken_line")]
