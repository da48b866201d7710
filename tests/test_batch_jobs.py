"""Test that batch jobs are idempotent and recover from partial failures."""

from datetime import date

import pytest

from paytally import WindowPolicy
from paytally.jobs.incremental import IncrementalTotals, apply_daily_loads
from paytally.jobs.maintenance import merge_results
from paytally.jobs.publish import apply_corrections, publish_totals
from paytally.schemas import STORED_TOTAL_SCHEMA, WINDOW_RESULT_SCHEMA
from paytally.sinks.commits import CommitTable
from paytally.sinks.delivery import UpsertSink
from tests.helpers import (
    SAMPLE_PAYMENTS,
    window_bound,
    fail_on_call,
    make_df,
    with_seq,
    payment,
    make_payments_df,
    collect_rows,
)

SECONDS_TO_MIDNIGHT = 11 * 3_600


def test_publish_is_idempotent_after_failed_write(spark, output, monkeypatch):
    payments = make_payments_df(spark, [*SAMPLE_PAYMENTS, payment(None, 1, 2, 5)])
    fail_on_call(monkeypatch, UpsertSink, "store", after=True)
    with pytest.raises(OSError):
        publish_totals(payments, output, attempts=1)

    stored_totals = publish_totals(payments, output)

    assert collect_rows(stored_totals, "total", "attempts_logged") == [
        (80_000, 2),
        (90_000, 2),
        (170_000, 2),
        (200_000, 2),
    ]
    assert UpsertSink(spark, output).write_log.read().count() == 4 * 3
    assert collect_rows(
        CommitTable(spark, f"{output}/quarantine").read_latest(), "problem"
    ) == [("no_event_id",)]


def test_corrections_are_idempotent_and_update_only_affected_windows(spark, output):
    payments = make_payments_df(spark, SAMPLE_PAYMENTS)
    publish_totals(payments, output, attempts=1)

    for _ in range(2):
        assert collect_rows(
            apply_corrections(payments, output), "published_total", "corrected_total"
        ) == [(80_000, 110_000)]
        assert collect_rows(UpsertSink(spark, output).read(), "total") == [
            (90_000,),
            (110_000,),
            (170_000,),
            (200_000,),
        ]
    with pytest.raises(ValueError, match="window_seconds=60"):
        apply_corrections(payments, output, WindowPolicy(window_seconds=300))


def test_merge_is_idempotent(spark, output):
    stored_totals = make_df(
        spark,
        [("a|w", "a", "w", None, 1), ("b|w", "b", "w", None, 2)],
        STORED_TOTAL_SCHEMA,
    )
    results = make_df(
        spark,
        with_seq([("b", "w", None, None), ("c", "w", None, 3)]),
        WINDOW_RESULT_SCHEMA,
    )

    def run_merge():
        sink = UpsertSink(spark, output)
        sink.start_from(stored_totals)
        return collect_rows(
            merge_results(sink, results), "merchant_id", "total", "outcome"
        )

    assert run_merge() == [
        ("a", 1, "untouched"),
        ("b", None, "updated"),
        ("c", 3, "inserted"),
    ]
    assert run_merge() == [
        ("a", 1, "untouched"),
        ("b", None, "unchanged"),
        ("c", 3, "unchanged"),
    ]
    assert collect_rows(UpsertSink(spark, output).read(), "merchant_id", "total") == [
        ("a", 1),
        ("b", None),
        ("c", 3),
    ]


def test_backfill_is_idempotent_and_adds_only_new_payments(spark, output):
    store = IncrementalTotals(spark, output)
    store.apply(
        make_payments_df(
            spark,
            [
                payment("a", 1, 2, 1),
                payment("b", 1, 2, 2, "PENDING"),
                payment("c", 61, 62, 4),
            ],
        )
    )
    backfill = make_payments_df(
        spark, [payment("a", 1, 2, 1), payment("b", 1, 2, 2), payment("d", 1, 2, 8)]
    )

    assert collect_rows(
        store.changes(store.apply(backfill)), "previous_total", "added_amount", "total"
    ) == [(1, 8, 9)]
    assert store.changes(store.apply(backfill)).isEmpty()
    assert collect_rows(store.read(), "window_start", "total") == [
        (window_bound(0), 9),
        (window_bound(60), 4),
    ]


def test_incremental_load_does_not_call_count_or_collect(spark, output, monkeypatch):
    store = IncrementalTotals(spark, output)
    store.apply(
        make_payments_df(spark, [payment("a", 1, 2, 1), payment("b", 864_000, 2, 2)])
    )
    load_df = make_payments_df(
        spark,
        [payment("a", 1, 2, 1), payment("c", 1, 2, 4), payment("d", 864_000, 2, 8)],
    )

    with monkeypatch.context() as patch:
        for action in ("count", "collect"):
            fail_on_call(patch, type(load_df), action)
        store.apply(load_df)

    assert collect_rows(store.read(), "total") == [(5,), (10,)]


def test_totals_stay_correct_after_empty_invalid_duplicate_and_interrupted_loads(
    spark, output, monkeypatch
):
    store = IncrementalTotals(spark, output)
    invalid_rows = [
        (None,) * 6,
        payment(None, 1, 2, 2),
        payment("b", 1, 2, 2, merchant=None),
    ]
    for load_rows in (
        [],
        [payment("a", 1, 2, 1)] * 2,
        [],
        invalid_rows,
        [payment("c", 1, 2, None, status=None)],
    ):
        store.apply(make_payments_df(spark, load_rows))
    assert collect_rows(store.read(), "total", "load_no") == [(1, 1)]

    fail_on_call(monkeypatch, store.totals, "upsert")
    with pytest.raises(OSError):
        store.apply(
            make_payments_df(spark, [payment("b", 1, 2, 2), payment("c", 1, 2, 4)])
        )
    store.apply(make_payments_df(spark, [payment("d", 864_000, 2, 8)]))

    assert collect_rows(store.read(), "total", "load_no") == [(3, 5), (8, 6)]


def test_next_load_recovers_interrupted_load(spark, output, monkeypatch):
    failing_store = IncrementalTotals(spark, output)
    fail_on_call(monkeypatch, failing_store.totals, "upsert")
    with pytest.raises(OSError):
        failing_store.apply(make_payments_df(spark, [payment("a", 1, 2, 1)]), load_no=5)

    store = IncrementalTotals(spark, output)
    store.apply(
        make_payments_df(spark, [payment("a", 1, 2, 1), payment("b", 1, 2, 2)]),
        load_no=6,
    )

    assert collect_rows(store.read(), "total", "load_no") == [(3, 6)]
    with pytest.raises(ValueError, match="load 4 cannot be applied after load 6"):
        store.apply(make_payments_df(spark, []), load_no=4)


def test_backfill_continues_from_loads_committed_by_another_run(spark, output):
    store = IncrementalTotals(spark, output)
    store.apply(make_payments_df(spark, [payment("a", 1, 2, 1)]))
    IncrementalTotals(spark, output).apply(
        make_payments_df(spark, [payment("b", 1, 2, 2)]), load_no=7
    )
    store.apply(make_payments_df(spark, [payment("c", 1, 2, 4)]))

    assert collect_rows(store.read(), "total", "load_no") == [(7, 8)]


def test_daily_loads_are_idempotent_and_update_window_across_midnight(spark, output):
    before = SECONDS_TO_MIDNIGHT - 10
    after = SECONDS_TO_MIDNIGHT + 10
    payments = make_payments_df(
        spark,
        [
            payment("a", before, after, 100),
            payment("a", before, before, 1),
            payment("b", before, after, 2),
        ],
    )

    for _ in range(2):
        assert collect_rows(
            apply_daily_loads(payments, output), "total", "last_load"
        ) == [(3, date(2026, 7, 25))]
