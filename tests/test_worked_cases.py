"""Test batch and streaming queries on small boundary-case datasets against hand-computed results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from paytally.plans.catalog import all_queries
from paytally.sources.tables import TABLE_SCHEMAS
from tests.helpers import (
    arrow_table,
    instant_at,
    window_bound,
    feed_row,
    with_seq,
    payment,
    collect_rows,
    prefetch_results,
    timestamp_text,
    watermark_row,
)

TODAY = date(2026, 7, 24)
DAY_START = -13 * 3_600
MIDNIGHT = 11 * 3_600

TABLES = {
    "payments": [
        payment("a", 0, 10, 1),
        payment("b", 59, 60, 2),  # arrives exactly at the window end
        payment("c", 30, 180, 4),  # arrives exactly at the allowed-lateness cutoff
        payment("d", 30, 180.5, 8),  # arrives just after the cutoff
        payment("a", 0, 11, 1),
        payment("e", 60, 65, 16, "PENDING"),
        payment("e", 60, 75, 16),
        payment("b", 61, 90.5, 32),  # duplicate event ID in a different window
        payment("f", 30, 29, 8),  # apparent resubmission of "d" with a new event ID
        payment("a", 5, 6, 64, merchant="m-b"),
        payment(None, 5, 6, 128),
    ],
    "payment_backfill": [
        payment("a", 0, 99, 1),
        payment("b", 59, 60, 3),
        payment("z", 1, 2, 1),
    ],
    "payment_feed": [
        feed_row("a", 5, 0, 1, arrived=10),
        feed_row("a", 5, 0, 1, arrived=20),
        feed_row("p", 6, 0, 2, "PENDING", arrived=30),
        feed_row(
            "q", 7, 0, 4, "PENDING", arrived=70
        ),  # the watermark has stalled for exactly one minute
        feed_row("q", 7, 60, 4, "REJECTED", arrived=71),
        feed_row(
            "a", 180, 60, 8, arrived=130.5
        ),  # same event ID in a window that never expires
        feed_row(
            "b", 59, 179.5, 16, arrived=181
        ),  # on time by watermark, too late by arrival time
        feed_row("c", 59, 180, 32, arrived=185),
        watermark_row(359.5),
    ],
    "window_results": [
        ("m", window_bound(0), window_bound(60), 10),
        ("m", window_bound(0), window_bound(60), 10),
        ("m", window_bound(0), window_bound(300), None),
        ("m", window_bound(0), None, 4),
        ("m", window_bound(60), window_bound(120), 0),
        ("m", timestamp_text(60), window_bound(120), 7),
        (None, window_bound(0), window_bound(60), 1),
        ("n", window_bound(0), window_bound(60), 1),
        ("n", window_bound(0), None, 1),
    ],
    "write_log": [
        ("m|w", "m", "w", "end", 10, 1, "UPSERT"),
        ("m|w", "m", "w", "end", 10, 2, "UPSERT"),
        ("m|w", "m", "w", None, None, 1, "UPSERT"),
        ("m|w", "m", "w", "end", 10, 2, "POST"),
        ("m|w", "m", "w", "end", 10, 1, "POST"),
        ("m|w", "m", "w", "end", 30, 1, "POST"),
        ("M|w", "m", "w", "end", 5, 1, "UPSERT"),
    ],
}


def make_window_payments(
    start: int, late_count: int, on_time_count: int
) -> list[tuple]:
    delays = [200] * late_count + [1] * on_time_count
    return [
        payment(f"e{start}", start, start + delay, 1, merchant=f"m{n}")
        for n, delay in enumerate(delays)
    ]


def payments_for_minute_totals(merchant: str, totals: list[int]) -> list[tuple]:
    return [
        payment(f"e{n}", 60 * n, 60 * n, total, merchant=merchant)
        for n, total in enumerate(totals)
    ]


# The median is 10 and the median absolute deviation (MAD) is 1.
TWENTY_TOTALS = [21, -1, 20, 10, 10, *[9] * 8, *[11] * 7]
PAYMENTS_BY_QUERY = {
    "delivery_outages": [
        row
        for window in (
            (0, 3, 2),
            (300, 3, 2),
            (660, 4, 0),
            (1_200, 3, 3),
            (1_800, 2, 0),
        )
        for row in make_window_payments(*window)
    ],
    "late_delivery_episodes": [
        payment(f"e{n}", start, 9_000, 2**n) for n, start in enumerate((0, 359, 660))
    ],
    "merchant_running_totals": [
        payment(f"e{n}", MIDNIGHT + offset, MIDNIGHT + offset, 2**n)
        for n, offset in enumerate((-60, 0, 3_480, 3_540))
    ],
    "top_merchants_per_hour": [
        *(
            payment("e", 3_599, 3_599, 9 if merchant == "j" else 5, merchant=merchant)
            for merchant in "abcdefghijZ"
        ),
        payment("next", 3_600, 3_600, -1, merchant="i"),
    ],
    "total_anomalies": payments_for_minute_totals("m-a", TWENTY_TOTALS)
    + payments_for_minute_totals("m-b", TWENTY_TOTALS[:19]),
}

EXPECTED = {
    "audit_control_counts": [
        ("m-a", TODAY, 9, 4, 3, 1, 1, 2, 1, 15),
        ("m-b", TODAY, 1, 1, 0, 0, 0, 0, 1, 64),
    ],
    "totals_reconciliation": [
        ("m-a", window_bound(0), 24, 1, 8, 15),
        ("m-a", window_bound(60), 48, 48, 0, 0),
    ],
    "revision_history": [
        ("m-a", window_bound(0), 1, 2, 2, 9, 11),
        ("m-a", window_bound(0), 2, 3, 4, 11, 15),
    ],
    "dedup_scope_gap": [
        ("m-a", "b", window_bound(60), 8, 32, "CONFIRMED", 2, window_bound(0))
    ],
    "conflicting_duplicates": [
        ("m-a", "b", 2, 2, 2, 1, 2, 8),
        ("m-a", "e", 2, 1, 1, 2, 6, 7),
    ],
    "masked_confirmations": [("m-a", "e", 6, "not_confirmed", 7, 16)],
    "shared_event_ids": [("a", 2, 3, "m-a")],
    "resubmission_groups": [("m-a", "d", 4, 2, 2), ("m-a", "f", 4, 2, 2)],
    "backfill_diff": [
        ("m-a", "a", 1, 1, "same"),
        ("m-a", "b", 2, 2, "changed"),
        ("m-a", "z", 3, None, "missing"),
    ],
    "idempotency_key_conflicts": [
        (f"m|{window_bound(0)}", "m", window_bound(0), 4, True, False),
        (f"m|{window_bound(60)}", "m", window_bound(60), 1, False, True),
        (f"m|{timestamp_text(60)}", "m", timestamp_text(60), 1, False, True),
    ],
    "write_amplification": [
        ("m", "POST", 3, 1, 1, 2, 3.0),
        ("m", "UPSERT", 4, 1, 2, 2, 2.0),
    ],
    "write_log_faults": [(4, "m|w", 2, False, True), (7, "M|w", 1, True, False)],
    "lateness_sweep": [
        *((lateness, 4, 75, 1, 2, 12) for lateness in (0, 30, 60)),
        (120, 5, 79, 2, 1, 8),
        *((lateness, 6, 87, 3, 0, 0) for lateness in (180, 300, 900, 3_600)),
    ],
    "window_size_sweep": [
        (10, 4, 4, 75, 2, 2),
        (60, 2, 5, 79, 2, 1),
        *((size, 2, 6, 87, 0, 0) for size in (300, 900, 3_600)),
    ],
    "total_convergence": [
        *((offset, 2, 65, 2, 1) for offset in (-50, -40)),
        *((offset, 3, 73, 2, 1) for offset in (-30, -20, -10)),
        *((offset, 4, 75, 2, 1) for offset in range(0, 120, 10)),
        (120, 5, 79, 2, 2),
    ],
    "lateness_for_target": [("m-a", 5, 121, 5), ("m-b", 1, 0, 1)],
    "delay_percentiles": [
        ("m-a", 6, 1, -1, 5, 150.5, 150.5, 150.5),
        ("m-b", 1, 0, 1, 1, 1, 1, 1),
    ],
    "out_of_order_profile": [("m-a", 9, 4, 1, 59), ("m-b", 1, 0, 0, 0)],
    "late_delivery_episodes": [
        ("m-a", instant_at(0), instant_at(360), 2, 2, 3),
        ("m-a", instant_at(660), instant_at(720), 1, 1, 4),
    ],
    "delivery_outages": [
        (instant_at(0), instant_at(360), 3, 6, 6),
        (instant_at(660), instant_at(720), 4, 4, 4),
    ],
    "retry_gap_histogram": [
        (0, 0, 3, 0),
        (1, 1, 2, 1 / 3),
        *((horizon, 2, 1, 2 / 3) for horizon in (10, 30)),
        *((horizon, 3, 0, 1) for horizon in (60, 120, 180, 600, 3_600, 86_400)),
    ],
    "dedup_state_size": [
        (instant_at(0), 2, 2),
        (instant_at(60), 3, 3),
        (instant_at(120), 4, 4),
        (instant_at(180), 1, 5),
        (instant_at(360), 1, 5),
    ],
    "watermark_delay_sweep": [
        (0, 6, 0, 2, 48),
        *((delay, 6, 2, 0, 0) for delay in (10, 30, 60, 120)),
        *((delay, 8, 0, 0, 0) for delay in (300, 900)),
    ],
    "watermark_lag_report": [(instant_at(0), 9, pytest.approx(223 / 9), 70.5, 3, 1)],
    "watermark_stalls": [(instant_at(0), instant_at(10), 60, 4)],
    "totals_rollup": [
        ("all_day", None, instant_at(DAY_START), 5, 2, 79),
        ("all_hour", None, instant_at(0), 5, 2, 79),
        ("merchant_day", "m-a", instant_at(DAY_START), 4, 1, 15),
        ("merchant_day", "m-b", instant_at(DAY_START), 1, 1, 64),
        ("merchant_hour", "m-a", instant_at(0), 4, 1, 15),
        ("merchant_hour", "m-b", instant_at(0), 1, 1, 64),
    ],
    "merchant_running_totals": [
        ("m-a", window_bound(MIDNIGHT - 60), 1, 1, 1),
        ("m-a", window_bound(MIDNIGHT), 2, 2, 3),
        ("m-a", window_bound(MIDNIGHT + 3_480), 4, 6, 7),
        ("m-a", window_bound(MIDNIGHT + 3_540), 8, 14, 14),
    ],
    "top_merchants_per_hour": [
        (instant_at(0), 1, "j", 9),
        *(
            (instant_at(0), rank, merchant, 5)
            for rank, merchant in enumerate("Zabcdefgh", 2)
        ),
        (instant_at(3_600), 1, "i", -1),
    ],
    "total_anomalies": [
        ("m-a", window_bound(0), 21, 10, 1),
        ("m-a", window_bound(60), -1, 10, 1),
    ],
    "result_deltas": [
        (1, f"m|{window_bound(0)}", 10, None, 10),
        (4, f"m|{window_bound(0)}", 4, 10, -6),
        (5, f"m|{window_bound(60)}", 0, None, 0),
        (6, f"m|{timestamp_text(60)}", 7, None, 7),
        (8, f"n|{window_bound(0)}", 1, None, 1),
    ],
    "sink_rebuild_from_log": [
        ("M|w", "m", "w", "end", 5, 7),
        ("m|w", "m", "w", None, None, 3),
    ],
    "append_sink_compaction": [("m|w", "m", "w", "end", 30, 3, 20)],
    "stream_event_audit": [
        (1, "m-a", "a", 5, False, "accepted"),
        (2, "m-a", "a", 15, False, "duplicate"),
        (3, "m-a", "p", 24, False, "not_confirmed"),
        (4, "m-a", "q", 63, False, "not_confirmed"),
        (5, "m-a", "q", 64, False, "duplicate"),
        (6, "m-a", "a", -49.5, False, "accepted"),
        (7, "m-a", "b", 122, True, "accepted"),
        (8, "m-a", "c", 126, False, "too_late"),
    ],
    "stream_sliding_totals": [
        *(
            ("m-a", instant_at(start), instant_at(start + 300), 2, 17)
            for start in (-240, -180, -120)
        ),
        *(
            ("m-a", instant_at(start), instant_at(start + 300), 3, 25)
            for start in (-60, 0)
        ),
        *(
            ("m-a", instant_at(start), instant_at(start + 300), 1, 8)
            for start in (60, 120, 180)
        ),
    ],
    "stream_state_expiry": [("m-a", window_bound(0), instant_at(180), 4, 2)],
    "stream_pending_timeouts": [("m-a", window_bound(0), "p", 3, 2)],
    "stream_batch_parity": [
        ("m-a", window_bound(0), 17, 1),
        ("m-a", window_bound(180), 8, None),
    ],
}


@pytest.fixture(scope="module")
def worked_result(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")

    def run_query(name: str) -> list[tuple]:
        (root / name).mkdir()
        for table, rows in {
            **TABLES,
            "payments": PAYMENTS_BY_QUERY.get(name, TABLES["payments"]),
        }.items():
            pq.write_table(
                arrow_table(with_seq(rows), TABLE_SCHEMAS[table]),
                root / name / f"{table}.parquet",
            )
        return collect_rows(all_queries()[name](spark, str(root / name)))

    yield from prefetch_results(request, run_query)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(worked_result, name):
    assert worked_result(name=name) == EXPECTED[name]
