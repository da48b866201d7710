"""Tests for the batch summary's aggregation rules, using hand-calculated expected values."""

import pytest

from paytally import WindowPolicy, accepted_totals, confirmed_totals, event_audit
from tests.helpers import (
    SAMPLE_PAYMENTS,
    window_bound,
    payment,
    make_payments_df,
    collect_rows,
)

SAMPLE_WINDOWS = [
    ("m-azul", window_bound(0)),
    ("m-azul", window_bound(120)),
    ("m-verde", window_bound(0)),
    ("m-verde", window_bound(60)),
]
MAX_BIGINT = 2**63 - 1


def sample_totals(*totals):
    return [(*window, total) for window, total in zip(SAMPLE_WINDOWS, totals)]


@pytest.mark.parametrize(
    ("lateness", "deduplicate", "expected"),
    [
        (120, True, sample_totals(170_000, 200_000, 80_000, 90_000)),
        (180, True, sample_totals(170_000, 200_000, 110_000, 90_000)),
        (0, True, sample_totals(120_000, 200_000, 80_000, 90_000)),
        (120, False, sample_totals(170_000, 200_000, 160_000, 90_000)),
    ],
)
def test_accepted_totals_respect_lateness_and_deduplication_settings(
    spark, lateness, deduplicate, expected
):
    totals_df = accepted_totals(
        make_payments_df(spark, SAMPLE_PAYMENTS),
        WindowPolicy(60, lateness),
        deduplicate=deduplicate,
    )

    assert collect_rows(totals_df, "merchant_id", "window_start", "total") == expected


def test_confirmed_totals_include_duplicate_and_late_payments(spark):
    totals_df = confirmed_totals(
        make_payments_df(spark, SAMPLE_PAYMENTS).drop("seq", "event_id", "arrival_time")
    )

    assert collect_rows(
        totals_df, "merchant_id", "window_start", "total"
    ) == sample_totals(170_000, 200_000, 190_000, 90_000)


def test_totals_include_window_bounds_as_iso_strings(spark):
    totals_df = confirmed_totals(
        make_payments_df(spark, [payment("p-1", 5, 6, 10), payment("p-2", 42, 43, 20)])
    )

    assert collect_rows(totals_df) == [
        ("m-a", "2026-07-24T13:00:00+00:00", "2026-07-24T13:01:00+00:00", 30)
    ]


def test_deduplication_is_scoped_per_merchant(spark):
    payments_df = make_payments_df(
        spark,
        [payment("shared", 5, 6, 10), payment("shared", 10, 11, 20, merchant="m-b")],
    )

    assert collect_rows(accepted_totals(payments_df), "merchant_id", "total") == [
        ("m-a", 10),
        ("m-b", 20),
    ]


@pytest.mark.parametrize(
    ("lateness", "expected"),
    [(120, (True, False, False, "too_late")), (180, (False, True, True, "accepted"))],
)
def test_late_payment_is_a_revision_within_allowed_lateness(spark, lateness, expected):
    audit_df = event_audit(
        make_payments_df(spark, SAMPLE_PAYMENTS), WindowPolicy(60, lateness)
    ).filter("event_id = 'p-007'")

    assert collect_rows(audit_df, "too_late", "accepted", "revision", "reason") == [
        expected
    ]


def test_audit_boundaries_and_precedence(spark):
    cases = [
        (payment("at-end", 10, 60, 1), (50, False, False, True, "accepted")),
        (payment("at-deadline", 0, 180, 2), (180, False, False, True, "accepted")),
        (payment("fast-clock", 30, 29.5, 4), (-0.5, False, False, False, "accepted")),
        (
            payment("just-past", 59, 180.001, 8),
            (121.001, False, True, False, "too_late"),
        ),
        (payment("just-past", 59, 59, 16), (0, True, False, False, "duplicate")),
        (
            payment("upgraded", 20, 21, 32, "PENDING"),
            (1, False, False, False, "not_confirmed"),
        ),
        (payment("upgraded", 20, 22, 64), (2, True, False, False, "duplicate")),
        (payment("at-end", 10, 300, 128), (290, True, True, False, "duplicate")),
        (payment("at-end", 70, 71, 256), (1, True, False, False, "duplicate")),
        (
            payment("stale", 10, 240, 512, "REJECTED"),
            (230, False, True, False, "too_late"),
        ),
        (
            payment("lower-case", 10, 11, 1024, "confirmed"),
            (1, False, False, False, "not_confirmed"),
        ),
        (
            payment("no-status", 10, 11, 2048, None),
            (1, False, False, False, "not_confirmed"),
        ),
    ]
    payments_df = make_payments_df(spark, [row for row, _ in cases]).repartition(5)

    audit_rows = collect_rows(
        event_audit(payments_df),
        "seq",
        "delay_seconds",
        "duplicate",
        "too_late",
        "revision",
        "reason",
    )

    assert [row[1:] for row in audit_rows] == [expected for _, expected in cases]
    assert collect_rows(accepted_totals(payments_df), "window_start", "total") == [
        (window_bound(0), 7)
    ]


def test_audit_flags_no_duplicates_when_deduplication_is_disabled(spark):
    assert (
        event_audit(make_payments_df(spark, SAMPLE_PAYMENTS), deduplicate=False)
        .filter("duplicate")
        .isEmpty()
    )


def test_invalid_rows_are_excluded_before_deduplication(spark):
    payments_df = make_payments_df(
        spark, [payment("e", 5, 6, None), payment("e", 5, 7, 10)]
    )

    assert collect_rows(accepted_totals(payments_df), "total") == [(10,)]


@pytest.mark.parametrize("totals", [accepted_totals, confirmed_totals])
def test_fractional_amounts_are_truncated_toward_zero_before_summing(spark, totals):
    tenths_df = make_payments_df(
        spark,
        [payment("a", 1, 2, 109), payment("b", 1, 2, 209), payment("c", 1, 2, -19)],
    )

    assert collect_rows(
        totals(tenths_df.withColumn("amount", tenths_df.amount / 10)), "total"
    ) == [(10 + 20 - 1,)]


def test_total_overflow_raises(spark):
    payments_df = make_payments_df(
        spark, [payment("a", 1, 2, MAX_BIGINT), payment("b", 1, 2, 1)]
    )

    with pytest.raises(Exception, match="does not fit 64 bits"):
        accepted_totals(payments_df).collect()


def test_total_is_exact_when_only_intermediate_sum_exceeds_bigint(spark):
    payments_df = make_payments_df(
        spark,
        [payment("a", 1, 2, MAX_BIGINT), payment("b", 1, 2, 5), payment("c", 1, 2, -6)],
    )

    assert collect_rows(accepted_totals(payments_df), "total") == [(MAX_BIGINT - 1,)]


@pytest.mark.parametrize("operator", [accepted_totals, event_audit])
def test_null_seq_raises(spark, operator):
    with pytest.raises(Exception, match="seq is null"):
        operator(
            make_payments_df(spark, SAMPLE_PAYMENTS).replace(1, None, "seq")
        ).collect()
