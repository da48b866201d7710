"""Tests for timestamp parsing, window bounds and window policy validation."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from paytally import WindowPolicy
from paytally.operators.timing import typed_payments
from paytally.operators.validation import InvalidInputError, invalid_payments
from tests.helpers import (
    instant_at,
    payment,
    make_payments_df,
    collect_rows,
    timestamp_text,
)

WELL_FORMED_TIMES = {
    "2026-07-24T13:00:05Z": instant_at(5),
    "2026-07-24 13:00:05Z": instant_at(5),
    "2026-07-24T13:00Z": instant_at(0),
    "2026-07-24T13:00:05,5Z": instant_at(5.5),
    "2026-07-24T13:00:05.1234569999999999999999Z": instant_at(5.123456),
    "2024-02-29T00:00:00Z": datetime(2024, 2, 29, tzinfo=UTC),
    "1969-12-31T23:59:59.9999999Z": datetime(
        1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC
    ),
    "0001-01-01T00:00Z": datetime(1, 1, 1, tzinfo=UTC),
    "9999-12-31T23:59:59Z": datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
}

# Synthetic test values, each invalid for a single reason.
MALFORMED_TIMES = [
    None,
    "",
    "2026-07-24T13:00:05",
    "2026-07-24T13:00:05+00:00",
    "2026-07-24T13:00:05z",
    "2026-07-24t13:00:05Z",
    " 2026-07-24T13:00:05Z",
    "2026-07-24T13:00:05Z\n",
    "2026-7-4T1:0:5Z",
    "13:00:05Z",
    "2026-07-24Z",
    "2026-07-24T13Z",
    "20260724T130005Z",
    "2026-07-24T13:00.5Z",
    "2026-07-24T13:00:05.Z",
    "2026-02-30T00:00:00Z",
    "2100-02-29T00:00:00Z",
    "0000-01-01T00:00:00Z",
    "2026-07-24T24:00:00Z",
    "2026-07-24T23:59:60Z",
    "2026-07-24T13:00:0٥Z",
]


def payments_with_event_times(spark, event_times):
    return make_payments_df(
        spark,
        [
            ("e", "m-a", event_time, timestamp_text(0), 1, "REJECTED")
            for event_time in event_times
        ],
    )


def test_well_formed_timestamps_are_parsed_as_utc(spark):
    typed_df = typed_payments(
        payments_with_event_times(spark, WELL_FORMED_TIMES), strict=True
    )

    assert collect_rows(typed_df, "seq", "event_time") == list(
        enumerate(WELL_FORMED_TIMES.values(), 1)
    )


def test_malformed_timestamps_are_rejected_regardless_of_status(spark):
    payments_df = payments_with_event_times(spark, MALFORMED_TIMES)

    assert typed_payments(payments_df).isEmpty()
    assert collect_rows(invalid_payments(payments_df), "problem") == [
        ("bad_event_time",)
    ] * len(MALFORMED_TIMES)


def test_strict_mode_error_reports_malformed_timestamp(spark):
    with pytest.raises(InvalidInputError, match="bad_event_time.*seq=2.*'yesterday'"):
        typed_payments(
            payments_with_event_times(spark, [timestamp_text(1), "yesterday"]),
            strict=True,
        )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    typed_df = typed_payments(
        payments_with_event_times(
            spark, [timestamp_text(42), timestamp_text(60), "1969-12-31T23:59:30Z"]
        )
    )

    assert collect_rows(typed_df, "seq", "window_start", "window_end") == [
        (1, instant_at(0), instant_at(60)),
        (2, instant_at(60), instant_at(120)),
        (
            3,
            datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
            datetime(1970, 1, 1, tzinfo=UTC),
        ),
    ]


@pytest.mark.parametrize(
    ("data_type", "error"), [("timestamp_ntz", ValueError), ("bigint", TypeError)]
)
def test_unsupported_event_time_type_raises(spark, data_type, error):
    payments_df = make_payments_df(spark, [payment("e", 0, 1, 1)]).withColumn(
        "event_time", F.lit(None).cast(data_type)
    )

    with pytest.raises(error, match="event_time"):
        typed_payments(payments_df)


@pytest.mark.parametrize(
    "settings",
    [{"window_seconds": 0}, {"window_seconds": -60}, {"lateness_seconds": -1}],
)
def test_invalid_window_policy_raises(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        WindowPolicy(**settings)
