"""Test that conflicting duplicates are counted exactly, and only for candidate IDs. All payments are synthetic."""

import pytest

from paytally.analytics.duplicates import (
    _find_conflict_candidates,
    conflicting_duplicates,
)
from paytally.schemas import RAW_PAYMENT_SCHEMA
from tests.helpers import (
    make_df,
    with_seq,
    payment,
    make_payments_df,
    collect_rows,
    timestamp_text,
)


@pytest.mark.parametrize("other_ids", [0, 2_000])
def test_counts_null_as_distinct_value_and_ignores_invalid_rows(spark, other_ids):
    edge_case_rows = [
        payment("amount", 1, 2, None, "PENDING"),
        payment("amount", 1, 2, 0, "PENDING"),
        payment("", 1, 2, 5, None),
        payment("", 1, 2, 5, ""),
        payment("all-null", 1, 2, None, None),
        payment("all-null", 1, 3, None, None),
        payment("respelled", 0, 2, 5),
        ("respelled", "m-a", "2026-07-24T13:00Z", timestamp_text(2), 5, "CONFIRMED"),
        ("respelled", "m-a", "yesterday", timestamp_text(2), 6, "CONFIRMED"),
        *(payment(None, 1, 2, amount) for amount in (1, 2)),
        *(payment("no-merchant", 1, 2, amount, merchant=None) for amount in (1, 2)),
    ]
    unique_rows = with_seq(
        (payment(f"p-{i}", 1, 2, 1) for i in range(other_ids)), start=100
    )
    payments = make_df(
        spark, with_seq(edge_case_rows) * 2 + unique_rows, RAW_PAYMENT_SCHEMA
    ).coalesce(1)

    assert collect_rows(conflicting_duplicates(payments)) == [
        ("m-a", "", 4, 1, 1, 2, 3, 4),
        ("m-a", "amount", 4, 1, 2, 1, 1, 2),
    ]


def test_empty_log_has_no_conflicts(spark):
    assert conflicting_duplicates(make_payments_df(spark, [])).isEmpty()


def test_prefilter_drops_non_conflicting_ids_and_spreads_hot_key_across_partitions(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    hot_key_rows = [payment("hot", i % 7, 9, i) for i in range(1_000)]
    retry_rows = [payment(f"p-{i // 2}", 1, 2, 1) for i in range(4_000)]
    payments = make_payments_df(
        session, [*hot_key_rows, *[payment("hot-retry", 1, 2, 1)] * 500, *retry_rows]
    )

    candidates = _find_conflict_candidates(payments, ["event_time", "amount", "status"])

    assert candidates.filter("event_id LIKE 'p-%'").count() < len(retry_rows) / 10
    assert (
        max(
            len(partition)
            for partition in candidates.filter("event_id = 'hot'").rdd.glom().collect()
        )
        < len(hot_key_rows) / 2
    )
    assert collect_rows(conflicting_duplicates(payments)) == [
        ("m-a", "hot", 1_000, 7, 1_000, 1, 1, 1_000)
    ]
