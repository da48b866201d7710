"""Test that sketches and samples stay within their documented error bounds."""

import math

import pytest

from paytally import event_audit
from paytally.analytics.controls import sample_audit_decisions
from paytally.operators.bloom import build_bloom_filter, probe_bloom_filter
from paytally.plans import reports
from paytally.sources.tables import read_table
from tests.helpers import collect_rows, sql_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = "SELECT list(delay_seconds ORDER BY delay_seconds) FROM audit GROUP BY date_trunc('hour', arrival_time)"
    hourly_delays = sql_rows(data_dir, f"{exact_sql} ORDER BY min(arrival_time)")
    approx_rows = collect_rows(reports.approx_delay_quantiles(spark, data_dir))

    for (delays,), (_, delivery_count, *estimates) in zip(
        hourly_delays, approx_rows, strict=True
    ):
        assert delivery_count == len(delays)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * delivery_count), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * delivery_count), delivery_count
            )
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    daily_keys = sorted(
        sql_rows(
            data_dir,
            "SELECT arrival_time::DATE, list([merchant_id, event_id]) FROM audit GROUP BY 1",
        )
    )
    approx_rows = collect_rows(reports.approx_distinct_payments(spark, data_dir))

    cumulative_keys: set[tuple] = set()
    for (day, deliveries), row in zip(daily_keys, approx_rows, strict=True):
        distinct_keys = set(map(tuple, deliveries))
        cumulative_keys |= distinct_keys
        exact_counts = (
            len(distinct_keys),
            len({merchant for merchant, _ in distinct_keys}),
            len(cumulative_keys),
        )
        assert row[:2] == (day, len(deliveries))
        assert row[2:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_hot_merchants_have_at_least_one_percent_of_rows(spark, data_dir):
    counts = sql_rows(
        data_dir,
        "SELECT merchant_id, count(*) FROM payments WHERE merchant_id IS NOT NULL GROUP BY 1",
    )
    total = sum(row_count for _, row_count in counts)

    expected = sorted(
        (merchant, row_count, total)
        for merchant, row_count in counts
        if row_count * 100 >= total
    )
    assert collect_rows(reports.approx_hot_merchants(spark, data_dir)) == expected


def test_seen_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    keys_sql = "SELECT merchant_id, event_id FROM valid_rows WHERE origin = '{}'"
    seen_keys, incoming_keys = (
        set(sql_rows(data_dir, keys_sql.format(origin)))
        for origin in ("log", "backfill")
    )
    probe_results = collect_rows(reports.approx_seen_screen(spark, data_dir))
    flagged_keys = {row[:2] for row in probe_results if row[2]}

    assert [row[:2] for row in probe_results] == sorted(incoming_keys)
    assert flagged_keys >= incoming_keys & seen_keys
    assert len(flagged_keys - seen_keys) <= 0.02 * len(incoming_keys - seen_keys) + 5


@pytest.mark.parametrize("stored", [0, 50_000])
def test_bloom_filter_meets_false_positive_rate_at_capacity(spark, stored):
    ids = spark.range(100_000).selectExpr(
        "id", "'m' AS merchant_id", "string(id) AS event_id"
    )
    bloom_filter = build_bloom_filter(ids.filter(f"id < {stored}"), expected_ids=stored)

    assert (
        stored
        <= probe_bloom_filter(ids, bloom_filter).filter("maybe_seen").count()
        <= stored * 1.005
    )


def test_audit_sample_is_stratified_by_reason_and_deterministic(spark, data_dir):
    payments = read_table(spark, data_dir, "payments")
    decisions = collect_rows(
        event_audit(payments), "seq", "merchant_id", "event_id", "reason"
    )
    sample = collect_rows(sample_audit_decisions(payments))

    assert sample == collect_rows(sample_audit_decisions(payments.repartition(5)))
    for reason in {row[3] for row in decisions}:
        population = [row for row in decisions if row[3] == reason]
        sampled_rows = [row for row in sample if row[3] == reason]
        assert len(sampled_rows) == len(set(sampled_rows)) == min(200, len(population))
        assert set(sampled_rows) <= {(*row, len(population)) for row in population}
        if len(population) > 200:
            assert (
                70
                <= sum(
                    row[:4] < population[len(population) // 2] for row in sampled_rows
                )
                <= 130
            )
