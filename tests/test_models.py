"""Test that the models outperform simple baselines on held-out days and have no target leakage."""

from datetime import date

import numpy as np
import pytest

from paytally.models.clusters import SHARE_COLUMNS, cluster_profiles
from paytally.models.forecast import forecast_hourly_volume
from paytally.models.late_arrival import score_late_arrivals
from paytally.models.nowcast import nowcast_final_totals
from paytally.plans import predictions
from paytally.sources.tables import read_table
from tests.helpers import payment, make_payments_df, collect_rows, sql_rows

DAY = 86_400
NEXT_DAY = date(2026, 7, 25)
HISTORY = [
    payment("on-time", 1, 2, 100),
    payment("late", 1, 70, 50),
    payment("too-late", 1, 500, 1),
    payment("on-time", 1, 2, 9, merchant="m-b"),
]


def mean_squared_error(predicted, actual) -> float:
    return float(
        np.mean((np.array(predicted, dtype=float) - np.array(actual, dtype=float)) ** 2)
    )


def distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's distance to its assigned centroid and to the nearest centroid."""
    clusters, cluster_indices = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in clusters]
    )
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    return distances[np.arange(len(points)), cluster_indices], distances.min(axis=1)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_clusters_converge_and_beat_largest_share_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    merchants = collect_rows(predictions.merchant_delay_clusters(spark, data_dir))
    points = np.array([row[1:4] for row in merchants])
    labels = np.array([row[4] for row in merchants])
    shares_sql = (
        "avg((NOT late)::INT), avg((late AND NOT too_late)::INT), avg(too_late::INT)"
    )
    expected = sorted(
        sql_rows(
            data_dir,
            f"SELECT merchant_id, {shares_sql} FROM audit GROUP BY 1 HAVING count(*) >= 20",
        )
    )

    assigned_distances, nearest_distances = distances_to_centroids(points, labels)
    assert [row[0] for row in merchants] == [row[0] for row in expected]
    assert np.allclose(points, [row[1:] for row in expected])
    assert set(labels) == {0, 1, 2}
    assert (assigned_distances - nearest_distances).max() <= 0.01
    assert (assigned_distances**2).sum() <= (
        distances_to_centroids(points, points.argmax(axis=1))[0] ** 2
    ).sum()


@pytest.mark.parametrize("merchants", [0, 4])
def test_identical_merchants_share_one_cluster(spark, merchants):
    share_exprs = (
        f"{value}D AS {name}" for name, value in zip(SHARE_COLUMNS, (0.1, 0.7, 0.2))
    )
    profiles = spark.range(merchants).selectExpr(
        "string(id) AS merchant_id", *share_exprs
    )

    assert collect_rows(cluster_profiles(profiles), "cluster_no") == [(1,)] * merchants


def test_late_arrival_scores_beat_smoothed_merchant_rates(spark, sample_dir):
    deduplicated_sql = "FROM audit WHERE NOT duplicate AND event_time {} '2025-03-08'"
    counts_sql = "SELECT merchant_id, count_if(too_late)::INT, count(*)"
    history = sql_rows(
        sample_dir, f"{counts_sql} {deduplicated_sql.format('<')} GROUP BY 1"
    )
    global_rate = sum(late_count for _, late_count, _ in history) / sum(
        row_count for _, _, row_count in history
    )
    smoothed_rates = {
        merchant: (late_count + 20 * global_rate) / (row_count + 20)
        for merchant, late_count, row_count in history
    }
    held_out = sorted(
        sql_rows(
            sample_dir,
            f"SELECT merchant_id, event_id, too_late {deduplicated_sql.format('>=')}",
        )
    )

    scored = collect_rows(predictions.late_arrival_model(spark, sample_dir))
    merchants, _, labels, probabilities = zip(*scored)

    assert [row[:3] for row in scored] == held_out
    assert 0 <= min(probabilities) <= max(probabilities) <= 1
    baseline = [smoothed_rates.get(merchant, global_rate) for merchant in merchants]
    assert mean_squared_error(probabilities, labels) < mean_squared_error(
        baseline, labels
    )


def test_nowcast_beats_total_at_close_baseline(spark, sample_dir):
    held_out = sql_rows(
        sample_dir,
        """
        SELECT (sum(amount) FILTER (NOT late))::BIGINT AS at_close, sum(amount)::BIGINT FROM audit
        WHERE accepted AND opens >= '2025-03-08'
        GROUP BY merchant_id, opens HAVING at_close IS NOT NULL ORDER BY merchant_id, opens
        """,
    )
    nowcast_rows = collect_rows(predictions.final_total_nowcast(spark, sample_dir))
    at_close, final, predicted = np.log1p(
        np.maximum([row[2:] for row in nowcast_rows], 0)
    ).T

    assert [row[2:4] for row in nowcast_rows] == held_out
    assert mean_squared_error(predicted, final) < 0.9 * mean_squared_error(
        at_close, final
    )


def test_forecast_beats_hour_of_day_mean_baseline(spark, sample_dir):
    counts = sql_rows(
        sample_dir,
        """
        SELECT merchant_id, hour(arrival_time),
               count(*) FILTER (arrival_time::DATE BETWEEN '2025-03-03' AND '2025-03-08') / 6,
               count(*) FILTER (arrival_time::DATE = '2025-03-09')
        FROM audit GROUP BY ALL
        """,
    )
    counts_by_key = {
        (merchant, hour): (mean, actual) for merchant, hour, mean, actual in counts
    }
    merchant_hours = [
        (merchant, hour)
        for merchant in sorted({row[0] for row in counts if row[2]})
        for hour in range(24)
    ]
    means, actual = zip(*(counts_by_key.get(key, (0, 0)) for key in merchant_hours))

    merchants, hours, deliveries, forecast = zip(
        *collect_rows(predictions.hourly_volume_forecast(spark, sample_dir))
    )

    assert [
        (merchant, start.hour) for merchant, start in zip(merchants, hours)
    ] == merchant_hours
    assert deliveries == actual
    assert min(forecast) >= 0
    assert mean_squared_error(forecast, actual) < mean_squared_error(means, actual)


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (score_late_arrivals, "probability"),
        (nowcast_final_totals, "predicted_total"),
        (forecast_hourly_volume, "forecast"),
    ],
)
def test_predictions_have_no_target_leakage(spark, model, prediction):
    def predict_with_arrival(second_arrival: int) -> list[float]:
        held_out = [
            payment("x", DAY, DAY + 1, 10),
            payment("y", DAY, second_arrival, 20),
        ]
        return [
            value
            for (value,) in collect_rows(
                model(make_payments_df(spark, HISTORY + held_out), NEXT_DAY), prediction
            )
        ]

    assert predict_with_arrival(DAY + 70) == pytest.approx(
        predict_with_arrival(3 * DAY)
    )


@pytest.mark.parametrize(
    ("model", "cases"),
    [
        (
            score_late_arrivals,
            "SELECT merchant_id FROM audit WHERE NOT duplicate AND event_time >= '2025-03-08'",
        ),
        (
            nowcast_final_totals,
            "SELECT merchant_id FROM audit WHERE accepted AND NOT late AND opens >= '2025-03-08' GROUP BY 1, opens",
        ),
        (
            forecast_hourly_volume,
            "SELECT merchant_id FROM audit, range(24) WHERE arrival_time::DATE = '2025-03-07' GROUP BY 1, range",
        ),
    ],
    ids=["late-arrival", "nowcast", "forecast"],
)
def test_every_edge_case_gets_one_finite_prediction(spark, odd_dir, model, cases):
    predicted = collect_rows(
        model(read_table(spark, odd_dir, "payments"), date(2025, 3, 8))
    )

    assert [row[:1] for row in predicted] == sorted(sql_rows(odd_dir, cases)) != []
    assert all(0 <= row[-1] < np.inf for row in predicted)


def test_predicts_no_late_arrivals_without_training_data(spark):
    payments = make_payments_df(spark, [payment("x", DAY, DAY + 1, 10)])

    assert collect_rows(score_late_arrivals(payments, NEXT_DAY), "probability") == [
        (0.0,)
    ]
    assert collect_rows(
        nowcast_final_totals(payments, NEXT_DAY), "predicted_total"
    ) == [(pytest.approx(10),)]
