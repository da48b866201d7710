"""Cluster merchants by event delay profile, to find those that need a different allowed lateness."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.reuse import reusable
from paytally.operators.timing import flag_payments
from paytally.policy import DEFAULT_POLICY, WindowPolicy
from paytally.storage import materialize

SHARE_COLUMNS = ("on_time_share", "late_share", "too_late_share")

Point = tuple[float, ...]


def compute_delay_profiles(
    payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY, min_rows: int = 20
) -> DataFrame:
    """Compute the share of each merchant's deliveries that arrived on time, late and too late."""
    late, too_late = F.col("late"), F.col("too_late")
    share_conditions = zip(SHARE_COLUMNS, (~late, late & ~too_late, too_late))
    profiles = (
        flag_payments(payments, policy)
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("deliveries"),
            *(
                F.avg(condition.cast("int")).alias(name)
                for name, condition in share_conditions
            ),
        )
    )
    return profiles.filter(F.col("deliveries") >= min_rows).drop("deliveries")


def cluster_profiles(profiles: DataFrame, tolerance: float = 0.004) -> DataFrame:
    """Add `cluster_no` (0 to 2) using k-means, iterating until no centroid moves by more than `tolerance`.

    The initial centroids are the 100% on-time, 100% late and 100% too-late profiles. Unlike MLlib's random
    initialization, this is deterministic and never gives worse clusters than grouping by the largest share.
    """
    profiles = materialize(profiles)
    centroids: list[Point] = [(1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0)]
    while True:
        assigned = profiles.withColumn("nearest", _nearest_centroid(centroids)).select(
            *profiles.columns, "nearest.*"
        )
        new_centroids = _update_centroids(assigned, centroids)
        if max(map(math.dist, centroids, new_centroids)) <= tolerance:
            return assigned.drop("distance")
        centroids = new_centroids


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `cluster_no`."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {mean}D, 2)" for name, mean in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return F.least(
        *(
            F.expr(f"struct({sql} AS distance, {cluster_no} AS cluster_no)")
            for cluster_no, sql in enumerate(distance_exprs)
        )
    )


@reusable
def _cluster_aggregates() -> tuple[Column, ...]:
    return (
        F.struct(*map(F.avg, SHARE_COLUMNS)).alias("mean"),
        F.max(F.struct("distance", *SHARE_COLUMNS)).alias("farthest"),
        (F.min(F.struct(*SHARE_COLUMNS)) < F.max(F.struct(*SHARE_COLUMNS))).alias(
            "divisible"
        ),
    )


def _update_centroids(assigned: DataFrame, centroids: list[Point]) -> list[Point]:
    """Move each centroid to its cluster's mean. Reseed an empty cluster at the merchant farthest from its centroid."""
    clusters = assigned.groupBy("cluster_no").agg(*_cluster_aggregates()).collect()
    means = {cluster.cluster_no: tuple(cluster.mean) for cluster in clusters}
    outliers = sorted(
        (tuple(cluster.farthest) for cluster in clusters if cluster.divisible),
        reverse=True,
    )
    empty_clusters = (
        cluster_no for cluster_no in range(len(centroids)) if cluster_no not in means
    )
    reseeded = {
        cluster_no: outlier[1:] for cluster_no, outlier in zip(empty_clusters, outliers)
    }
    return [
        (means | reseeded).get(cluster_no, centroid)
        for cluster_no, centroid in enumerate(centroids)
    ]
