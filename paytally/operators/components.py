"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of iterations is
logarithmic in the longest path, and no task has to hold an entire component or neighbourhood.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.skew import with_group_aggregates
from paytally.storage import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` with its component's minimum node as `root`. Edges must satisfy `high` > `low`."""
    edges_df = materialize(edges_df.select("high", "low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    members_df = edges_df.select(
        F.col("high").alias("node"), F.col("low").alias("root")
    )
    return members_df.union(edges_df.select("low", "low").distinct())


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.select(
        F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
            "node", "is_high"
        )
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees_df.filter(F.col("is_high") & (F.col("degree") > 1)).isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    adjacency_df = edges_df.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )
    adjacency_df = with_group_aggregates(
        adjacency_df, ["node"], "neighbour", lowest=(F.min, "neighbour")
    )
    larger_neighbours_df = adjacency_df.filter(F.col("neighbour") > F.col("node"))
    return larger_neighbours_df.select(
        F.col("neighbour").alias("high"), F.least("node", "lowest").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_df = with_group_aggregates(edges_df, ["high"], "low", lowest=(F.min, "low"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()
