"""Compute chains of processing-time timers.

A window's first arrival starts a timer that fires after a fixed delay. The first arrival at or after the firing time
starts the next timer. Arrivals and delays are in microseconds, and the input has one row per window and `arrival`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.operators.running import max_before, min_before, with_running_aggregates
from paytally.operators.skew import join_lookup_table
from paytally.schemas import WINDOW_KEY
from paytally.storage import Materializer


def with_timer_start(
    arrivals_df: DataFrame, delay_micros: int, materializer: Materializer
) -> DataFrame:
    """Add `timer_start`, the arrival that started the row's active timer. Scales to windows of any size.

    Each timer depends on the previous one, which a window function cannot express. Instead, each arrival points to the
    first arrival at least `delay_micros` later. Timer starts are the nodes reachable from a window's first arrival,
    which pointer jumping finds in O(log n) joins. `materializer` truncates the lineage between iterations.
    """
    arrivals_df = materializer(arrivals_df)
    pointers_df = materializer(_find_next_timer_arrivals(arrivals_df, delay_micros))
    starts_df = materializer(
        arrivals_df.groupBy(*WINDOW_KEY)
        .agg(F.min("arrival").alias("arrival"))
        .select(_arrival_node("arrival"))
    )
    while not (
        new_starts_df := materializer(
            starts_df.join(pointers_df, "node").select(F.col("target").alias("node"))
        )
    ).isEmpty():
        starts_df = starts_df.union(new_starts_df)
        two_hop_df = join_lookup_table(
            pointers_df.toDF("origin", "node"), pointers_df, "node", spread_by="origin"
        )
        pointers_df = materializer(
            two_hop_df.select(F.col("origin").alias("node"), "target").dropna()
        )

    start_markers_df = starts_df.select("node.*", F.col("node.arrival").alias("mark"))
    marked_df = materializer(
        arrivals_df.join(start_markers_df, [*WINDOW_KEY, "arrival"], "left")
    )
    forward_filled_df = with_running_aggregates(
        marked_df, WINDOW_KEY, ["arrival"], earlier_mark=max_before("mark")
    )
    return forward_filled_df.select(
        *arrivals_df.columns, F.coalesce("mark", "earlier_mark").alias("timer_start")
    )


def _arrival_node(arrival_col: str) -> Column:
    return F.struct(*WINDOW_KEY, F.col(arrival_col).alias("arrival")).alias("node")


def _find_next_timer_arrivals(arrivals_df: DataFrame, delay_micros: int) -> DataFrame:
    """Map each arrival (`node`) to the first one at least `delay_micros` later (`target`), using a reverse scan."""
    arrival = F.col("arrival")
    candidates_df = arrivals_df.select(
        *WINDOW_KEY, (-arrival).alias("backwards"), "arrival"
    )
    probes_df = arrivals_df.select(
        *WINDOW_KEY,
        (-arrival - delay_micros).alias("backwards"),
        arrival.alias("origin"),
    )
    # Candidates have a null `origin`, so they sort before probes with the same timestamp.
    combined_df = candidates_df.unionByName(probes_df, allowMissingColumns=True)
    matched_df = with_running_aggregates(
        combined_df, WINDOW_KEY, ["backwards", "origin"], found=min_before("arrival")
    )
    return matched_df.dropna(subset=["origin", "found"]).select(
        _arrival_node("origin"), _arrival_node("found").alias("target")
    )
