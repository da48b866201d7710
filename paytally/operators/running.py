"""Running aggregates over skewed groups that may be too large for one task.

A window function sends an entire group to one task. `with_running_aggregates` first splits only the hot groups
into range partitions. The window runs within each partition, and a small table of subtotals supplies the aggregate
of the preceding partitions. Rows are shuffled once, and the result does not depend on the split points.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paytally.session import get_shuffle_partitions

# These two limits bound the collected sample and the broadcast subtotals regardless of input size.
MAX_PARTS = 16_384
SAMPLES_PER_PART = 32
# Range partitions are assigned to tasks by hash, so several per task are needed to balance the load.
PARTS_PER_TASK = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of `value`. `combine` merges two partial results, either of which may be null."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False

    def over(self, window: WindowSpec, value: Column | str) -> Column:
        """Aggregate `value` over the preceding rows of `window`, or over all its rows if `whole_group` is set."""
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def complete(self, within_partition: Column, across_partitions: Column) -> Column:
        """Merge the partition-local and cross-partition results. The latter is null if the group was not split."""
        if self.whole_group:
            return self.combine(
                F.coalesce(across_partitions, within_partition), F.lit(None)
            )
        return self.combine(within_partition, across_partitions)


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a sum over the group's preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Define a maximum over the group's preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: Column | str) -> RunningAggregate:
    """Define a minimum over the group's preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.min, F.least)


def group_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over all rows of the group."""
    return replace(sum_before(value), whole_group=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of `aggregates`, grouped by `keys` and sorted ascending by `order_by`.

    With no keys, the whole DataFrame is one group. The first `order_by` column must hold non-null integers
    with few ties within a group. `df` is scanned several times, so materialize or cache it first.
    """
    group_hash = F.xxhash64(F.lit(0), *keys)
    split_points = _sample_split_points(df, group_hash, F.col(order_by[0]))
    partitioned_df = df.withColumn("_group", group_hash).withColumns(
        _partition_columns(F.col(order_by[0]), split_points)
    )

    partition_window = Window.partitionBy(*keys, "_part").orderBy(*order_by)
    partial_df = partitioned_df.withColumns(
        {
            name: agg.over(partition_window, agg.value)
            for name, agg in aggregates.items()
        }
    )
    if split_points:
        partial_df = partial_df.withColumn(
            "_digest", F.when(F.col("_hot"), _group_hash(keys))
        )
        partial_df = partial_df.join(
            F.broadcast(_aggregate_across_parts(partitioned_df, keys, aggregates)),
            ["_digest", "_part"],
            "left",
        )
    else:
        partial_df = partial_df.withColumns(
            {f"_across_{name}": F.lit(None) for name in aggregates}
        )
    final_cols = (
        agg.complete(F.col(name), F.col(f"_across_{name}")).alias(name)
        for name, agg in aggregates.items()
    )
    return partial_df.select(*df.columns, *final_cols)


def _sample_split_points(
    df: DataFrame, group_hash: Column, sort_key: Column
) -> list[tuple[int, int]]:
    """Return sorted (group hash, sort key) points that split each hot group into roughly equal partitions."""
    num_partitions = min(
        PARTS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_PARTS
    )
    fraction = min(1.0, num_partitions * SAMPLES_PER_PART / max(df.count(), 1))
    sample = sorted(
        map(tuple, df.select(group_hash, sort_key).sample(fraction, seed=0).collect())
    )
    samples_by_group = (
        list(points) for _, points in groupby(sample, key=itemgetter(0))
    )
    return [
        point
        for points in samples_by_group
        for point in points[SAMPLES_PER_PART::SAMPLES_PER_PART]
    ]


def _partition_columns(
    sort_key: Column, split_points: list[tuple[int, int]]
) -> dict[str, Column]:
    """Build the `_hot` flag and `_part` index. For hot groups, binary search counts the split points up to the row."""
    if not split_points:
        return {"_part": F.lit(0)}
    group_hash = F.col("_group")
    split_groups, split_keys = (
        F.expr(f"array({_sql_bigint_list(values)})") for values in zip(*split_points)
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        next_index = index + stride
        split_group = F.try_element_at(split_groups, next_index)
        split_key = F.try_element_at(split_keys, next_index)
        is_at_or_before_row = (split_group < group_hash) | (
            (split_group == group_hash) & (split_key <= sort_key)
        )
        return F.when(is_at_or_before_row, next_index).otherwise(index)

    strides = F.lit([2**bit for bit in reversed(range(len(split_points).bit_length()))])
    is_hot = F.expr(f"_group IN ({_sql_bigint_list(dict(split_points).keys())})")
    return {
        "_part": F.when(
            is_hot, F.aggregate(strides, F.lit(0), binary_search_step)
        ).otherwise(0),
        "_hot": is_hot,
    }


def _sql_bigint_list(values: Iterable[int]) -> str:
    """Format BIGINT literals as one SQL string, since building thousands of Column objects takes seconds."""
    return ", ".join(f"{value}L" for value in values)


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash the group keys to a fixed-width 128-bit broadcast join key, since the raw keys can be any length."""
    hash_inputs = *keys, *map(F.isnull, keys)
    return F.struct(*(F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)))


def _aggregate_across_parts(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Apply `aggregates` to each hot group's partition subtotals, returning at most two rows per split point."""
    subtotals_df = (
        partitioned_df.filter("_hot")
        .groupBy(*keys, "_part")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    group_window = Window.partitionBy(*keys).orderBy("_part")
    return subtotals_df.select(
        _group_hash(keys).alias("_digest"),
        "_part",
        *(
            agg.over(group_window, name).alias(f"_across_{name}")
            for name, agg in aggregates.items()
        ),
    )
