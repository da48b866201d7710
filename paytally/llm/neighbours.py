"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors are spread evenly. The trees are built once and
materialized as a table. Queries are partitioned into blocks, each (block, shard) pair is searched in a task of bounded
size, and each query's results are merged across shards.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.llm.tasks import Columns, map_groups
from paytally.llm.vantage_tree import TopKSearch, VantageTree
from paytally.storage import materialize

# Each task holds one shard and one query block in memory, at 8 bytes per vector component.
ROWS_PER_SHARD = 16_384
QUERY_BLOCK_ROWS = 16_384
LEAF_SIZE = 128
PRUNING_FACTORS = (1.25, 1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0)
NUM_PROBE_QUERIES = 256
TARGET_RECALL = 0.97

_INDEX_SCHEMA = "dimension int, shard long, place long, vec_id long, vector array<double>, vantage long, radius double"


@dataclass(frozen=True)
class VectorIndex:
    """A materialized index with one row per vector, recording its position (`place`) in its shard's tree."""

    trees: DataFrame
    shards: int


def build_index(
    vectors: DataFrame, shard_rows: int = ROWS_PER_SHARD, leaf_rows: int = LEAF_SIZE
) -> VectorIndex:
    """Index every valid `embedding` by its `vec_id`.

    A row is skipped if its id is null, or if its vector is null, empty, all zeros, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the first vector in sort order. Other columns are ignored.
    """
    if min(shard_rows, leaf_rows) < 1:
        raise ValueError("shard_rows and leaf_rows must be at least 1")

    def build_shard(
        key: tuple[int, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        tree = VantageTree.build(
            *_to_ids_and_matrix(pa.concat_batches(list(batches))), leaf_rows
        )
        num_rows, dimension = tree.vectors.shape
        vector_array = pa.ListArray.from_arrays(
            np.arange(num_rows + 1, dtype=np.int32) * dimension, tree.vectors.ravel()
        )
        yield *([value] * num_rows for value in key), np.arange(
            num_rows
        ), tree.ids, vector_array, tree.vantages, tree.radii

    num_shards = vectors.count() // shard_rows + 1
    sharded = _prepare_valid_vectors(vectors).withColumn(
        "shard", _hash_partition_id(num_shards)
    )
    return VectorIndex(
        materialize(
            map_groups(
                sharded, ["dimension", "shard"], ["vec_id"], build_shard, _INDEX_SCHEMA
            )
        ),
        num_shards,
    )


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    factor: float = 1.0,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` nearest neighbours per query, as `query_id`, `rank` (starting at 1), `vec_id` and `score`.

    The score is the double-precision inner product of the original vectors, and ties go to the smaller id. With
    `factor` 1 the search is exact. Larger values prune more and may miss neighbours; see `choose_pruning_factor`.

    Queries are validated and deduplicated like indexed vectors. Each is compared only with vectors that have the same
    dimension and a different id. An empty index or query set produces no rows.
    """
    if min(k, factor, block_rows) < 1:
        raise ValueError("k, factor and block_rows must be at least 1")
    return _search_shards(
        index,
        _prepare_valid_vectors(queries),
        queries.count() // block_rows + 1,
        k,
        [factor],
    ).drop("factor")


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    factors: Sequence[float] = PRUNING_FACTORS,
    num_probes: int = NUM_PROBE_QUERIES,
) -> dict[float, float]:
    """Measure each pruning factor's recall against exact search, on up to `num_probes` queries sampled by hash."""
    probe_queries = materialize(
        _prepare_valid_vectors(queries)
        .orderBy(F.xxhash64(F.lit("probe"), "vec_id"))
        .limit(num_probes)
    )
    results = _search_shards(
        index,
        probe_queries,
        num_probes // QUERY_BLOCK_ROWS + 1,
        k,
        sorted({1.0, *factors}),
    )
    is_exact = F.min("factor").over(Window.partitionBy("query_id", "vec_id")) == 1
    hit_counts = dict(
        results.withColumn("is_exact", is_exact)
        .filter("is_exact")
        .groupBy("factor")
        .count()
        .collect()
    )
    return {
        factor: hit_counts.get(factor, 0) / hit_counts[1] if hit_counts else 1.0
        for factor in factors
    }


def choose_pruning_factor(
    index: VectorIndex, queries: DataFrame, k: int, min_recall: float = TARGET_RECALL
) -> float:
    """Return the largest of `PRUNING_FACTORS` whose measured recall is at least `min_recall`, or 1 if there is none.

    No single factor suits all data. Unit vectors spread across 64 dimensions tolerate a factor of about 5, while
    8-dimensional vectors with widely varying norms already lose a third of their neighbours at 2.
    """
    return max(
        [
            1.0,
            *(
                factor
                for factor, recall in measure_recall(index, queries, k).items()
                if recall >= min_recall
            ),
        ]
    )


def _search_shards(
    index: VectorIndex,
    queries: DataFrame,
    num_blocks: int,
    k: int,
    factors: Sequence[float],
) -> DataFrame:
    def search_shard(
        _: tuple[int, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        rows = pa.concat_batches(list(batches))
        query_rows = rows.filter(pc.is_null(rows["place"]))
        index_rows = rows.filter(pc.is_valid(rows["place"]))
        if query_rows.num_rows and index_rows.num_rows:
            tree = VantageTree(
                *_to_ids_and_matrix(index_rows),
                index_rows["vantage"].to_numpy(),
                index_rows["radius"].to_numpy(),
            )
            for factor in factors:
                query_ids, neighbour_ids, scores = TopKSearch(
                    tree, *_to_ids_and_matrix(query_rows), k, factor
                ).run()
                yield np.full(
                    len(neighbour_ids), float(factor)
                ), query_ids, neighbour_ids, scores

    replicated_queries = queries.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("shard", _explode_partition_ids(index.shards))
    search_input = index.trees.withColumn(
        "block", _explode_partition_ids(num_blocks)
    ).unionByName(replicated_queries, allowMissingColumns=True)
    schema = "factor double, query_id long, vec_id long, score double"
    results = map_groups(
        search_input, ["dimension", "shard", "block"], ["place"], search_shard, schema
    )
    rank = F.row_number().over(
        Window.partitionBy("factor", "query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select(
        "factor", "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _prepare_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are filtered out.
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimension", F.size("vector"))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _to_ids_and_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["vec_id"].to_numpy(), batch["vector"].flatten().to_numpy().reshape(
        batch.num_rows, -1
    )
