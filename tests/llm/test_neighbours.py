import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from paytally.llm import queries
from paytally.llm.neighbours import (
    build_index,
    choose_pruning_factor,
    measure_recall,
    search_index,
)
from paytally.llm.vantage_tree import TopKSearch, VantageTree
from tests.llm.helpers import with_conflicting_columns


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def exact_neighbours(vectors, query_ids, k):
    """Return each query's top k as (query_id, rank, vec_id) by brute force. A vector's ID is its row index."""
    neighbours = set()
    for query_id in query_ids:
        nearest = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        neighbours |= {
            (query_id, rank, vec_id)
            for rank, vec_id in enumerate(nearest[nearest != query_id][:k].tolist(), 1)
        }
    return neighbours


def recall(rows, expected):
    return len(
        {(row[0], row[2]) for row in rows}
        & {(query_id, vec_id) for query_id, _, vec_id in expected}
    ) / len(expected)


def test_pruning_factor_one_is_exact_and_larger_factor_reduces_comparisons():
    vectors = np.random.default_rng(0).normal(size=(4000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = VantageTree.build(np.arange(4000), vectors, 16)
    query_ids = np.arange(100)

    exact, approximate = (
        TopKSearch(tree, query_ids, vectors[query_ids], 5, factor) for factor in (1, 3)
    )
    pairs = set(zip(*exact.run()[:2]))
    _ = approximate.run()

    assert pairs == {
        (query_id, vec_id)
        for query_id, _, vec_id in exact_neighbours(vectors, query_ids, 5)
    }
    assert approximate.compared < exact.compared / 2 < 100 * 4000 / 8


def test_pruning_factor_one_is_exact_across_shards_and_blocks_with_duplicate_vectors(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 6)) * rng.uniform(0.1, 10, (900, 1))
    vectors[::3] = 3 * vectors[1]
    vectors_df = table(spark, enumerate(vectors.tolist()))

    index = build_index(vectors_df, shard_rows=250, leaf_rows=4)
    results = search_index(
        index, vectors_df.filter("vec_id % 10 = 0"), 7, block_rows=40
    ).collect()

    assert {tuple(row[:3]) for row in results} == exact_neighbours(
        vectors, range(0, 900, 10), 7
    )
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12)
        for row in results
    )


def test_tuned_pruning_factor_meets_recall_target_that_fixed_factor_misses(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 8))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, leaf_rows=32)
    queries_df = vectors_df.filter("vec_id % 10 = 0")

    results = search_index(
        index, queries_df, 10, choose_pruning_factor(index, queries_df, 10)
    ).collect()

    assert recall(results, exact_neighbours(vectors, range(0, 6000, 10), 10)) >= 0.9
    assert measure_recall(index, queries_df, 10, [5.0])[5.0] < 0.9


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (1, [9.0, 9.0]),
        (2, [-1.0, 0.0]),
        (3, [2.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])])
    )

    results_df = search_index(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )

    assert sorted(map(tuple, results_df.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 2, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    index = build_index(empty_df)

    assert search_index(
        index, empty_df, 5, choose_pruning_factor(index, empty_df, 5)
    ).isEmpty()


def test_sample_recall_against_brute_force(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    expected = exact_neighbours(vectors, range(0, len(vectors), 20), 20)

    results = queries.nearest_embeddings(spark, sample_dir).collect()

    assert len(results) == len(expected)
    assert recall(results, expected) >= 0.95
