from random import Random

import numpy as np
import pytest

from paytally.llm import queries
from paytally.llm.minhash import SimilarityConfig, compute_intersection_sizes
from paytally.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.brute_force import near_duplicate_components
from tests.llm.helpers import make_documents_df, random_text, with_conflicting_columns


def components_by_id(groups):
    groups = groups.collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in groups)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in groups}


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_minhash_signatures_estimate_jaccard_similarity():
    words = random_text(1, 1004).split()
    estimates = []
    for seed in range(20):
        config = SimilarityConfig(seed=seed)
        left, right = (
            config.shingles(" ".join(part).encode())
            for part in (words[:804], words[200:])
        )
        estimates.append(np.mean(config.signature(left) == config.signature(right)))

    assert np.mean(estimates) == pytest.approx(0.6, abs=0.03)


def test_intersection_sizes_match_python_sets():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(rng.integers(0, 20_000, size)).astype(np.uint64)
        for size in (1, 50, 9_000, 15_000, 15_000)
    ]

    assert compute_intersection_sizes(sets).tolist() == [
        [len(set(left) & set(right)) for right in sets] for left in sets
    ]


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    words = random_text(1, 400).split()
    texts = {
        9: " ".join(words[:104]),
        8: " ".join(words[:89]),
        7: " ".join(words[:77]),
        6: " ".join(words[200:304]),
        5: " ".join(words[200:288]),
        10: "Two WORDS",
        11: "two\t\nwords ",
        12: "É",
        13: "é",
        14: None,
        15: " ",
        16: " ",
    }

    groups = components_by_id(
        find_near_duplicate_groups(
            make_documents_df(spark, texts), SimilarityConfig(percent=85)
        )
    )

    assert groups == {
        **{9: (100, 7), 8: (85, 7), 7: (73, 7), 6: (100, 6), 5: (84, 5)},
        **{
            10: (1, 10),
            11: (1, 10),
            12: (1, 12),
            13: (1, 13),
            14: (0, 14),
            15: (0, 15),
            16: (0, 16),
        },
    }


def test_large_sparse_cluster_loses_no_edges_across_tiles(spark):
    rng, original = Random(0), random_text(0, 200)
    texts = [original] * 40 + [
        apply_random_edits(original, rng.randint(1, 9), rng) for _ in range(150)
    ]
    texts += [
        apply_random_edits(rng.choice(texts), rng.randint(1, 3), rng)
        for _ in range(150)
    ]
    texts += [
        f"{random_text(1, 60)} {random_text(seed, rng.randint(1, 30))}"
        for seed in range(2, 60)
    ]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))

    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(percent=85), block_nodes=24
    )

    assert components_by_id(groups_df) == near_duplicate_components(texts, 85)


def test_sample_components_match_brute_force(spark, sample_dir, sample_texts):
    assert components_by_id(
        queries.near_duplicates(spark, sample_dir)
    ) == near_duplicate_components(sample_texts, 85)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = random_text(9, 100_000)
    unique_rows = [
        (1, random_text(1)),
        (1, random_text(2)),
        (None, random_text(3)),
        (4, None),
        (5, ""),
        (6, long_text),
    ]
    duplicate_rows = [
        (1, random_text(1)),
        (None, random_text(1)),
        (2, random_text(2) + " more"),
        (7, long_text + " more"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, unique_rows + duplicate_rows)
    )

    deduplicated = drop_near_duplicates(docs_df).collect()

    assert sorted(deduplicated, key=repr) == sorted(
        docs_df.collect()[: len(unique_rows)], key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
