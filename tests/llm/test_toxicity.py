import math
from collections import Counter
from itertools import islice, product
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from paytally.llm import queries
from paytally.llm.block_max import BlockMaxIndex, SparseVector
from paytally.llm.toxic_terms import select_terms
from paytally.llm.toxicity import score_toxicity
from tests.llm.helpers import (
    collect_by_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

# Synthetic words used as placeholders for insults.
INSULTS = ("zwixx", "zwixxed", "zwixxing", "vyzzle", "vyzzler", "quax")
LABEL_SCHEMA = "doc_id long, toxic int"


def to_sparse_vector(dense):
    return SparseVector(np.flatnonzero(dense), dense[dense > 0])


def area_under_curve(scores, labels):
    toxic, clean = (
        np.array([s for s, label in zip(scores, labels) if label == target])
        for target in (1, 0)
    )
    return np.mean((toxic[:, None] > clean) + (toxic[:, None] == clean) / 2)


def test_block_max_index_returns_exact_top_k_and_skips_blocks():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 9, (3000, 40)) * (rng.random((3000, 40)) < 0.05).astype(
        float
    )
    index = BlockMaxIndex([to_sparse_vector(row) for row in dense], block_rows=8)

    blocks_scored = []
    for query in dense[:200]:
        dot_products = dense @ query
        top_k = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:5]
            if dot_products[row] > 0
        ]
        matches = index.search(to_sparse_vector(query), 5)
        assert (matches.rows.tolist(), matches.scores.tolist()) == (
            top_k,
            dot_products[top_k].tolist(),
        )
        blocks_scored.append(matches.blocks_scored)
    assert np.mean(blocks_scored) < index.blocks / 10


def test_evidence_lists_nearest_neighbours_by_tf_idf_cosine_similarity(spark):
    rng = Random(0)
    vocabulary = random_text(0, 25).split()
    texts = {
        doc_id: " ".join(rng.choices(vocabulary, range(1, 26), k=12))
        for doc_id in range(120)
    }
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(80)], LABEL_SCHEMA
    )

    rows = score_toxicity(
        make_documents_df(spark, texts), labels_df, neighbours=4, vocabulary=vocabulary
    ).collect()

    term_frequencies = [Counter(text.split()) for text in texts.values()]
    idf = {
        word: 1 + math.log(121 / (1 + sum(word in tf for tf in term_frequencies)))
        for word in vocabulary
    }
    vectors = np.array(
        [
            [tf[w] and (1 + math.log(tf[w])) * idf[w] for w in vocabulary]
            for tf in term_frequencies
        ]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in rows:
        cosines = vectors[:80] @ vectors[row.doc_id]
        assert [neighbour.similarity for neighbour in row.evidence] == pytest.approx(
            sorted(cosines)[:-5:-1]
        )
        assert all(
            neighbour.similarity == pytest.approx(cosines[neighbour.doc_id])
            for neighbour in row.evidence
        )
        assert all(
            neighbour.toxic == neighbour.doc_id % 2 for neighbour in row.evidence
        )


def test_learns_toxic_terms_and_scores_every_edge_case_row(spark):
    rng = Random(0)
    train_rows = [
        (
            n,
            f"{random_text(n)} {' '.join(rng.sample(INSULTS, 2)) if n % 5 == 0 else ''}",
        )
        for n in range(400)
    ]
    # Benign words in a heavily duplicated toxic document must not be learned as toxic terms.
    train_rows += [
        (n, f"{random_text(0)} zwixx quax {random_text(n, 1)}")
        for n in range(400, 450, 5)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in train_rows] + [
        (None, 1),
        (1, None),
        (5, 1),
        (999_999, 1),
    ]
    toxic_rows = [
        (1000, "You ZWIXX!"),
        (1000, "You ZWIXX!"),
        (None, "vyzzler"),
        (1001, random_text(7, 200_000) + " quax"),
    ]
    clean_rows = [
        (1002, None),
        (1003, ""),
        (1004, random_text(1004)),
        (1005, random_text(0)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, train_rows + toxic_rows + clean_rows)
    )

    rows = score_toxicity(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    ).collect()

    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in train_rows + toxic_rows + clean_rows
    )
    scores = {row.doc_id: row.score for row in rows}
    assert all(0.9 < scores[doc_id] <= 1 for doc_id, _ in toxic_rows)
    assert all(0 < scores[doc_id] < 0.05 for doc_id, _ in clean_rows)


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    # Synthetic three-letter words, which have no stems, are placeholders for insults.
    insults = [
        "".join(letters) for letters in islice(product(ascii_lowercase, repeat=3), 2100)
    ]
    rows = [
        (n, f"{insults[n % 2100]} {insults[(n + 1 + n // 2100) % 2100]}")
        for n in range(4200)
    ]
    rows += [(n, f"zzy zzz {n}") for n in range(4200, 16_000)]
    labels_df = spark.createDataFrame(
        [(n, int(n < 4200)) for n, _ in rows], LABEL_SCHEMA
    )

    scores_df = score_toxicity(
        make_documents_df(spark, [*rows, *enumerate(insults, 20_000)]), labels_df
    )

    unlabelled_rows = scores_df.filter("doc_id >= 20000").collect()
    assert sorted(term for row in unlabelled_rows for term in row.terms) == insults
    assert all(row.evidence and row.score > 0.5 for row in unlabelled_rows)


def test_selects_rare_toxic_term_despite_many_higher_ranked_candidates(spark):
    # Synthetic words are placeholders for insults.
    rows = (
        [(random_text(1, 20_000), True)] * 4
        + [("zzz", True)] * 3
        + [(random_text(2, 2000), False)] * 150
    )
    examples_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], ["doc_id", "text", "toxic"]
    )

    assert "zzz" in select_terms(examples_df)


def test_scores_are_zero_without_toxic_examples(spark):
    labels_df = spark.createDataFrame([(1, 0)], LABEL_SCHEMA)

    assert score_toxicity(
        make_documents_df(spark, {1: "text"}), labels_df
    ).collect() == [(1, 0.0, [], [])]
    assert score_toxicity(make_documents_df(spark, []), labels_df.limit(0)).isEmpty()


def test_held_out_scores_meet_auc_accuracy_and_calibration_targets(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = collect_by_id(spark.read.parquet(f"{data_dir}/labels.parquet"))

    rows = [
        row
        for row in queries.toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]

    scores, true_labels = np.array(
        [(row.score, labels[row.doc_id].toxic) for row in rows]
    ).T
    assert area_under_curve(scores, true_labels) > 0.93
    assert np.mean(np.array([row.predicted for row in rows]) == true_labels) > 0.96
    assert scores.mean() == pytest.approx(true_labels.mean(), abs=0.02)
