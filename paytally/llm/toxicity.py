"""Score toxicity with a k-nearest-neighbour classifier, using exact TF-IDF cosine similarity to labelled examples.

The examples are a bounded sample, so their index is broadcast and the corpus is never shuffled. Term counts are
computed once for the whole corpus and reused for both the document frequencies and the scores.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.block_max import BlockMaxIndex, SparseVector
from paytally.llm.documents import doc_id, valid_utf8_text
from paytally.llm.tasks import Columns, map_batches
from paytally.llm.toxic_terms import count_terms, select_terms
from paytally.storage import materialize

MAX_EXAMPLES = 20_000
NUM_NEIGHBOURS = 15
# Prior weight for the clean class, so that a few distant toxic neighbours do not count as a unanimous vote.
_VOTE_SMOOTHING = 0.25
_NEWTON_STEPS = 50
_L2_PENALTY = 1e-3

_SCORE_SCHEMA = (
    "doc_id long, score double, terms array<string>, "
    "evidence array<struct<doc_id: long, similarity: double, toxic: boolean>>"
)


class KnnClassifier:
    """A k-NN classifier over indexed examples, with Platt scaling to convert the weighted vote into a probability.

    The calibration is fitted on each example's leave-one-out vote. See Platt, "Probabilistic Outputs for Support
    Vector Machines", 1999.
    """

    def __init__(self, examples: pa.Table, idf: np.ndarray, neighbours: int) -> None:
        self._rarity, self._neighbours = idf, neighbours
        self._ids = examples["doc_id"].to_numpy()
        self._toxic = np.array(examples["toxic"].to_pylist(), bool)
        vectors = list(
            map(
                self.vector,
                examples["terms"].to_pylist(),
                examples["counts"].to_pylist(),
            )
        )
        self._index = BlockMaxIndex(vectors)
        vote_shares = [
            self._share_among_others(row, vector) for row, vector in enumerate(vectors)
        ]
        self._slope, self._intercept = _fit_logistic(np.array(vote_shares), self._toxic)

    def vector(self, terms: Sequence[int], counts: Sequence[int]) -> SparseVector:
        """Convert term counts to an L2-normalized TF-IDF vector with sublinear term frequency."""
        terms = np.array(terms, int)
        weights = (1 + np.log(counts)) * self._rarity[terms]
        return SparseVector(terms, weights / np.linalg.norm(weights))

    def assess(
        self, terms: Sequence[int], counts: Sequence[int]
    ) -> tuple[float, list[tuple[int, float, bool]]]:
        """Return the toxicity probability, and the id, cosine similarity and label of each neighbour."""
        rows, similarities, _ = self._index.search(
            self.vector(terms, counts), self._neighbours
        )
        score = _sigmoid(
            self._slope * self._toxic_share(rows, similarities) + self._intercept
        )
        return float(score), list(
            zip(
                self._ids[rows].tolist(),
                similarities.tolist(),
                self._toxic[rows].tolist(),
            )
        )

    def _toxic_share(self, rows: np.ndarray, similarities: np.ndarray) -> float:
        votes = similarities**2
        return votes[self._toxic[rows]].sum() / (votes.sum() + _VOTE_SMOOTHING)

    def _share_among_others(self, row: int, vector: SparseVector) -> float:
        if not len(vector.terms):
            return 0.0
        rows, similarities, _ = self._index.search(vector, self._neighbours + 1)
        other_indices = np.flatnonzero(rows != row)[: self._neighbours]
        return self._toxic_share(rows[other_indices], similarities[other_indices])


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    vocabulary: Sequence[str] | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score`, matched `terms` and nearest examples (`evidence`).

    `labels` provides a `toxic` flag for a subset of `docs`, keyed by `doc_id`. Up to `max_examples` of these are sampled
    by hash as training examples. The features are the terms in `vocabulary`, or by default those selected from the
    examples. The nearest `neighbours` examples vote, weighted by squared cosine similarity, with ties broken by the
    smaller id. Identical texts get identical scores, and texts are never truncated.

    The output has one row per input row, including duplicate rows and null ids. A text with no matching terms, such as
    a null or empty one, gets no evidence and the score of a unanimous clean vote. Labels containing a null are ignored.
    Examples are deduplicated by id and by text, and are toxic if any of their labels is. If there are no toxic examples,
    every score is 0. Other columns are ignored, and empty input gives empty output.
    """
    if min(neighbours, max_examples) < 1:
        raise ValueError("neighbours and max_examples must be at least 1")
    texts = docs.select(doc_id(), valid_utf8_text())
    examples = materialize(_sample_examples(texts, labels, max_examples))
    vocabulary = (
        select_terms(examples) if vocabulary is None else sorted(set(vocabulary))
    )
    term_counts = materialize(_with_term_counts(texts, vocabulary))
    example_term_counts = (
        _with_term_counts(examples, vocabulary).toArrow().sort_by("doc_id")
    )
    classifier = KnnClassifier(
        example_term_counts, _rarity(term_counts, len(vocabulary)), neighbours
    )
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        cached_assess = lru_cache(maxsize=None)(broadcast_classifier.value.assess)
        terms, counts = (
            list(map(tuple, batch[name].to_pylist())) for name in ("terms", "counts")
        )
        scores, evidence = zip(*map(cached_assess, terms, counts))
        return (
            batch["doc_id"],
            scores,
            [[vocabulary[term] for term in doc_terms] for doc_terms in terms],
            evidence,
        )

    return map_batches(term_counts, score_batch, _SCORE_SCHEMA)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(doc_id(), F.col("toxic").cast("boolean")).dropna()
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    unique_by_id = (
        texts.join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    return unique_by_id.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )


def _with_term_counts(texts: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Replace the `text` column with `terms` and `counts`."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return *batch.drop_columns("text").columns, *count_terms(
            batch["text"], vocabulary
        )

    return map_batches(
        texts,
        count_batch,
        f"{texts.drop('text').schema.toDDL()}, terms array<int>, counts array<int>",
    )


def _rarity(term_counts: DataFrame, num_terms: int) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency (IDF) over all documents."""
    doc_frequencies = np.zeros(num_terms)
    for term, frequency in (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_frequencies[term] = frequency
    return 1 + np.log((1 + term_counts.count()) / (1 + doc_frequencies))


def _sigmoid(value: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(value / 2)) / 2


def _fit_logistic(vote_shares: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. Label smoothing keeps the slope finite on separable data."""
    if not is_toxic.any():
        return 0.0, -np.inf
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    features = np.column_stack((vote_shares, np.ones(len(vote_shares))))
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ coefficients)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _L2_PENALTY * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + _L2_PENALTY * coefficients
        )
    return tuple(coefficients)
