"""Exact top-k search by dot product over an inverted index that stores the maximum weight per posting list block.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", SIGIR 2011. Here a block is a row range
shared by all posting lists, so the per-term maxima sum to an upper bound for the whole block. Blocks are scored in
descending order of that bound until no remaining block can reach the k-th score.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

BLOCK_ROWS = 32


class SparseVector(NamedTuple):
    """Term ids in ascending order and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class TopKResult(NamedTuple):
    """The input row indices of the top-k vectors, their scores, and the number of blocks scored."""

    rows: np.ndarray
    scores: np.ndarray
    blocks_scored: int


class BlockMaxIndex:
    """An inverted index of sparse vectors, clustered by their highest-weighted term to keep block bounds tight."""

    def __init__(
        self, vectors: Sequence[SparseVector], block_rows: int = BLOCK_ROWS
    ) -> None:
        def get_top_term(row: int) -> tuple[int, float]:
            terms, weights = vectors[row]
            return terms[weights.argmax()], weights.max()

        sorted_rows = sorted(
            (row for row, vector in enumerate(vectors) if len(vector.terms)),
            key=get_top_term,
        )
        terms = np.concatenate(
            [np.empty(0, int), *(vectors[row].terms for row in sorted_rows)]
        )
        weights = np.concatenate(
            [np.empty(0), *(vectors[row].weights for row in sorted_rows)]
        )
        positions = np.repeat(
            np.arange(len(sorted_rows)),
            [len(vectors[row].terms) for row in sorted_rows],
        )
        term_order = np.argsort(terms, kind="stable")
        terms, blocks = terms[term_order], positions[term_order] // block_rows

        self.blocks = -(-len(sorted_rows) // block_rows)
        self._rows = np.array(sorted_rows, int)[positions[term_order]]
        self._weights = weights[term_order]
        # A segment is the slice of one term's posting list that falls in one block.
        starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._segment_starts = np.append(starts, len(terms))
        self._segment_terms = terms[starts]
        self._segment_blocks = blocks[starts]
        self._segment_maxima = np.maximum.reduceat(self._weights, starts)

    def search(self, query: SparseVector, k: int) -> TopKResult:
        """Return the top `k` vectors by positive dot product with `query`, best first. Ties go to the lower row."""
        starts, ends = (
            np.searchsorted(self._segment_terms, query.terms, side)
            for side in ("left", "right")
        )
        segments = _concat_ranges(starts, ends)
        query_weights = np.repeat(query.weights, ends - starts)
        blocks = self._segment_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._segment_maxima[segments], self.blocks
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        rows = np.empty(0, int)
        scores = np.empty(0)
        blocks_scored = 0
        while len(pending_blocks):
            # Double the batch size each iteration, so there are few iterations even when little can be pruned.
            batch = pending_blocks[: blocks_scored + 1]
            pending_blocks = pending_blocks[blocks_scored + 1 :]
            in_batch = np.isin(blocks, batch)
            starts = self._segment_starts[segments[in_batch]]
            ends = self._segment_starts[segments[in_batch] + 1]
            postings = _concat_ranges(starts, ends)
            candidates, inverse = np.unique(self._rows[postings], return_inverse=True)
            products = np.bincount(
                inverse,
                np.repeat(query_weights[in_batch], ends - starts)
                * self._weights[postings],
            )
            rows = np.append(rows, candidates)
            scores = np.append(scores, products)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            blocks_scored = blocks_scored + len(batch)
            if len(top_k) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return TopKResult(rows, scores, blocks_scored)


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges from each of `starts` to the matching element of `ends`."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
