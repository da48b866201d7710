"""Byte-level prediction by partial matching (PPM), with escape method C, full exclusion and static counts.

See Cleary and Witten, "Data Compression Using Adaptive Coding and Partial String Matching", 1984, and Moffat,
"Implementing the PPM Data Compression Scheme", 1990. An n-gram is a byte and its preceding context, packed into one
integer with the last byte in the least significant position.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_ORDER = 6
_ALPHABET_SIZE = 256
_NGRAM_BATCH_SIZE = 4 * 1024 * 1024


class _TreeLevel(NamedTuple):
    """The nodes at one depth of a context tree, and the counts of the bytes that follow them."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    # The parent's total count for the bytes seen at this node. Escaping from the node excludes those bytes.
    counts_in_parent: np.ndarray


class ContextTree:
    """The counts of each byte after every context of up to `order` bytes.

    `ngram_counts` has a row of n-grams of `order` + 1 bytes and a row of their counts. For a subtree, it holds only the
    n-grams whose contexts end in certain `shared_depth` bytes, and `shared_counts` counts all n-grams of that length.
    The subtree encodes any n-gram with such a context exactly as the full tree does.
    """

    def __init__(
        self,
        ngram_counts: np.ndarray,
        order: int,
        shared_counts: np.ndarray | None = None,
        shared_depth: int = 0,
    ) -> None:
        self._size = ngram_counts.shape[1]
        self._levels: list[_TreeLevel] = []
        for depth in range(order + 1 if self._size else shared_depth):
            ngrams, counts = shared_counts if depth < shared_depth else ngram_counts
            level_ngrams, inverse = np.unique(
                _ngram_suffix(ngrams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            contexts, starts, distinct_counts = np.unique(
                level_ngrams >> 8, return_index=True, return_counts=True
            )
            parent_counts = np.zeros(len(level_ngrams))
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _ngram_suffix(level_ngrams, depth))
                ]
            totals = np.add.reduceat(level_counts, starts)
            parent_counts = np.add.reduceat(parent_counts, starts)
            self._levels.append(
                _TreeLevel(
                    level_ngrams,
                    level_counts,
                    contexts,
                    totals,
                    distinct_counts,
                    parent_counts,
                )
            )

    def __len__(self) -> int:
        """Return the number of highest-order n-grams in the tree."""
        return self._size

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes from longer contexts."""
        bits, excluded_total, excluded_distinct = np.zeros((3, len(ngrams)))
        is_pending = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self._levels))):
            pending = np.flatnonzero(is_pending)
            nodes, has_context = _search_sorted(
                level.contexts, _ngram_suffix(ngrams[pending], depth + 1) >> 8
            )
            matched = pending[has_context]
            nodes = nodes[has_context]
            indices, seen = _search_sorted(
                level.grams, _ngram_suffix(ngrams[matched], depth + 1)
            )

            escapes = level.kinds[nodes] - excluded_distinct[matched]
            mass = level.totals[nodes] - excluded_total[matched] + escapes
            # If all of a node's bytes are excluded, both values are zero and the escape costs no bits.
            bits[matched] += np.log2(
                np.maximum(mass, 1)
                / np.maximum(np.where(seen, level.counts[indices], escapes), 1)
            )
            excluded_total[matched], excluded_distinct[matched] = (
                level.counts_in_parent[nodes],
                level.kinds[nodes],
            )
            is_pending[matched[seen]] = False
        bits[is_pending] += np.log2(_ALPHABET_SIZE - excluded_distinct[is_pending])
        return bits


def iter_ngram_batches(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in batches of a few million, with the text offsets within each batch.

    Each text is left-padded with byte 255, which never occurs in UTF-8.
    """
    for start in range(0, len(data), _NGRAM_BATCH_SIZE):
        end = min(start + _NGRAM_BATCH_SIZE, len(data))
        window = np.concatenate(
            (
                np.zeros(max(order - start, 0), np.uint8),
                data[max(start - order, 0) : end],
            )
        )
        ngrams = np.zeros(end - start, np.int64)
        for step in range(order + 1):
            ngrams <<= 8
            ngrams |= window[step : step + len(ngrams)]
        for position in range(order):
            pad_indices = offsets[:-1] + position
            pad_indices = pad_indices[
                (pad_indices < offsets[1:])
                & (pad_indices >= start)
                & (pad_indices < end)
            ]
            ngrams[pad_indices - start] |= ngram_mask(order + 1) ^ ngram_mask(
                position + 1
            )
        yield ngrams, offsets.clip(start, end) - start


def ngram_mask(size: int) -> int:
    return (1 << 8 * size) - 1


def _ngram_suffix(ngrams: np.ndarray, size: int) -> np.ndarray:
    return ngrams & ngram_mask(size)


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-bounds index into `sorted_values` for each target, and whether the target was found there."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
