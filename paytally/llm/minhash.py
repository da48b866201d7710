"""Shingle sets, MinHash signatures and their comparison, for the tasks of `near_dedup`.

See Broder, "On the Resemblance and Containment of Documents", 1997, and for signatures of one byte per minimum
Li and König, "b-Bit Minwise Hashing", WWW 2010.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.typing import ArrayLike
from xxhash import xxh3_64_intdigest

# The chance that the signatures of a pair exactly at the threshold agree too little for it to be looked at.
PREFILTER_FALSE_NEGATIVE_RATE = 1e-7

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how candidates for that are found.

    Texts are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of `percent` or more.
    They become candidates if all `band_rows` minima of one of their `bands` agree. With the defaults, that misses
    three in a million pairs of similarity 0.8, and seven in a billion of similarity 0.85.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words, bands and band_rows at least 1"
            )

    @property
    def minima(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @cached_property
    def least_agreement(self) -> int:
        """In how many minima two signatures must agree for their texts to be compared in full."""
        share, chance = self.percent / 100, 0.0
        for agreeing in range(self.minima):
            chance += (
                math.comb(self.minima, agreeing)
                * share**agreeing
                * (1 - share) ** (self.minima - agreeing)
            )
            if chance > PREFILTER_FALSE_NEGATIVE_RATE:
                return agreeing
        return self.minima

    @cached_property
    def _hash_functions(self) -> tuple[np.ndarray, np.ndarray]:
        """The odd factors and the summands of the multiply-add-shift hash functions, as columns."""
        drawn = [
            xxh3_64_intdigest(b"%d" % number, self.seed)
            for number in range(2 * self.minima)
        ]
        factors, summands = np.array(drawn, np.uint64).reshape(2, self.minima, 1)
        return factors | np.uint64(1), summands

    def shingles(self, text: bytes) -> np.ndarray:
        """The sorted 64-bit hashes of a text's distinct shingles. A text with too few words is one shingle."""
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        count = max(len(words) - self.shingle_words + 1, 1)
        shingles = hashes[:count].copy()
        for step in range(1, min(self.shingle_words, len(words))):
            shingles *= _ODD_MULTIPLIER
            shingles += hashes[step : step + count]
        shingles.sort()
        return np.concatenate(
            (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The minimum of a non-empty set under each hash function."""
        factors, summands = self._hash_functions
        lowest = np.full(self.minima, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            values = factors * shingles[start : start + _SHINGLE_BATCH_SIZE]
            values += summands
            np.minimum(lowest, values.min(axis=1), out=lowest)
        return lowest >> np.uint64(16)

    def buckets(self, signature: np.ndarray) -> np.ndarray:
        """One hash for each band of a signature, different between bands."""
        buckets = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in signature.reshape(self.band_rows, self.bands):
            buckets = buckets * _ODD_MULTIPLIER + row
        return buckets.view(np.int64)

    def links(
        self, common: ArrayLike, first_size: ArrayLike, second_size: ArrayLike
    ) -> ArrayLike:
        """Whether sets of these sizes, with `common` shingles in both, are similar enough."""
        return 100 * common >= self.percent * (first_size + second_size - common)


def compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """The exact size of the intersection of every two sets, from their matrix of shingles that occur twice or more."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    owners = np.repeat(np.arange(len(sets)), [len(each) for each in sets])[order]
    repeats = np.append(False, shingles[1:] == shingles[:-1])
    shared = repeats | np.roll(repeats, -1)
    owners = owners[shared]
    columns = np.cumsum(~repeats[shared]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, columns[-1] + 1 if len(columns) else 0, _COLUMN_BATCH_SIZE):
        start, end = np.searchsorted(columns, (first, first + _COLUMN_BATCH_SIZE))
        holds = np.zeros((len(sets), columns[end - 1] - first + 1), np.float32)
        holds[owners[start:end], columns[start:end] - first] = 1
        counts += (holds @ holds.T).astype(np.int64)
    np.fill_diagonal(counts, [len(each) for each in sets])
    return counts


def label_connected_components(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links in which every node links itself, the lowest node that each can reach."""
    lowest = np.arange(len(linked))
    while True:
        lower = np.where(linked, lowest, len(linked)).min(axis=1)
        if (lower == lowest).all():
            return lowest
        lowest = lower[lower]
