"""A vantage-point tree for batched maximum inner product search.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces", SODA 1993. Inner
products do not satisfy the triangle inequality, so the vectors are scaled and lifted onto the unit sphere with an extra
coordinate. There, the Euclidean distance from a normalized query decreases as the original inner product increases
(Bachrach et al., RecSys 2014).

The tree is stored implicitly in the order of its vectors. Each node is an index range split at its midpoint: the first
half lies within the node's radius of its vantage point, and the second half at or beyond it.
"""

from dataclasses import dataclass

import numpy as np

_NUM_VANTAGE_CANDIDATES = 8
# Floating-point tolerances: absolute for distances on the unit sphere, relative to vector norms for inner products.
_DISTANCE_SLACK, _PRODUCT_SLACK = 1e-6, 1e-12
_MAX_PENDING_HITS = 2**20
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class VantageTree:
    """`ids` and `vectors` in tree order. `vantages` and `radii` are set at each internal node's midpoint, else -1."""

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int
    ) -> "VantageTree":
        """Split nodes down to `leaf_rows`, each on the candidate vantage point with the highest distance variance."""
        points = _lift_to_unit_sphere(vectors)
        order = np.arange(len(ids))
        vantages = np.full(len(ids), -1)
        radii = np.full(len(ids), -1.0)
        stack = [(0, len(ids))]
        while stack:
            low, high = stack.pop()
            if high - low > leaf_rows:
                members = order[low:high].copy()
                middle = (low + high) // 2
                candidates = members[
                    np.linspace(0, len(members) - 1, _NUM_VANTAGE_CANDIDATES).astype(
                        int
                    )
                ]
                distances = _cosine_to_euclidean(points[candidates] @ points[members].T)
                best = distances.std(axis=1).argmax()
                distance_order = np.argsort(distances[best], kind="stable")
                order[low:high] = members[distance_order]
                vantages[middle], radii[middle] = (
                    candidates[best],
                    distances[best, distance_order[middle - low]],
                )
                stack += [(low, middle), (middle, high)]
        return cls(
            ids[order],
            vectors[order],
            np.where(vantages < 0, -1, np.argsort(order)[vantages]),
            radii,
        )


class TopKSearch:
    """Find each query's `k` largest inner products with the tree's vectors, excluding those with the query's own id.

    A subtree is pruned if the triangle-inequality lower bound on its distance from the query, multiplied by
    `pruning_factor`, exceeds the distance to the current k-th neighbour. `compared` counts the inner products computed.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        pruning_factor: float,
    ) -> None:
        self._tree = tree
        self._ids = ids
        self._queries = queries
        self._k = k
        self._factor = pruning_factor
        self._scales = (
            np.linalg.norm(queries, axis=1) * np.linalg.norm(tree.vectors, axis=1).max()
        )
        # Each query's top k inner products so far, with the smallest in column 0.
        self._best = np.full((len(ids), k), -np.inf)
        self._home = np.full(len(ids), -1)
        self._hits = [np.empty((2, 0), int)]
        self._pending = 0
        self.compared = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, neighbour id and inner product of each match. Ties go to the smaller neighbour id."""
        all_query_idx = np.arange(len(self._ids))
        # Scan each query's own leaf first to get an initial pruning bound.
        self._visit(0, len(self._tree.ids), all_query_idx, homing=True)
        self._visit(0, len(self._tree.ids), all_query_idx, homing=False)
        query_idx, neighbour_idx, products = self._settle()
        return self._ids[query_idx], self._tree.ids[neighbour_idx], products

    def _visit(self, low: int, high: int, query_idx: np.ndarray, homing: bool) -> None:
        tree, middle = self._tree, (low + high) // 2
        if not len(query_idx):
            return
        if middle == low or tree.vantages[middle] < 0:
            self._scan(low, high, query_idx[self._home[query_idx] != low])
            if homing:
                self._home[query_idx] = low
            return
        cosines = (
            self._queries[query_idx]
            @ tree.vectors[tree.vantages[middle]]
            / self._scales[query_idx]
        )
        signed_distance = _cosine_to_euclidean(cosines) - tree.radii[middle]
        inside = signed_distance <= 0
        for child, lower_bound, in_child in (
            ((low, middle), signed_distance, inside),
            ((middle, high), -signed_distance, ~inside),
        ):
            self._visit(
                *child,
                query_idx[
                    in_child if homing else self._may_improve(query_idx, lower_bound)
                ],
                homing
            )

    def _may_improve(
        self, query_idx: np.ndarray, lower_bound: np.ndarray
    ) -> np.ndarray:
        kth_distance = _cosine_to_euclidean(
            self._best[query_idx, 0] / self._scales[query_idx]
        )
        return ~(self._factor * (lower_bound - _DISTANCE_SLACK) > kth_distance)

    def _scan(self, low: int, high: int, query_idx: np.ndarray) -> None:
        products = self._queries[query_idx] @ self._tree.vectors[low:high].T
        self.compared += products.size
        not_self = self._ids[query_idx, None] != self._tree.ids[low:high]
        merged = np.hstack(
            (self._best[query_idx], np.where(not_self, products, -np.inf))
        )
        self._best[query_idx] = np.partition(merged, -self._k, axis=1)[:, -self._k :]
        threshold = self._best[query_idx, 0] - _PRODUCT_SLACK * self._scales[query_idx]
        rows, columns = np.nonzero(not_self & (products >= threshold[:, None]))
        self._hits.append(np.stack((query_idx[rows], low + columns)))
        self._pending += len(rows)
        if self._pending > _MAX_PENDING_HITS:
            self._settle()

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep each query's top k hits. Products are recomputed because matmul can round identical pairs differently."""
        query_idx, neighbour_idx = np.concatenate(self._hits, axis=1)
        products = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            products[batch] = (
                self._queries[query_idx[batch]]
                * self._tree.vectors[neighbour_idx[batch]]
            ).sum(axis=1)
        order = np.lexsort((self._tree.ids[neighbour_idx], -products, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self._k
        ]
        self._hits, self._pending = [
            np.stack((query_idx[top_k], neighbour_idx[top_k]))
        ], 0
        return query_idx[top_k], neighbour_idx[top_k], products[top_k]


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return np.column_stack(
        (vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2))
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
