"""A k-d tree over count vectors, built and searched one level at a time (Bentley, 1975)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fitloom.llm.ragged import sizes_to_bounds, parent_indices

_LEAF = -1
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class KdTree:
    """Stores each node's bounding box, `left` child (the right child is `left + 1`) and a representative `point`."""

    low: np.ndarray
    high: np.ndarray
    left: np.ndarray
    point: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: int = 1, cover_space: bool = False
    ) -> "KdTree":
        """Split nodes at the mean of their highest-variance axis until they fit `leaf_size` or all points are equal.

        Bounding boxes are tight. With `cover_space` they extend to the split planes, so every vector falls in one leaf.
        """
        indices = np.arange(len(points))
        sizes = np.array([len(points)])
        low, high = (
            np.full((1, points.shape[1]), bound, points.dtype)
            for bound in (0, np.iinfo(points.dtype).max)
        )
        levels, n_nodes = [], 0
        while len(sizes):
            values = points[indices]
            starts = sizes_to_bounds(sizes)[:-1]
            node_ids = parent_indices(sizes)
            minima = np.minimum.reduceat(values, starts)
            maxima = np.maximum.reduceat(values, starts)
            means = np.add.reduceat(values, starts, dtype=float) / sizes[:, None]
            sum_squares = np.add.reduceat(np.square(values - means[node_ids]), starts)
            axis = sum_squares.argmax(axis=1)
            pivot = means[np.arange(len(sizes)), axis].astype(points.dtype)
            is_split = (sizes > leaf_size) & (minima < maxima).any(axis=1)
            n_nodes += len(sizes)
            left_child = 2 * (is_split.cumsum() - 1)
            box = (low, high) if cover_space else (minima, maxima)
            levels.append(
                (*box, np.where(is_split, n_nodes + left_child, _LEAF), indices[starts])
            )

            child = (
                left_child[node_ids]
                + (values[np.arange(len(node_ids)), axis[node_ids]] > pivot[node_ids])
            )[is_split[node_ids]]
            indices = indices[is_split[node_ids]][child.argsort(kind="stable")]
            sizes = np.bincount(child)
            low = np.repeat(low[is_split], 2, axis=0)
            high = np.repeat(high[is_split], 2, axis=0)
            high[left_child[is_split], axis[is_split]] = pivot[is_split]
            low[left_child[is_split] + 1, axis[is_split]] = pivot[is_split] + 1
        return cls(*map(np.concatenate, zip(*levels)))

    def search(
        self, queries: np.ndarray, surplus: int, deficit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield paired query and leaf indices for all leaves within range, one batch of queries at a time.

        The range is an L1 distance with a separate limit per direction: in total, a query's counts may be up to
        `surplus` above the bounding box and up to `deficit` below it. Subtrees outside that range are pruned.
        """
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_ids = np.arange(
                batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(queries))
            )
            node_ids = np.zeros(len(query_ids), np.intp)
            matches = []
            while len(query_ids):
                vectors = queries[query_ids]
                in_range = (
                    _excess_over_limits(vectors, self.high[node_ids]) <= surplus
                ) & (_excess_over_limits(self.low[node_ids], vectors) <= deficit)
                query_ids = query_ids[in_range]
                node_ids = node_ids[in_range]
                left = self.left[node_ids]
                matches.append((query_ids[left == _LEAF], node_ids[left == _LEAF]))
                query_ids = np.repeat(query_ids[left != _LEAF], 2)
                node_ids = (left[left != _LEAF, None] + [0, 1]).ravel()
            yield tuple(map(np.concatenate, zip(*matches)))


def _excess_over_limits(counts: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Return each row's total excess over its limits. This is at most the row sum, which must fit in the dtype."""
    return np.einsum("ij->i", np.maximum(counts, limits) - limits)
