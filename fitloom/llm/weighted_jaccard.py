"""Exact weighted Jaccard verification for one tile of near-duplicate candidates."""

from collections import defaultdict
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class _Weighted(NamedTuple):
    """A non-empty weighted set, stored as sorted distinct features and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def common(self, other: "_Weighted") -> float:
        """Return the weighted intersection: the sum of the minimum weights over shared features."""
        indices = np.minimum(
            np.searchsorted(other.features, self.features), len(other.features) - 1
        )
        min_weights = np.minimum(other.weights[indices], self.weights)
        return min_weights[other.features[indices] == self.features].sum(
            dtype=np.float64
        )


class _TextVector(NamedTuple):
    root: bytes
    total: float
    buckets: frozenset[int]
    shingles: _Weighted


def find_verified_links(
    build_side: pa.Table, probe_side: pa.Table, threshold: float
) -> pa.Table:
    """Return edges connecting the `root`s of probe and build rows that share an LSH bucket and meet the threshold.

    Each probe row is first compared with the maximum weight of each shingle in a cluster, which gives an upper bound on
    its intersection with any member. If the bound is too low, the whole cluster is pruned, so two large clusters that
    are only loosely similar cost one comparison per probe row.
    """
    members = defaultdict(list)
    roots_by_bucket = defaultdict(set)
    for vector in _parse_vectors(build_side.sort_by("total")):
        members[vector.root].append(vector)
        for bucket in vector.buckets:
            roots_by_bucket[bucket].add(vector.root)
    get_max_weights = cache(
        lambda root: _max_weight_union([member.shingles for member in members[root]])
    )

    def matches_cluster(probe: _TextVector, root: bytes) -> bool:
        upper_bound = probe.shingles.common(get_max_weights(root))
        for member in members[root]:
            min_intersection = (
                threshold * (probe.total + member.total) / (1 + threshold)
            )
            if upper_bound < min_intersection:
                break
            if (
                probe.buckets & member.buckets
                and probe.shingles.common(member.shingles) >= min_intersection
            ):
                return True
        return False

    parents: dict[bytes, bytes] = {}
    for probe in _parse_vectors(probe_side):
        for root in set().union(
            *[roots_by_bucket.get(bucket, ()) for bucket in probe.buckets]
        ):
            probe_root = _find_root(parents, probe.root)
            build_root = _find_root(parents, root)
            if probe_root != build_root and matches_cluster(probe, root):
                parents[max(probe_root, build_root)] = min(probe_root, build_root)
    links = {
        "one": list(parents),
        "other": [_find_root(parents, root) for root in parents],
    }
    return pa.table(
        {name: pa.array(roots, pa.binary()) for name, roots in links.items()}
    )


def _parse_vectors(vectors: pa.Table) -> list[_TextVector]:
    def parse_row(row: dict) -> _TextVector:
        shingles = _Weighted(
            np.frombuffer(row["features"], np.uint64),
            np.frombuffer(row["weights"], np.float32),
        )
        return _TextVector(
            row["root"], row["total"], frozenset(row["buckets"]), shingles
        )

    return list(map(parse_row, vectors.to_pylist()))


def _max_weight_union(sets: list[_Weighted]) -> _Weighted:
    if len(sets) == 1:
        return sets[0]
    features, weights = map(np.concatenate, zip(*sets))
    distinct_features, inverse = np.unique(features, return_inverse=True)
    max_weights = np.zeros(len(distinct_features), np.float32)
    np.maximum.at(max_weights, inverse, weights)
    return _Weighted(distinct_features, max_weights)


def _find_root(parents: dict[bytes, bytes], node: bytes) -> bytes:
    """Return the union-find root of `node`, shortening the path by path splitting."""
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parent
    return node
