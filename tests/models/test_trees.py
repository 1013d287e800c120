"""Tests for tree training, scoring and pruning, validated against exhaustive search."""

import numpy as np
import pyarrow as pa
import pytest
from fitloom.runtime import batches
from fitloom.trees import pruning
from fitloom.trees.boosting import AdaBoost, BoostedTrees
from tests.support import collect, examples, matrix

RNG = np.random.default_rng(5)
X = RNG.integers(9, size=(300, 3)).astype(float)
Y = ((X[:, 0] + X[:, 1] + RNG.normal(size=300)) // 6).clip(0, 2).astype(int)
WEIGHTS = RNG.uniform(0.1, 3, size=300)


def weighted_impurity(mask, criterion):
    total_weight = WEIGHTS[mask].sum()
    probs = np.bincount(Y[mask], WEIGHTS[mask]) / total_weight
    if criterion == "variance":
        return (
            WEIGHTS[mask] @ (Y[mask] - np.average(Y[mask], weights=WEIGHTS[mask])) ** 2
        )
    return total_weight * (
        1 - probs @ probs
        if criterion == "gini"
        else -probs @ np.log2(probs + (probs == 0))
    )


def gain(mask, feature, threshold, criterion):
    left = mask & (X[:, feature] <= threshold)
    right = mask & (X[:, feature] > threshold)
    if min(left.sum(), right.sum()) < 3:
        return 0
    return (
        weighted_impurity(mask, criterion)
        - weighted_impurity(left, criterion)
        - weighted_impurity(right, criterion)
    )


def test_partials_per_task_do_not_exceed_fan_in(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 3)

    def finalize(key, partials):
        partial_counts = list(partials)
        return pa.record_batch(
            {"heard": [len(partial_counts)], "rows": [int(sum(partial_counts))]}
        )

    with batches.CachedRows(examples(spark, X, partitions=20)) as cached:
        counts_df = cached.regroup(
            lambda partition: [(0, sum(map(len, partition)))],
            finalize,
            "heard long, rows long",
            np.add,
        )
        assert counts_df.collect() == [(3, 300)]


def weakest_link_path(nodes):
    def get_leaves(node):
        return (
            get_leaves(2 * node) + get_leaves(2 * node + 1)
            if node in internal_nodes
            else [node]
        )

    def effective_alpha(node):
        return (cost[node] - cost[get_leaves(node)].sum()) / (len(get_leaves(node)) - 1)

    cost = nodes.impurity * nodes.weight / nodes.weight[1]
    internal_nodes = set(nodes.feature.dropna().index)
    path = []
    while internal_nodes:
        weakest_link = min(internal_nodes, key=effective_alpha)
        alpha = effective_alpha(weakest_link)
        internal_nodes -= {
            node for node in internal_nodes if bin(node).startswith(bin(weakest_link))
        }
        path.append(
            [
                alpha,
                cost[get_leaves(1)].sum(),
                len(get_leaves(1)),
                max(get_leaves(1)).bit_length() - 1,
            ]
        )
    return path


def test_boosted_tree_weights_are_derived_from_weighted_accuracy(spark):
    signed_labels = np.where(Y == 1, 1, -1)
    sample_weights = np.ones(300)
    model = BoostedTrees(min_leaf_rows=10).fit(examples(spark, X, signed_labels))

    votes = matrix(
        collect(model.transform(examples(spark, X, signed_labels)), "id").votes
    )
    for vote, tree_weight in zip(votes.T, model.stages[-1].weights, strict=True):
        accuracy = np.average(vote == signed_labels, weights=sample_weights)
        assert tree_weight == pytest.approx(np.log(accuracy / (1 - accuracy)) / 2)
        sample_weights *= np.exp(-tree_weight * vote * signed_labels)


def test_boosting_stops_early_on_zero_error(spark):
    df = examples(spark, X, np.where(X[:, 2] > 4, 1, -1))

    assert BoostedTrees().fit(df).stages[-1].weights == [1]
    (stump,) = AdaBoost().fit(df).stumps
    assert (stump["feature"], stump["threshold"], stump["error"], stump["weight"]) == (
        2,
        4.5,
        0,
        1,
    )


def test_adaboost_discards_stump_no_better_than_chance(spark):
    assert AdaBoost().fit(examples(spark, np.ones((4, 1)), [0, 1, 1, 0])).stumps == []


def test_stump_finds_exact_threshold_with_more_bins(spark):
    values = np.arange(1000.0)[:, None]
    df = examples(spark, values, (values[:, 0] > 700).astype(int))
    coarse, fine = (
        AdaBoost(stumps=1, bins=bins).fit(df).stumps[0] for bins in (256, 1000)
    )

    assert coarse["error"] > 0
    assert (fine["threshold"], fine["error"]) == (700.5, 0)
