"""Tests for sparse encoding and high-cardinality classifiers, validated against dense fits and optimality conditions."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.linalg import Vectors

from fitloom.errors import NoRowsError, NotConvergedError
from fitloom.models import sparse_logistic
from fitloom.models.wide import WideClassifier, WideModel
from fitloom.operators.sparse_encoding import SparseEncoder
from tests import brute_force
from tests.support import collect, examples, track_collected_bytes

RNG = np.random.default_rng(8)
X = RNG.normal(size=(200, 2))
TOWN = RNG.choice(np.array(["a", "A", "a ", "", None], object), 200)
Y = (X[:, 0] + 2 * (TOWN == "A") + RNG.normal(size=200) > 0.5).astype(int)
X_DENSE = np.c_[X, TOWN[:, None] == ["", "A", "a", "a "]].astype(float)


def test_one_hot_features_follow_dense_features_in_code_point_order(spark):
    df = examples(
        spark,
        np.array([[0.1], [2.0], [3.0], [4.0]]),
        a=["x", "X", None, "new"],
        b=[10, 9, 9, None],
    )
    encoded_df = (
        SparseEncoder(["a", "b"], "features").fit(df.where("id < 3")).transform(df)
    )

    assert [row.sparse_features for row in encoded_df.orderBy("id").collect()] == [
        Vectors.sparse(5, {0: 0.1, 2: 1, 3: 1}),
        Vectors.sparse(5, {0: 2, 1: 1, 4: 1}),
        Vectors.sparse(5, {0: 3, 4: 1}),
        Vectors.sparse(5, {0: 4}),
    ]


def test_reloaded_model_matches_dense_fit_with_salted_join(spark, monkeypatch, out):
    monkeypatch.setattr("fitloom.runtime.bounded.BROADCAST_BYTES", 0)
    df = examples(spark, X, Y, town=TOWN)
    weights = brute_force.logistic(X_DENSE, Y, cost=3)
    WideClassifier(["town"], cost=3).fit(df).save(out)
    model = WideModel.load(out)

    coefficients = collect(model.coefficient_table(["x", "y"]), "position")
    assert coefficients.feature.tolist() == [
        "x",
        "y",
        "town_",
        "town_A",
        "town_a",
        "town_a ",
        "intercept",
    ]
    assert_allclose(coefficients.coefficient, weights, atol=1e-5)
    assert_allclose(
        collect(model.transform(df), "id").probability,
        brute_force.probability(X_DENSE, weights),
        1e-4,
    )


def test_hinge_loss_converges_to_minimum(spark):
    model = WideClassifier(["town"], "hinge", tolerance=1e-6).fit(
        examples(spark, X, Y, town=TOWN)
    )
    weights = collect(
        model.coefficient_table(["x", "y"]), "position"
    ).coefficient.to_numpy()

    assert brute_force.hinge_objective(
        X_DENSE, 2 * Y - 1, weights
    ) <= 1.002 * brute_force.hinge_minimum(X_DENSE, 2 * Y - 1)


@pytest.mark.parametrize("l1_ratio", [1.0, 0.5])
def test_l1_and_elastic_net_converge_to_sparse_optimum(spark, l1_ratio):
    rng = np.random.default_rng(1)
    codes = np.r_[rng.integers(10, size=1000), rng.integers(10, 2000, size=2000)]
    labels = (
        rng.random(3000) < np.where(codes < 10, 0.1 + 0.8 * (codes % 2), 0.5)
    ).astype(int)
    classifier = WideClassifier(["code"], cost=0.3, l1_ratio=l1_ratio, features=None)
    model = classifier.fit(examples(spark, codes[:, None], labels, code=codes))

    categories = collect(model.categories)
    weights = np.zeros(2000)
    weights[categories.category.astype(int)] = categories.coefficient
    errors = 1 / (1 + np.exp(-weights[codes] - model.intercept)) - labels
    gradient = 0.3 * np.bincount(codes, errors, 2000) + (1 - l1_ratio) * weights
    assert_allclose(
        gradient[weights != 0], -l1_ratio * np.sign(weights[weights != 0]), atol=1e-2
    )
    assert np.abs(gradient[weights == 0]).max() <= l1_ratio + 1e-2
    assert weights[:10].all() and np.count_nonzero(weights) < 50


def test_coefficients_are_optimal_with_high_cardinality_and_hot_key(spark):
    rng = np.random.default_rng(0)
    codes = np.r_[
        np.arange(100_000), rng.integers(100_000, size=40_000), np.zeros(70_000, int)
    ]
    labels = (rng.random(len(codes)) < 0.2 + 0.6 * (codes % 2)).astype(int)
    model = WideClassifier(["code"], features=None).fit(
        examples(spark, codes[:, None], labels, code=codes)
    )

    categories = collect(model.categories)
    weights = categories.coefficient.to_numpy()[
        categories.category.astype(int).argsort()
    ]
    errors = 1 / (1 + np.exp(-weights[codes] - model.intercept)) - labels
    assert model.feature_count() == 100_000
    assert (
        np.abs(
            (np.bincount(codes, errors) + weights) / np.sqrt(np.bincount(codes))
        ).max()
        < 1e-4
    )
    assert abs(errors.mean()) < 1e-6


def test_fit_raises_on_exceeded_limits_or_invalid_input(spark):
    df = examples(spark, X, Y, town=TOWN)

    with pytest.raises(ValueError, match="6 coefficients exceed"):
        WideClassifier(["town"], max_coefficients=5).fit(df)
    with pytest.raises(ValueError, match="l1_ratio"):
        WideClassifier(["town"], "hinge", l1_ratio=1).fit(df)
    with pytest.raises(NotConvergedError):
        WideClassifier(["town"], max_iterations=2).fit(df)
    with pytest.raises(NoRowsError):
        WideClassifier(["town"]).fit(df.where("id < 0"))


def test_only_cross_partition_categories_are_fitted_on_driver(spark, monkeypatch):
    monkeypatch.setattr(sparse_logistic, "PART_VALUES", 100_000)
    monkeypatch.setattr(sparse_logistic, "MAX_COMMON", 4)
    rng = np.random.default_rng(2)
    person = rng.integers(20_000, size=30_000)
    deck = rng.integers(3, size=30_000)
    x = rng.normal(size=30_000)
    family = np.maximum(person // 10, 600)
    labels = (x + family % 2 + deck + 2 * rng.normal(size=30_000) > 2).astype(int)
    columns = {"person": person, "family": family, "deck": deck}
    collected_bytes = track_collected_bytes(spark, monkeypatch)
    model = WideClassifier(list(columns)).fit(
        examples(spark, x[:, None], labels, **columns)
    )
    assert sum(collected_bytes) < 8 * model.feature_count() / 2

    categories = collect(model.categories)
    weights = np.zeros((3, 20_000))
    weights[categories.column_no, categories.category.astype(int)] = (
        categories.coefficient
    )
    logits = (
        model.intercept
        + model.dense_coefficients * x
        + sum(map(np.take, weights, columns.values()))
    )
    errors = 1 / (1 + np.exp(-logits)) - labels
    assert_allclose(
        [np.bincount(codes, errors, 20_000) for codes in columns.values()],
        -weights,
        atol=1e-5,
    )
    assert_allclose(
        [errors.sum(), errors @ x + model.dense_coefficients[0]], 0, atol=1e-5
    )
