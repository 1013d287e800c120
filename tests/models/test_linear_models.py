"""Tests for least squares, logistic models, linear classifiers and model selection on small edge-case datasets."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from fitloom.errors import NotConvergedError
from fitloom.models import linear, newton, selection
from fitloom.models.descent import gradient_descent
from fitloom.models.least_squares import LeastSquares, PolynomialRegression
from fitloom.models.logistic import LogisticRegression, SoftmaxRegression
from fitloom.models.newton import Objective
from fitloom.operators.metrics import accuracy, overall_accuracy
from tests import brute_force
from tests.support import collect, examples

RNG = np.random.default_rng(3)
X = RNG.normal(size=(240, 3)) * [1, 100, 0.01]
NOISE = RNG.normal(size=240)
Y = (X @ [1, 0.02, 0] + NOISE > 0).astype(int)
Y_SEPARABLE = (X[:, 0] > 0).astype(int)
Y_SINGLE_CLASS = np.ones(240, int)
FOLDS = np.arange(240) % 3

# Add a constant column, a duplicate column, and one-hot columns that sum to 1.
X_SINGULAR = np.c_[X, np.full(240, 0.1), X[:, 0], np.eye(3)[FOLDS]]


def squared_error():
    return F.avg((F.col("label") - F.col("prediction")) ** 2)


def test_singular_design_matrix_yields_minimum_norm_solution(spark):
    y = X[:, 0] + NOISE + FOLDS
    model = LeastSquares().fit(examples(spark, X_SINGULAR, y))

    assert_allclose(
        model.coefficients,
        np.linalg.pinv(X_SINGULAR - X_SINGULAR.mean(axis=0), 1e-12) @ y,
        atol=1e-8,
    )
    assert model.coefficients[3] == 0


def test_underdetermined_system_is_fitted_exactly(spark):
    df = examples(spark, X_SINGULAR[:3], NOISE[:3])

    assert_allclose(
        collect(LeastSquares().fit(df).transform(df), "id").prediction, NOISE[:3]
    )
    assert LeastSquares("lasso").fit(df.filter("id = 0")).intercept == pytest.approx(
        NOISE[0]
    )


def test_polynomial_regression_is_stable_with_large_feature_offset(spark):
    df = spark.range(200).selectExpr("1e6 + id / 7 AS x", "cos(id / 30) AS label")

    assert (
        PolynomialRegression("x", 15)
        .fit(df)
        .transform(df)
        .agg(squared_error())
        .first()[0]
        < 1e-15
    )


def test_logistic_fits_satisfy_kkt_conditions_across_batches(spark, monkeypatch):
    monkeypatch.setattr(newton, "HESSIAN_VALUES", 170)
    objectives = [
        Objective(**params)
        for params in selection.grid(cost=[0.01, 1000], l1_ratio=[0, 0.5, 1])
    ]

    for objective, model in zip(
        objectives,
        LogisticRegression().fit_each(examples(spark, X_SINGULAR, Y), objectives),
    ):
        weights = np.r_[model.coefficients, model.intercept]
        assert (
            brute_force.logistic_kkt_violation(
                X_SINGULAR, Y, weights, objective.cost, objective.l1_ratio
            )
            < 1e-8
        )


@pytest.mark.filterwarnings("error:.*did not converge")
@pytest.mark.parametrize(
    "labels", [Y_SINGLE_CLASS, Y_SEPARABLE], ids=["one_class", "separable"]
)
def test_logistic_fit_converges_on_single_class_and_separable_labels(spark, labels):
    df = examples(spark, X, labels)

    assert (
        overall_accuracy(LogisticRegression(1000, l1_ratio=1).fit(df).transform(df))
        == 1
    )


@pytest.mark.parametrize("rate", [0.01, 6])
def test_gradient_descent_matches_reference_even_when_overshooting(spark, rate):
    x = X / [1, 50, 0.01]
    weights = np.zeros(4)
    history = gradient_descent(examples(spark, x, Y), rate, steps=40)

    for cost, updated_weights in zip(history.costs, history.weights, strict=True):
        probability = brute_force.probability(x, weights)
        weights = weights - rate * brute_force.add_intercept(x).T @ (
            probability - Y
        ) / len(Y)
        assert cost == pytest.approx(
            -np.log(np.where(Y, probability, 1 - probability)).mean(), abs=1e-10
        )
        assert_allclose(updated_weights, np.roll(weights, 1), atol=1e-10)


def test_grid_search_refits_the_best_mllib_estimator(spark):
    df = examples(spark, X, X[:, 0] + NOISE, fold=FOLDS).withColumn(
        "features", array_to_vector("features")
    )

    candidates = selection.grid(regParam=[50.0, 0.01])
    model, trials = selection.grid_search(
        LinearRegression(), df, squared_error(), candidates, lowest=True
    )
    assert model.getRegParam() == 0.01
    assert [len(trial.scores) for trial in trials] == [3, 3]


def test_validation_curve_over_ridge_penalties(spark):
    y = X[:, 0] + NOISE
    splits = examples(spark, X[:200], y[:200]), examples(spark, X[200:], y[200:])

    trials = selection.validation_curve(
        LeastSquares("ridge"), *splits, squared_error(), selection.grid(alpha=[1, 99])
    )
    for trial in trials:
        weights = brute_force.fit_penalised_regression(
            X[:200], y[:200], "ridge", trial.settings["alpha"]
        )
        assert trial.mean == pytest.approx(
            np.mean((brute_force.add_intercept(X[200:]) @ weights - y[200:]) ** 2)
        )


@pytest.mark.parametrize(
    ("module", "limit"), [(newton, "MAX_PASSES"), (linear, "STEPS_PER_VALUE")]
)
def test_fit_raises_when_iteration_limit_is_reached(spark, monkeypatch, module, limit):
    monkeypatch.setattr(module, limit, 0)

    with pytest.raises(NotConvergedError):
        LogisticRegression(l1_ratio=1).fit(examples(spark, np.eye(2), [0, 1]))


def test_unconverged_softmax_fit_raises_unless_must_converge_is_false(spark):
    df = spark.range(90).selectExpr(
        "array(id / 10, sin(id)) AS features", "int(id div 30) AS label"
    )

    with pytest.raises(NotConvergedError):
        SoftmaxRegression(max_iterations=2).fit(df)
    assert SoftmaxRegression(max_iterations=2, must_converge=False).fit(df).classes == [
        0,
        1,
        2,
    ]
    assert (
        SoftmaxRegression().fit(df).transform(df).filter("prediction = label").count()
        > 85
    )


@pytest.mark.parametrize("fits", [1, 20])
def test_hessians_match_reference_with_and_without_shared_products(fits):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(50, 6))
    curvatures = rng.random((fits, 50))

    expected = np.einsum("fn,ni,nj->fij", curvatures, features, features)[
        :, *np.triu_indices(6)
    ]
    assert_allclose(newton._hessians(features, curvatures), expected, atol=1e-12)
