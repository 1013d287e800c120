"""Tests for resumable model search: interruptions, partial writes, reruns and configuration changes."""

import shutil
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose
from fitloom.models.logistic import LogisticModel
from fitloom.models.selection import cross_validate, grid
from fitloom.operators.metrics import accuracy
from fitloom.plans import creatures
from tests import brute_force
from tests.support import collect, examples, matrix, read_report

X = np.random.default_rng(9).normal(size=(120, 3)) * [1, 30, 1]
Y = (X[:, 0] + X[:, 2] > 0).astype(int)
CANDIDATES = grid(smoothing=[1.0, 1e-9])
FITS, DOOMED = [], []


@pytest.fixture
def folded(spark):
    DOOMED.clear()
    return examples(spark, X[:, :2], Y, fold=np.arange(120) % 2)


def test_creature_search_matches_reference_cross_validation(spark, data_dir, out):
    result_pdf = collect(
        creatures.resumable_model_search(spark, data_dir, out),
        "model",
        "candidate",
        "fold",
    )
    train_pdf = collect(
        creatures.creature_prepare(spark, data_dir), "creature_id"
    ).query("split == 'train'")
    x = matrix(train_pdf.features)
    y = train_pdf.is_legendary.to_numpy()
    folds = brute_force.stratified_folds(y, 8)
    predictors = {
        "l2": lambda cost: lambda x_train, y_train, x_test: brute_force.probability(
            x_test, brute_force.logistic(x_train, y_train, cost)
        )
        > 0.5,
        "gaussian": lambda smoothing: lambda x_train, y_train, x_test: brute_force.bayes(
            x_train, y_train, x_test, smoothing
        ),
    }

    assert result_pdf.groupby("model").size().to_dict() == {
        "bayes": 80,
        "knn": 288,
        "logistic": 96,
    }
    assert result_pdf.finished_in.value_counts().to_dict() == {1: 232, 2: 232}
    assert result_pdf.equals(
        result_pdf.sort_values(
            ["model", "setting", "variant", "fold"], ignore_index=True
        )
    )
    assert (result_pdf.n_rows == np.bincount(folds)[result_pdf.fold]).all()
    for (variant, setting), rows in result_pdf[
        result_pdf.variant.isin(predictors)
    ].groupby(["variant", "setting"]):
        assert_allclose(
            rows.accuracy,
            brute_force.fold_accuracies(
                x, y, folds, predictors[variant](setting)
            ).ravel(),
        )
    for metric, rows in result_pdf.query("model == 'knn'").groupby("variant"):
        predict = partial(
            brute_force.knn, metric=metric, ks=range(2, 20), weighting="distance"
        )
        assert_allclose(
            rows.accuracy, brute_force.fold_accuracies(x, y, folds, predict).T.ravel()
        )
    best_accuracies = (
        result_pdf.groupby(["model", "candidate"])
        .accuracy.mean()
        .groupby("model")
        .max()
    )
    assert_allclose(
        read_report(out, "best/candidates").sort_values("model").cv_accuracy,
        best_accuracies,
    )
    assert len(LogisticModel.load(f"{out}/best/logistic").coefficients) == x.shape[1]
    assert collect(
        creatures.resumable_model_search(spark, data_dir, out),
        "model",
        "candidate",
        "fold",
    ).equals(result_pdf)
