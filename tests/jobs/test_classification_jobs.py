"""Tests for the creature classification jobs, using NumPy reference implementations."""

import json

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from fitloom.plans import creatures
from fitloom.plans.sql import load_statement
from fitloom.sources.tables import read_table
from tests import brute_force
from tests.brute_force import binary_scores, fold_accuracies, logistic, probability
from tests.support import collect, connect, matrix


def test_tuned_comparison(spark, data_dir):
    result = collect(creatures.creature_tuned_comparison(spark, data_dir)).set_index(
        "model"
    )

    prepared = (
        connect(data_dir)
        .sql(load_statement("creature_prepare"))
        .df()
        .sort_values("creature_id")
    )
    train = prepared[prepared.split == "train"]
    test = prepared[prepared.split == "test"]
    x = matrix(train.features)
    y = train.is_legendary.to_numpy()
    queries = matrix(test.features)
    best_params = {
        model: json.loads(params_json)
        for model, params_json in result.best_params.items()
    }

    def best_cv_accuracy(predict, param_grid):
        fold_ids = brute_force.stratified_folds(y, 8)
        return max(
            fold_accuracies(
                x, y, fold_ids, lambda *args, param=param: predict(*args, param)
            )
            .mean(axis=0)
            .max()
            for param in param_grid
        )

    def predict_knn(x, y, queries, metric, ks=range(2, 20)):
        return brute_force.knn(x, y, queries, metric, ks, "distance")

    assert result.n_candidates.to_dict() == {"logistic": 12, "knn": 36, "bayes": 10}
    assert result.cv_accuracy["knn"] == pytest.approx(
        best_cv_accuracy(predict_knn, ["euclidean", "manhattan"])
    )
    assert result.cv_accuracy["bayes"] == pytest.approx(
        best_cv_accuracy(brute_force.bayes, 10.0 ** np.arange(-9, 1))
    )
    l2_accuracy = best_cv_accuracy(
        lambda x, y, queries, c: probability(queries, logistic(x, y, c)) > 0.5,
        10.0 ** np.arange(-2, 4),
    )
    assert l2_accuracy - 1e-9 <= result.cv_accuracy["logistic"] < l2_accuracy + 0.01
    knn_pred = predict_knn(
        x, y, queries, best_params["knn"]["metric"], [best_params["knn"]["k"]]
    )[:, 0]
    bayes_pred = brute_force.bayes(x, y, queries, **best_params["bayes"])
    for model, y_pred in (("knn", knn_pred), ("bayes", bayes_pred)):
        assert_allclose(
            result.loc[model, "accuracy":].astype(float),
            binary_scores(test.is_legendary, y_pred),
        )


@pytest.mark.parametrize("absent", ["is_legendary", "classification"])
def test_prepare_creatures_raises_on_missing_column(spark, small_dir, absent):
    with pytest.raises(ValueError, match=f"Missing columns: {absent}"):
        creatures.prepare_creatures(
            read_table(spark, small_dir, "creatures").drop(absent)
        )
