"""Check the curve, admissions and housing regression jobs against NumPy reference implementations."""

import numpy as np
import pytest
from numpy.polynomial import Chebyshev
from numpy.testing import assert_allclose

from fitloom.plans import admissions, curves, housing
from fitloom.plans.sql import load_statement
from tests.brute_force import fit_penalised_regression, add_intercept
from tests.support import (
    collect,
    connect,
    holdout_split,
    matrix,
    read_frame,
    read_report,
    shuffle_by_hash,
)


def pairs(data_dir, split):
    return (
        read_frame(data_dir, "curve_points")
        .sort_values("row_id")[[f"x_{split}", f"y_{split}"]]
        .dropna()
        .to_numpy()
    )


def polynomial_error(train, test, degree):
    return np.mean((Chebyshev.fit(*train.T, degree)(test[:, 0]) - test[:, 1]) ** 2)


def fold_errors(train, degree, num_folds):
    folds = np.array_split(np.arange(len(train)), num_folds)
    return [
        polynomial_error(np.delete(train, fold, axis=0), train[fold], degree)
        for fold in folds
    ]


def test_best_polynomial(spark, data_dir):
    result = collect(curves.curve_best_polynomial(spark, data_dir), "degree")
    train = pairs(data_dir, "train")

    expected = [np.mean(fold_errors(train, degree, 8)) for degree in range(2, 11)]
    (best,) = result[result.is_best].itertuples()
    assert_allclose(result.cv_mse, expected, rtol=1e-9)
    assert best.degree == 2 + np.argmin(expected)
    assert_allclose(
        result.test_mse.dropna(),
        [polynomial_error(train, pairs(data_dir, "test"), best.degree)],
    )


def test_degree_study_stays_accurate_at_degree_15(spark, data_dir):
    result = collect(curves.curve_degree_study(spark, data_dir), "degree")
    train = pairs(data_dir, "train")

    assert result.degree.tolist() == [1, 2, 3, 4, 6, 10, 15]
    for row in result.itertuples():
        errors = fold_errors(train, row.degree, 10)
        expected = [
            polynomial_error(train, train, row.degree),
            np.mean(errors),
            np.std(errors),
        ]
        assert_allclose([row.train_mse, row.cv_mse, row.cv_std], expected, rtol=1e-9)


def test_regression_trees_are_step_functions_of_leaf_means(spark, data_dir, out):
    result = collect(curves.tree_regression(spark, data_dir, out), "leaf_no")
    x, y = pairs(data_dir, "train").T

    grid = read_report(out, "predictions")
    assert len(grid) == 500
    for depth, min_r2 in ((2, 0.7), (5, 0.87)):
        leaves = result[result.max_depth == depth]
        thresholds = leaves.x_high.to_numpy()[:-1]
        leaf_values = leaves.prediction.to_numpy()
        leaf_ids = np.searchsorted(thresholds, x)
        assert leaves.x_low.tolist()[1:] == thresholds.tolist()
        assert leaves.n_rows.tolist() == np.bincount(leaf_ids).tolist()
        assert_allclose(
            leaf_values, np.bincount(leaf_ids, y) / np.bincount(leaf_ids), atol=1e-11
        )
        assert 1 - np.var(y - leaf_values[leaf_ids]) / y.var() >= min_r2
        assert_allclose(
            grid[f"depth_{depth}"], leaf_values[np.searchsorted(thresholds, grid.x)]
        )


@pytest.fixture(scope="module")
def applicants(data_dir):
    return connect(data_dir).sql(load_statement("admissions_csv_ingest")).df()


def test_admissions_regression(spark, data_dir, out, applicants):
    result = collect(admissions.admissions_regression(spark, data_dir, out)).set_index(
        "term"
    )

    features = list(admissions.FEATURES)
    scaled = applicants.copy()
    scaled[features] = (scaled[features] - scaled[features].min()) / (
        scaled[features].max() - scaled[features].min()
    )
    train, test = holdout_split(scaled, 20, 0, "file_id", "line_no")
    weights = np.linalg.lstsq(add_intercept(train[features]), train.chance_of_admit)[0]
    errors = add_intercept(test[features]) @ weights - test.chance_of_admit
    assert_allclose(result.coefficient[[*features, "intercept"]], weights, atol=1e-11)
    assert_allclose(
        result.iloc[0, 1:],
        [len(test), errors.abs().mean(), (errors**2).mean(), (errors**2).mean() ** 0.5],
    )
    assert spark.read.parquet(f"{out}/predictions").count() == len(test)


def test_admissions_network_is_comparable_to_linear_regression(
    spark, data_dir, out, applicants
):
    result = collect(
        admissions.admissions_network_vs_linear(spark, data_dir, out),
        "file_id",
        "line_no",
    )

    features = list(admissions.FEATURES)
    train, test = holdout_split(applicants, 20, 42, "file_id", "line_no")
    weights = np.linalg.lstsq(add_intercept(train[features]), train.chance_of_admit)[0]
    assert_allclose(result.linear_prediction, add_intercept(test[features]) @ weights)
    mse = np.mean((result.network_prediction - result.actual) ** 2)
    assert mse < 0.5 * result.actual.var()
    assert read_report(out, "training_curves").set_index("epoch").val_loss[
        20
    ] == pytest.approx(mse, rel=1e-4)


def test_every_admission_line_is_skipped_accepted_or_rejected_once(
    spark, data_dir, out
):
    accepted = collect(admissions.admissions_csv_ingest(spark, data_dir, out))

    lines = read_frame(data_dir, "admission_lines")
    rejected = collect(spark.read.parquet(f"{out}/rejects"))
    skipped = lines[(lines.line_no == 1) | (lines.line.str.strip() == "")]
    processed_keys = [
        key
        for subset in (accepted, rejected, skipped)
        for key in zip(subset.file_id, subset.line_no)
    ]
    assert sorted(processed_keys) == sorted(zip(lines.file_id, lines.line_no))
    assert rejected.reason.notna().all()


@pytest.fixture(scope="module")
def districts(data_dir):
    records = shuffle_by_hash(
        connect(data_dir).sql(load_statement("housing_records_ingest")).df(),
        123,
        "file_id",
        "record_no",
    )
    test_end = -(-len(records) // 5)
    val_end = test_end - (test_end - len(records)) // 8
    splits = {
        "test": records[:test_end],
        "val": records[test_end:val_end],
        "train": records[val_end:],
    }
    return {
        name: (matrix(split.features), split.price.to_numpy())
        for name, split in splits.items()
    }


def test_housing_alpha_selection(spark, data_dir, districts):
    result = collect(housing.housing_alpha_selection(spark, data_dir), "model", "alpha")

    def compute_mse(weights, split):
        return np.mean(
            (add_intercept(districts[split][0]) @ weights - districts[split][1]) ** 2
        )

    assert len(result) == 20
    for model, rows in result.groupby("model"):
        fitted_weights = [
            fit_penalised_regression(*districts["train"], model, alpha)
            for alpha in rows.alpha
        ]
        val_errors = [compute_mse(weights, "val") for weights in fitted_weights]
        assert_allclose(rows.val_mse, val_errors, rtol=1e-9)
        assert np.flatnonzero(rows.is_best).tolist() == [np.argmin(val_errors)]
        assert_allclose(
            rows.test_mse.dropna(),
            [compute_mse(fitted_weights[np.argmin(val_errors)], "test")],
        )


def test_housing_regularization_path(spark, data_dir, districts):
    result = collect(
        housing.housing_regularization_path(spark, data_dir), "feature_index"
    )

    assert len(result) == 23 * 13
    for (model, alpha), rows in result.groupby(["model", "alpha"]):
        weights = fit_penalised_regression(*districts["train"], model, alpha)[:-1]
        assert_allclose(rows.coefficient, weights, atol=1e-9)
        assert ((rows.coefficient == 0) == (weights == 0)).all()
        assert_allclose(rows.l1_norm, np.abs(weights).sum())
