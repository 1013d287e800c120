"""Tests for the biopsy feature analysis and bootstrap jobs, using NumPy reference implementations."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from fitloom.plans import biopsy_features
from fitloom.sources.schemas import BIOPSY_FEATURES
from tests.brute_force import (
    logistic,
    logistic_kkt_violation,
    principal_axes,
    probability,
    standardize,
    unexplained,
)
from tests.support import collect, matrix, read_frame, read_report

FEATURE_NAMES = list(BIOPSY_FEATURES)


@pytest.fixture(scope="module")
def biopsies(data_dir):
    return (
        read_frame(data_dir, "biopsies")
        .dropna()
        .sort_values("biopsy_id", ignore_index=True)
    )


def reference_prune_collinear(biopsies, drop_rule):
    features = [
        name
        for name in FEATURE_NAMES
        if abs(biopsies[name].corr(biopsies.diagnosis)) > 0.6
    ]
    dropped = []
    while True:
        vifs = {
            name: 1 / unexplained(biopsies[features].to_numpy(), i)
            for i, name in enumerate(features)
        }
        candidates = [
            (round(vif, 6) if drop_rule == "highest" else 0, name)
            for name, vif in vifs.items()
            if vif > 5
        ]
        if not candidates:
            return dropped, vifs
        dropped.append(max(candidates)[1])
        features.remove(dropped[-1])


def test_variance_inflation(spark, data_dir, biopsies):
    result = (
        collect(biopsy_features.variance_inflation(spark, data_dir))
        .set_index("feature")
        .loc[FEATURE_NAMES]
    )

    assert_allclose(
        result.unexplained,
        [unexplained(biopsies[FEATURE_NAMES].to_numpy(), i) for i in range(30)],
        rtol=1e-9,
    )
    assert_allclose(result.vif * result.unexplained, 1)


def test_vif_pruning(spark, data_dir, biopsies):
    result = collect(biopsy_features.vif_pruning(spark, data_dir), "dropped_round")

    for drop_rule in ("name", "highest"):
        rows = result[result.drop_rule == drop_rule].set_index("feature")
        dropped, final_vifs = reference_prune_collinear(biopsies, drop_rule)
        assert rows.dropped_round.dropna().to_dict() == {
            name: round_no for round_no, name in enumerate(dropped, 1)
        }
        assert rows.final_vif.dropna().to_dict() == pytest.approx(final_vifs)


def test_principal_components_and_scores(spark, data_dir, out, biopsies):
    loadings = collect(biopsy_features.pca_components(spark, data_dir, out))
    scores = collect(biopsy_features.pca_scores(spark, data_dir), "biopsy_id")

    (standardized,) = standardize(biopsies[FEATURE_NAMES].to_numpy())
    axes, variance_pct = principal_axes(standardized)
    pivoted = loadings.pivot(index="component", columns="feature")
    assert_allclose(pivoted.loading[FEATURE_NAMES], axes, atol=1e-9)
    assert (
        pivoted.loading_rank[FEATURE_NAMES] == np.argsort(np.argsort(-np.abs(axes))) + 1
    ).all(axis=None)
    assert (loadings.is_top == (loadings.loading_rank <= 4)).all()
    assert_allclose(pivoted.cumulative_pct.mean_area, variance_pct.cumsum())
    assert_allclose(matrix(scores.scores), standardized @ axes.T, atol=1e-9)
    assert read_report(out, "explained_variance").set_index("component").cumulative_pct[
        30
    ] == pytest.approx(100)


def test_bootstrap_replicates(spark, data_dir):
    draws = matrix(collect(biopsy_features.bootstrap_replicates(spark, data_dir)).draws)

    assert draws.shape == (read_frame(data_dir, "biopsies").diagnosis.count(), 100)
    assert (draws.sum(axis=0) == len(draws)).all()
    assert 0.34 < (draws == 0).mean() < 0.40
    assert np.unique(draws, axis=1).shape[1] == 100
