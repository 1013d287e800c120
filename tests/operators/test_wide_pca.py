"""Tests for truncated PCA on high-dimensional vectors, validated against a full SVD."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from fitloom.operators import wide_pca
from fitloom.operators.wide_pca import LeadingAxes, LeadingComponents
from fitloom.plans import pictures
from tests import brute_force
from tests.support import collect, examples, matrix, read_images


def assert_leading_components(actual, centred, n_components):
    variances = np.linalg.svd(centred, compute_uv=False) ** 2 / len(centred)
    k = (
        n_components
        if isinstance(n_components, int)
        else (variances.cumsum() <= n_components * variances.sum()).sum() + 1
    )
    axes = matrix(actual.loadings)
    residuals = (
        axes @ centred.T @ centred / len(centred)
        - actual.variance.to_numpy()[:, None] * axes
    )

    assert actual.component.tolist() == list(range(1, k + 1))
    assert_allclose(actual.variance, variances[:k], rtol=1e-6)
    assert_allclose(
        actual.cumulative_pct, 100 * variances.cumsum()[:k] / variances.sum(), rtol=1e-6
    )
    assert_allclose(axes @ axes.T, np.eye(k), atol=1e-9)
    assert (np.linalg.norm(residuals, axis=1) <= 1e-4 * actual.variance).all()
    assert (axes.max(axis=1) >= -axes.min(axis=1)).all()


def test_photo_pca_matches_full_svd(spark, data_dir, out):
    components = collect(
        pictures.photo_principal_components(spark, data_dir, out), "component"
    )
    (standardized,) = brute_force.standardize(
        matrix(read_images(data_dir, "photos32", labelled=False).pixels)
    )
    scores = collect(spark.read.parquet(f"{out}/scores"), "image_id").scores

    assert_leading_components(components, standardized, 0.85)
    assert_allclose(
        matrix(scores), standardized @ matrix(components.loadings).T, atol=1e-8
    )


def test_fits_vectors_whose_covariance_matrix_would_need_20_gb(spark, monkeypatch):
    monkeypatch.setattr(wide_pca, "BROADCAST_BYTES", 4 << 20)
    monkeypatch.setattr(wide_pca, "_SLAB_VALUES", 100_000)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 5)) @ rng.normal(size=(5, 50_000)) + rng.normal(
        1e6, 0.3, (40, 50_000)
    )
    model = LeadingComponents(3, standardize=False, max_block_values=1_000_000).fit(
        examples(spark, vectors)
    )

    assert_leading_components(
        collect(model.component_table(spark)), vectors - vectors.mean(axis=0), 3
    )


def test_finds_all_components_when_eigenvalue_multiplicity_exceeds_block_size(spark):
    rng = np.random.default_rng(1)
    vectors = (
        np.sqrt(np.r_[[2.0] * 100, [1.0] * 150])[:, None]
        * np.linalg.qr(rng.normal(size=(900, 250)))[0].T
    )
    model = LeadingComponents(0.5, standardize=False).fit(
        examples(spark, np.r_[vectors, -vectors])
    )

    assert_leading_components(
        collect(model.component_table(spark)), np.r_[vectors, -vectors], 0.5
    )


def test_reloaded_model_with_all_components_reconstructs_input(spark, out):
    vectors = np.c_[
        np.random.default_rng(2).normal(size=(50, 3)) * [1, 10, 1e4], np.full(50, 0.1)
    ]
    df = examples(spark, np.r_[vectors, vectors[:1]]).withColumn(
        "features", F.expr("if(id < 50, features, null)")
    )
    LeadingComponents(9).fit(df).save(out)
    model = LeadingAxes.load(out)
    reconstructed = collect(model.restore(model.transform(df)), "id").restored

    assert sum(model.variances) == pytest.approx(3)
    assert_allclose(matrix(reconstructed[:50]), vectors, atol=1e-8)
    assert reconstructed[50] is None


@pytest.mark.parametrize("count", [0, 1, 6])
def test_zero_variance_input_yields_no_components(spark, count):
    df = examples(spark, np.full((6, 3), 0.1)).filter(f"id < {count}")
    model = LeadingComponents(0.85).fit(df)

    assert model.component_table(spark).count() == 0
    assert [row.scores for row in model.transform(df).collect()] == [[]] * count


def test_rejects_invalid_parameters(spark):
    df = examples(spark, np.eye(30))

    with pytest.raises(ValueError, match="share between"):
        LeadingComponents(1.0).fit(df)
    with pytest.raises(ValueError, match="max_block_values"):
        LeadingComponents(2, max_block_values=100).fit(df)


def test_skewed_input_files_are_cached_in_bounded_partitions(spark, monkeypatch, out):
    def covariance_product_spy(cached, *scaling):
        partition_sizes.extend(
            row["count"]
            for row in cached.df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_product(cached, *scaling)

    partition_sizes = []
    original_product = wide_pca._covariance_product
    monkeypatch.setattr(wide_pca, "_covariance_product", covariance_product_spy)
    monkeypatch.setattr(wide_pca, "TASK_VALUES", 100 * 5)
    df = examples(spark, np.random.default_rng(0).normal(size=(700, 5)))
    df.repartitionById(6, F.least("id", F.lit(5)).cast("int")).write.parquet(out)
    LeadingComponents(2).fit(spark.read.parquet(out))

    assert sum(partition_sizes) == 700 and max(partition_sizes) < 130
