"""Tests for column expressions against known expected values."""

import datetime

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from fitloom.functions import vectors
from fitloom.functions.hashing import uniform
from fitloom.functions.vectors import constant_vector
from tests.support import collect


@pytest.fixture
def value(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


def utc_timestamp(text):
    return F.lit(f"{text}Z").cast("timestamp")


def test_gramian_angular_field(value):
    assert value(vectors.gramian_angular_field(constant_vector([0, 1, 2]))) == [
        1,
        0,
        -1,
        0,
        -1,
        0,
        -1,
        0,
        1,
    ]
    assert_allclose(
        value(vectors.gramian_angular_field(constant_vector([0.3, 0.3]))), [1] * 4
    )


def test_softmax_is_numerically_stable_for_large_logits(value):
    assert_allclose(
        value(vectors.softmax(constant_vector([1000, 1000, -1000]))), [0.5, 0.5, 0]
    )
    assert value(vectors.log_softmax(constant_vector([1000, -1000]))) == [0, -2000]


def test_activations_argmax_and_one_hot_labels(value):
    assert value(
        F.array(vectors.sigmoid(F.lit(0.0)), vectors.sigmoid(F.lit(-1e4)))
    ) == [0.5, 0]
    assert value(
        F.array(vectors.relu(F.lit(-2.0)), vectors.relu(F.lit(-2.0), 0.01))
    ) == [0, -0.02]
    assert (
        value(vectors.argmax_class(constant_vector([1, 3, 3]), ["a", "b", "c"])) == "b"
    )
    assert value(
        F.array(*[vectors.label_vector(F.lit(label), 3) for label in (1, 3)])
    ) == [[0, 1, 0], None]


@pytest.mark.parametrize("width", [0, 3, 100])
def test_linear_score_supports_any_vector_length(spark, width):
    weights = np.linspace(-1e-7, 5, width)
    df = spark.range(1).select(constant_vector(range(width)).alias("odd.name"))

    (score,) = df.select(vectors.linear_score("odd.name", weights, 2)).first()
    assert score == pytest.approx(weights @ range(width) + 2)


def test_reshape_and_transpose_match_numpy(value):
    tensor = np.arange(24).reshape(2, 3, 4)
    flat = constant_vector(range(24))

    assert value(vectors.reshape(flat, (2, 3, 4))) == tensor.tolist()
    assert (
        value(vectors.transpose(flat, (2, 3, 4), (2, 0, 1)))
        == tensor.transpose(2, 0, 1).ravel().tolist()
    )


@pytest.mark.parametrize("size", [None, 0, 23, 25])
def test_reshape_and_transpose_raise_on_shape_mismatch(value, size):
    flat = (
        F.lit(None).cast("array<double>")
        if size is None
        else constant_vector(range(size))
    )

    for invalid_expr in (
        vectors.reshape(flat, (2, 3, 4)),
        vectors.transpose(flat, (2, 3, 4), (2, 0, 1)),
    ):
        with pytest.raises(Exception, match="does not fit the shape 2 x 3 x 4"):
            value(invalid_expr)


def test_hash_based_samples_are_uniform_and_independent(spark):
    samples = collect(
        spark.range(20_000).select(
            [uniform(name, F.col("id")).alias(name) for name in "ab"]
        )
    )

    assert_allclose(samples.a.quantile([0, 0.25, 0.5, 1]), [0, 0.25, 0.5, 1], atol=0.02)
    assert abs(samples.a.corr(samples.b)) < 0.03
