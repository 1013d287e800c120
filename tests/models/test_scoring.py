"""Tests for layer-by-layer scoring from a weight table."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import PythonException

from fitloom.neural.architectures import ConvolutionalLayout, Input
from fitloom.neural.network import Network
from fitloom.neural.replica import forward
from fitloom.neural.scoring import PretrainedClassifier
from fitloom.runtime.bounded import create_local_df


def test_layerwise_scoring_matches_forward_pass(spark):
    layout = ConvolutionalLayout(
        2, [3, 2], [(3, 2), (2, 3)], "same", batch_norm="after", head_units=5
    )
    input_spec = Input((9, 13, 2), scale=2, shift=-1)
    rng = np.random.default_rng(0)
    architecture = layout.build(input_spec, 3)
    weights = architecture.initial_weights(0)
    weights = weights + rng.uniform(0, 0.1, len(weights))
    classifier = PretrainedClassifier(
        layout, input_spec, 3, Network(architecture, weights).weight_table(spark)
    )
    pixels = rng.random((6, 9 * 13 * 2))

    def score_images(images):
        images_df = create_local_df(
            spark, enumerate(images), "id long, pixels array<double>"
        )
        return sorted(classifier.with_scores(images_df).collect())

    *valid_rows, null_row = score_images([*pixels.tolist(), None])
    expected = forward(architecture, architecture.views(weights), pixels)[1]
    assert_allclose([row.scores for row in valid_rows], expected, atol=1e-12)
    assert [row.prediction for row in valid_rows] == expected.argmax(axis=1).tolist()
    assert (null_row.features, null_row.scores, null_row.prediction) == (
        None,
        None,
        None,
    )
    with pytest.raises(PythonException, match="do not fit"):
        score_images([[1.0]])
