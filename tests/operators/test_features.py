"""Tests for imputers, encoders and scalers, standalone and in a saved pipeline."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from fitloom.operators.scaling import MinMaxScaler, StandardScaler
from fitloom.runtime.bounded import create_local_df
from tests.support import collect, examples, matrix


def make_colour_table(spark, *colours):
    return create_local_df(spark, enumerate(colours), "id int, colour string")


@pytest.mark.parametrize(
    ("scaler", "expected", "of_constant"),
    [
        (MinMaxScaler(), [0.625, 1, 0.25, 0], 0),
        (MinMaxScaler(low=-2, high=2), [0.5, 2, -1, -2], -2),
        (StandardScaler(), [0.412393, 1.402136, -0.577350, -1.237179], 0),
        (StandardScaler(with_std=False), [1.25, 4.25, -1.75, -3.75], 0),
    ],
)
def test_scalers(spark, scaler, expected, of_constant):
    df = examples(spark, np.c_[[15, 18, 12, 10], [0.1] * 4])

    actual = matrix(collect(scaler.fit(df).transform(df), "id").features)
    assert_allclose(actual.T, [expected, [of_constant] * 4], atol=1e-6)


@pytest.mark.parametrize("scaler", [MinMaxScaler(), StandardScaler()])
def test_scaler_fitted_on_empty_input_is_noop(spark, scaler):
    df = examples(spark, np.full((1, 2), 3.0))

    assert scaler.fit(df.filter("id < 0")).transform(df).first().features == [3, 3]
