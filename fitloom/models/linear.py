"""Fitted linear models and the shared L1-regularized quadratic solver used to train them."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from fitloom.errors import NotConvergedError
from fitloom.functions.vectors import linear_score
from fitloom.runtime.algebra import solve
from fitloom.runtime.bounded import create_local_df
from fitloom.runtime.stages import Fitted

STEPS_PER_VALUE = 50


@dataclass
class LinearModel(Fitted):
    """Adds a prediction column computed as `dot(features, coefficients) + intercept`."""

    coefficients: list[float]
    intercept: float
    features: str = "features"
    output: str = "prediction"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.output, self.score())

    def score(self) -> Column:
        """Return the linear score as a column expression."""
        return linear_score(self.features, self.coefficients, self.intercept)

    def coefficient_table(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Return a DataFrame of `term` and `coefficient`, with one row per feature and one for the intercept."""
        rows = [
            *zip(names, self.coefficients, strict=True),
            ("intercept", self.intercept),
        ]
        return create_local_df(spark, rows, "term string, coefficient double")


def minimize_quadratic(
    hessian: np.ndarray, slope: np.ndarray, l1_penalties: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimize a quadratic plus `sum(l1_penalties * |x|)`, where `slope` is the quadratic's gradient at `start`.

    Uses an active-set method: solve for the free variables with their signs fixed, stop at the first
    zero crossing, and free the zero variable that most violates the optimality (KKT) conditions.
    Unlike coordinate descent, this reaches the exact minimum even with highly collinear features.
    """
    scale = np.sqrt(np.maximum(np.diag(hessian), 1e-30))
    # A small damping term keeps the system nonsingular when features are linearly dependent.
    scaled_hessian = hessian / np.outer(scale, scale) + 1e-13 * np.eye(len(scale))
    x0 = start * scale
    slope = slope / scale
    penalties = l1_penalties / scale
    if not penalties.any():
        return start - solve(scaled_hessian, slope) / scale
    x, signs = x0.copy(), np.sign(x0)
    for _ in range(STEPS_PER_VALUE * len(scale)):
        is_free = (signs != 0) | (penalties == 0)
        step = np.zeros(len(scale))
        gradient = slope + scaled_hessian @ (x - x0) + penalties * signs
        step[is_free] = -solve(
            scaled_hessian[np.ix_(is_free, is_free)], gradient[is_free]
        )
        zero_crossings = np.flatnonzero((penalties > 0) & ((x + step) * signs < 0))
        if len(zero_crossings):
            first_crossing = zero_crossings[
                np.argmin(-x[zero_crossings] / step[zero_crossings])
            ]
            x -= step * (x[first_crossing] / step[first_crossing])
            x[first_crossing] = signs[first_crossing] = 0.0
            continue
        x += step
        gradient = slope + scaled_hessian @ (x - x0)
        violations = np.where(is_free, 0.0, np.abs(gradient) - penalties * (1 + 1e-9))
        if violations.max() <= 0:
            return x / scale
        signs[violations.argmax()] = -np.sign(gradient[violations.argmax()])
    raise NotConvergedError(
        f"No minimum was found in {STEPS_PER_VALUE * len(scale)} steps"
    )
