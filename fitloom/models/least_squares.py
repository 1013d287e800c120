"""Single-pass least squares, ridge, lasso and polynomial regression.

Each group of rows, such as a fold, is reduced to the R factor of the QR decomposition of `[1, features,
label]` (Demmel et al., 2012). These factors are sufficient to fit any union of groups with any penalty
and to evaluate the fit on any group. Unlike the normal equations, they stay accurate at high degrees.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.errors import NoRowsError
from fitloom.functions.columns import column
from fitloom.models.linear import LinearModel, minimize_quadratic
from fitloom.models.selection import Trial
from fitloom.runtime.batches import (
    Partials,
    group_indices_by_value,
    reduce_partitions,
    to_matrix,
)
from fitloom.runtime.bounded import collect_single_row
from fitloom.runtime.stages import Fitted, Learner

Penalty = Literal["none", "ridge", "lasso"]

# Variation below this fraction of a column's norm is treated as floating-point error.
_NOISE = 1e-12


@dataclass(frozen=True)
class RowFactor:
    """Sufficient statistics for least squares, stored as an R factor. Adding two factors combines their rows."""

    triangle: np.ndarray

    def __add__(self, other: "RowFactor") -> "RowFactor":
        return RowFactor(_qr_r_factor(self.triangle, other.triangle))

    @property
    def count(self) -> int:
        """The number of rows."""
        return round(self.triangle[0, 0] ** 2)

    def leading(self, n_features: int) -> "RowFactor":
        """Return the factor restricted to the first `n_features` features."""
        return RowFactor(_qr_r_factor(self.triangle[:, [*range(n_features + 1), -1]]))

    def fit(self, penalty: Penalty = "none", alpha: float = 0.0) -> LinearModel:
        """Minimize RSS, `RSS + alpha * sum(w^2)` or `RSS / 2n + alpha * sum(|w|)`, with an unpenalized intercept.

        If the unpenalized solution is not unique, return the one with minimum-norm coefficients.
        """
        means = self.triangle[0, 1:] / self.triangle[0, 0]
        design = self.triangle[1:, 1:-1]
        target = self.triangle[1:, -1]
        non_constant = np.linalg.norm(design, axis=0) > _NOISE * np.linalg.norm(
            self.triangle[:, 1:-1], axis=0
        )
        design = design[:, non_constant]
        zeros = np.zeros(non_constant.sum())
        weights = np.zeros(len(non_constant))
        if penalty == "lasso":
            penalties = zeros + alpha * self.count
            weights[non_constant] = minimize_quadratic(
                design.T @ design, -design.T @ target, penalties, zeros
            )
        else:
            shrinkage = np.diag(zeros + np.sqrt({"none": 0.0, "ridge": alpha}[penalty]))
            weights[non_constant] = np.linalg.lstsq(
                np.vstack([design, shrinkage]), np.r_[target, zeros], _NOISE
            )[0]
        return LinearModel(weights.tolist(), float(means[-1] - means[:-1] @ weights))

    def mse(self, model: LinearModel) -> float:
        """Return the model's mean squared error on the rows summarized by this factor."""
        residuals = self.triangle @ np.r_[model.intercept, model.coefficients, -1]
        return float(residuals @ residuals) / self.count


def factorize_groups(
    df: DataFrame, features: str, label: str, group_key: Column
) -> dict[int, RowFactor]:
    """Compute one factor per value of a low-cardinality integer `group_key`. Raises `NoRowsError` on empty input."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Partials:
        for batch in batches:
            matrix = np.column_stack(
                [np.ones(len(batch)), to_matrix(batch[0]), batch[1].to_numpy()]
            )
            for group_id, indices in group_indices_by_value(batch[2].to_numpy()):
                yield group_id, _qr_r_factor(matrix[indices])

    input_df = df.select(
        column(features), column(label).cast("double"), group_key.alias("_group")
    )
    r_factors = reduce_partitions(input_df, summarize, _qr_r_factor)
    if not r_factors:
        raise NoRowsError
    return {group_id: RowFactor(r_factors[group_id]) for group_id in sorted(r_factors)}


def held_out_errors(
    folds: Sequence[RowFactor], penalty: Penalty = "none", alpha: float = 0.0
) -> list[float]:
    """Return the mean squared error on each fold for a model trained on the remaining folds."""
    if len(folds) < 2:
        raise ValueError("Cross-validation needs rows in at least two folds")
    return [
        fold.mse(reduce(add, [*folds[:i], *folds[i + 1 :]]).fit(penalty, alpha))
        for i, fold in enumerate(folds)
    ]


def cross_validate_degrees(
    folds: Sequence[RowFactor], degrees: Sequence[int]
) -> list[Trial]:
    """Cross-validate polynomial degrees using fold factors computed from `Powers` of the highest degree."""
    return [
        Trial({"degree": d}, held_out_errors([fold.leading(d) for fold in folds]))
        for d in degrees
    ]


@dataclass
class LeastSquares(Learner):
    """Linear regression with an optional ridge or lasso penalty on the unscaled coefficients."""

    penalty: Penalty = "none"
    alpha: float = 1.0
    features: str = "features"
    label: str = "label"
    output: str = "prediction"

    def _fit(self, dataset: DataFrame) -> LinearModel:
        model = factorize_groups(dataset, self.features, self.label, F.lit(0))[0].fit(
            self.penalty, self.alpha
        )
        return LinearModel(
            model.coefficients, model.intercept, self.features, self.output
        )


@dataclass
class Powers(Fitted):
    """Adds polynomial features (powers 1 to `degree`) of a column after scaling its training range to [-1, 1]."""

    column: str
    degree: int
    centre: float
    radius: float
    output: str = "features"

    @classmethod
    def spanning(cls, df: DataFrame, col_name: str, degree: int) -> "Powers":
        """Create a `Powers` transformer scaled to the column's minimum and maximum."""
        bounds = collect_single_row(
            df.agg(
                F.min(column(col_name)).alias("low"),
                F.max(column(col_name)).alias("high"),
            )
        )
        low, high = (float(bounds[key] or 0) for key in ("low", "high"))
        return cls(col_name, degree, (low + high) / 2, (high - low) / 2 or 1.0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = (column(self.column) - self.centre) / self.radius
        return dataset.withColumn(
            self.output,
            F.array(*[scaled**power for power in range(1, self.degree + 1)]),
        )


@dataclass
class PolynomialRegression(Learner):
    """Least-squares polynomial regression on a single column."""

    column: str
    degree: int = 2
    label: str = "label"
    output: str = "prediction"

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        powers = Powers.spanning(dataset, self.column, self.degree)
        linear_model = LeastSquares(label=self.label, output=self.output).fit(
            powers.transform(dataset)
        )
        return PipelineModel([powers, linear_model])


def _qr_r_factor(*blocks: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack(blocks), mode="r")
