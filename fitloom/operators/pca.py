"""Principal component analysis (PCA): a single-pass fit, with linear forward and inverse transforms."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.columns import all_not_null, column
from fitloom.functions.vectors import linear_scores
from fitloom.operators.moments import Moments, moments
from fitloom.runtime.bounded import create_local_df
from fitloom.runtime.stages import Fitted, Learner


@dataclass
class PrincipalComponents(Learner):
    """PCA estimator that computes covariance eigenvectors over complete rows, ordered by descending variance.

    `keep` is the number of components, the explained variance ratio they must exceed, or None for all.
    `positive` fixes each component's sign so that its `largest` loading, or the `sum` of its loadings, is positive.
    """

    columns: Sequence[str]
    keep: int | float | None = None
    standardize: bool = True
    positive: Literal["largest", "sum"] = "largest"
    output: str = "scores"

    def _fit(self, dataset: DataFrame) -> "PrincipalAxes":
        return self.from_moments(moments(dataset, self.columns))

    def from_moments(self, stats: Moments) -> "PrincipalAxes":
        """Fit from precomputed moments."""
        stats = stats.of(self.columns)
        scales = np.where(
            (stats.deviation > 0) & self.standardize, stats.deviation, 1.0
        )
        variances, eigenvectors = np.linalg.eigh(
            stats.covariance / np.outer(scales, scales)
        )
        variances = np.maximum(variances[::-1], 0)
        axes = eigenvectors.T[::-1]
        ratios = variances / (variances.sum() or 1.0)
        largest_loadings = axes[
            np.arange(len(axes)), np.abs(axes).round(12).argmax(axis=1)
        ]
        sign_reference = {"largest": largest_loadings, "sum": axes.sum(axis=1)}[
            self.positive
        ]
        axes = axes * np.where(sign_reference < 0, -1, 1)[:, None]
        k = (
            int((ratios.cumsum() <= self.keep).sum()) + 1
            if isinstance(self.keep, float)
            else self.keep
        )
        return PrincipalAxes(
            list(self.columns),
            stats.mean.tolist(),
            scales.tolist(),
            axes[:k].tolist(),
            ratios.tolist(),
            self.output,
        )


@dataclass
class PrincipalAxes(Fitted):
    """Fitted PCA model that adds an array of component scores. Rows with a null input get null scores."""

    columns: list[str]
    means: list[float]
    scales: list[float]
    axes: list[list[float]]
    variance_shares: list[float]
    output: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centred = F.array(
            *[column(name) - mean for name, mean in zip(self.columns, self.means)]
        )
        scores = linear_scores(
            "_centred", np.divide(self.axes, self.scales), np.zeros(len(self.axes))
        )
        centred_df = dataset.withColumn(
            "_centred", F.when(all_not_null(self.columns), centred)
        )
        return centred_df.withColumn(self.output, scores).drop("_centred")

    def restore(self, scored_df: DataFrame, output_col: str = "restored") -> DataFrame:
        """Add an array of the inputs reconstructed from the scores, approximate if components were dropped."""
        weights = np.array(self.axes).T * np.array(self.scales)[:, None]
        return scored_df.withColumn(
            output_col, linear_scores(self.output, weights, self.means)
        )

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return individual and cumulative explained variance percentages, including for dropped components."""
        percentages = [100 * ratio for ratio in self.variance_shares]
        rows = zip(range(1, len(percentages) + 1), percentages, accumulate(percentages))
        return create_local_df(
            spark, rows, "component int, variance_pct double, cumulative_pct double"
        )

    def loading_table(self, spark: SparkSession) -> DataFrame:
        """Return the loadings of the retained components, ranked by absolute value within each component."""
        rows = [
            (component, self.columns[col_index], axis[col_index], rank)
            for component, axis in enumerate(self.axes, 1)
            for rank, col_index in enumerate(
                np.argsort(-np.abs(axis).round(12), kind="stable"), 1
            )
        ]
        return create_local_df(
            spark,
            rows,
            "component int, feature string, loading double, loading_rank int",
        )
