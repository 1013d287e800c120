"""Scalers for feature vectors.

Unlike MLlib's scalers, these use the population standard deviation and map a constant feature to 0,
or to the lower bound of the target range.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import column, columns
from fitloom.functions.vectors import constant_vector
from fitloom.runtime.bounded import collect_bounded
from fitloom.runtime.stages import Fitted, Learner

MAX_SUMMARIES = 10_000


@dataclass(frozen=True)
class VectorSummary:
    """Row count and per-feature mean, population variance, min and max of a vector column."""

    count: int
    mean: np.ndarray
    variance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __add__(self, other: "VectorSummary") -> "VectorSummary":
        count = self.count + other.count
        delta = other.mean - self.mean
        self_weight = self.count / count
        other_weight = other.count / count
        variance = (
            self_weight * self.variance
            + other_weight * other.variance
            + self_weight * other_weight * delta**2
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return VectorSummary(
            count, self.mean + other_weight * delta, variance, low, high
        )


def summarize_groups(
    df: DataFrame, features: str, *by: str
) -> dict[tuple, VectorSummary]:
    """Summarize a vector column per group in one aggregation."""
    metrics = ("mean", "variance", "min", "max")
    summary = Summarizer.metrics("count", *metrics).summary(
        array_to_vector(column(features))
    )
    grouped_df = df.groupBy(columns(by) or F.lit(True)).agg(summary.alias("_summary"))
    vectors = F.array(
        *[vector_to_array(F.col("_summary")[metric]) for metric in metrics]
    )
    stats_df = grouped_df.select(
        *columns(by), F.col("_summary.count").alias("_count"), vectors.alias("_vectors")
    )
    summaries = {}
    for row in collect_bounded(stats_df, MAX_SUMMARIES, "groups"):
        count = row["_count"]
        mean, variance, low, high = np.array(row["_vectors"])
        summaries[tuple(row[name] for name in by)] = VectorSummary(
            count, mean, variance * (1 - 1 / count), low, high
        )
    return summaries


def summarize_vectors(df: DataFrame, features: str = "features") -> VectorSummary:
    """Summarize a vector column over all rows. Empty input yields a summary with empty arrays."""
    return summarize_groups(df, features).get((), VectorSummary(0, *np.empty((4, 0))))


@dataclass
class StandardScaler(Learner):
    """Centers each feature and, if `with_std` is true, divides it by its population standard deviation."""

    features: str = "features"
    with_std: bool = True

    def _fit(self, dataset: DataFrame) -> "Rescaler":
        summary = summarize_vectors(dataset, self.features)
        spans = np.where(
            (summary.high > summary.low) & self.with_std, np.sqrt(summary.variance), 1.0
        )
        return Rescaler(self.features, summary.mean.tolist(), spans.tolist())


@dataclass
class MinMaxScaler(Learner):
    """Scales each feature's training range to `[low, high]`. Values outside the training range are not clipped."""

    features: str = "features"
    low: float = 0.0
    high: float = 1.0

    def _fit(self, dataset: DataFrame) -> "Rescaler":
        summary = summarize_vectors(dataset, self.features)
        spans = np.where(
            summary.high > summary.low, summary.high - summary.low, 1.0
        ) / (self.high - self.low)
        return Rescaler(
            self.features, (summary.low - self.low * spans).tolist(), spans.tolist()
        )


@dataclass
class Rescaler(Fitted):
    """Rescales each feature as `(value - origin) / span`. This is a no-op if fitted on an empty dataset."""

    features: str
    origins: list[float]
    spans: list[float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.origins:
            return dataset
        origins = constant_vector(self.origins)
        spans = constant_vector(self.spans)
        scaled = F.transform(
            column(self.features), lambda value, i: (value - origins[i]) / spans[i]
        )
        return dataset.withColumn(self.features, scaled)
