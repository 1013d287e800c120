"""Single-pass means and covariances.

Partial results are centred before they are merged (Chan, Golub and LeVeque, 1979), so columns with
a large mean lose no precision and a constant column has a variance of exactly 0.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import column
from fitloom.runtime.batches import Partials, reduce_partitions
from fitloom.runtime.bounded import collect_single_row

# Use Spark's built-in aggregates up to this many columns; beyond that there are too many pairs for codegen.
MAX_NARROW_COLUMNS = 6

# A centred sum of squares below this fraction of the column's raw sum of squares is rounding error.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of named columns."""

    names: tuple[str, ...]
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlations, NaN where either column is constant."""
        return _correlation(self.covariance, np.outer(self.deviation, self.deviation))

    def of(self, cols: Sequence[str]) -> "Moments":
        """Return the moments for a subset of the columns without rescanning the data."""
        indices = [self.names.index(name) for name in cols]
        return Moments(
            tuple(cols),
            self.count,
            self.mean[indices],
            self.covariance[np.ix_(indices, indices)],
        )


@dataclass(frozen=True)
class PairwiseMoments:
    """Count, sample covariance and correlation for each column pair, over pairwise-complete rows."""

    count: np.ndarray
    covariance: np.ndarray
    correlation: np.ndarray


def moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Compute moments over rows with no missing values in `cols`. All moments are 0 if there are no such rows."""
    complete_df = _cast_to_double(df, cols).dropna()
    num_cols = len(cols)
    if num_cols > MAX_NARROW_COLUMNS:
        count, mean, _, scatter = _compute_pairwise_sums(complete_df)
        return Moments(
            tuple(cols), int(count[0, 0]), np.diag(mean), scatter / max(count[0, 0], 1)
        )
    summary = collect_single_row(
        complete_df.agg(
            F.count("*").alias("count"),
            F.array(*map(F.avg, complete_df.columns)).alias("mean"),
            F.array(
                *[
                    F.covar_pop(*pair)
                    for pair in combinations_with_replacement(complete_df.columns, 2)
                ]
            ).alias("pairs"),
        )
    )
    covariance = np.zeros((num_cols, num_cols))
    upper_indices = np.triu_indices(num_cols)
    covariance[upper_indices] = covariance.T[upper_indices] = [
        value or 0.0 for value in summary["pairs"]
    ]
    return Moments(
        tuple(cols),
        summary["count"],
        np.array([value or 0.0 for value in summary["mean"]]),
        covariance,
    )


def pairwise_moments(df: DataFrame, cols: Sequence[str]) -> PairwiseMoments:
    """Compute moments for each column pair over rows where both are present. Undefined values are NaN."""
    count, _, sum_sq, scatter = _compute_pairwise_sums(_cast_to_double(df, cols))
    covariance = np.where(count > 1, scatter / np.maximum(count - 1, 1), np.nan)
    return PairwiseMoments(
        count.astype(np.int64),
        covariance,
        _correlation(scatter, np.sqrt(sum_sq * sum_sq.T)),
    )


def _cast_to_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(
        [column(name).cast("double").alias(f"c{i}") for i, name in enumerate(cols)]
    )


def _correlation(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.clip(numerator / np.where(denominator > 0, denominator, np.nan), -1, 1)


def _compute_pairwise_sums(df: DataFrame) -> np.ndarray:
    """Return four stacked matrices. Over rows where columns i and j are both present, entry (i, j) holds
    the row count, the mean of i, the centred sum of squares of i, and the centred sum of products.
    """

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Partials:
        for batch in batches:
            yield 0, _compute_batch_sums(
                np.column_stack(
                    [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                )
            )

    num_cols = len(df.columns)
    sums = reduce_partitions(df, summarize_partition, _merge_sums).get(
        0, np.zeros((4, num_cols, num_cols))
    )
    count, mean, sum_sq, _ = sums
    raw_sum_sq = np.diag(sum_sq + count * mean**2)[:, None]
    sum_sq[sum_sq <= _ROUNDING_TOLERANCE**2 * raw_sum_sq] = 0.0
    return sums


def _compute_batch_sums(values: np.ndarray) -> np.ndarray:
    is_present = ~np.isnan(values)
    median = np.nan_to_num(
        np.sort(values, axis=0)[is_present.sum(axis=0) // 2, np.arange(values.shape[1])]
    )
    shifted = np.where(is_present, values - median, 0.0)
    mask = is_present.astype(np.float64)
    count = mask.T @ mask
    sums = shifted.T @ mask
    raw_sum_sq = (shifted * shifted).T @ mask
    divisor = np.maximum(count, 1)
    sum_sq = raw_sum_sq - sums * sums / divisor
    sum_sq[sum_sq <= _ROUNDING_TOLERANCE * raw_sum_sq] = 0.0
    return np.stack(
        [
            count,
            median[:, None] + sums / divisor,
            sum_sq,
            shifted.T @ shifted - sums * sums.T / divisor,
        ]
    )


def _merge_sums(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    count, delta = a[0] + b[0], b[1] - a[1]
    b_fraction = b[0] / np.maximum(count, 1)
    weight = a[0] * b_fraction
    mean = np.where(a[0] > 0, a[1] + delta * b_fraction, b[1])
    return np.stack(
        [
            count,
            mean,
            a[2] + b[2] + weight * delta**2,
            a[3] + b[3] + weight * (delta * delta.T),
        ]
    )
