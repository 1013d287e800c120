"""Truncated PCA for high-dimensional vectors, without materializing the covariance matrix.

Each pass over the data multiplies the covariance by a block of vectors. Randomized power iterations first grow the
block until it captures enough variance (Halko et al., 2011). The basis is then extended with the residuals of the
leading Ritz vectors until each meets the residual tolerance. For d features and k components, memory is O(d * k).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import NotConvergedError
from fitloom.functions.columns import column
from fitloom.operators.scaling import summarize_vectors
from fitloom.runtime.batches import (
    CachedRows,
    Partials,
    core_count,
    map_vectors,
    shared,
    to_lists,
    to_matrix,
)
from fitloom.runtime.bounded import BROADCAST_BYTES, collect_single_row
from fitloom.runtime.stages import Fitted, Learner

MAX_PASSES = 200

# Approximate maximum number of vector elements cached per task.
TASK_VALUES = 1 << 25

_INITIAL_BLOCK_SIZE = 64
_OVERSAMPLES = 10
_MAX_BASIS_BLOCKS = 3
_SLAB_VALUES = 1 << 20

# Variances and residuals below this fraction of the largest variance are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-11

_LinearOperator = Callable[[np.ndarray], np.ndarray]


@dataclass
class LeadingComponents(Learner):
    """Estimate the principal components of an array column, by descending population variance. Ignores null vectors.

    `keep` is the number of components, or the explained variance ratio they must exceed. For each component, the norm
    of `Sv - variance * v` is at most `tolerance` times its variance, which bounds the distance from that variance to an
    eigenvalue of the covariance `S`. Signs are chosen so that the largest-magnitude loading is positive. Constant data
    yields no components. Raises `ValueError` if the required block exceeds `max_block_values` elements.
    """

    keep: int | float
    standardize: bool = True
    tolerance: float = 5e-5
    max_block_values: int = 1 << 25
    seed: int = 0
    features: str = "features"
    output: str = "scores"

    def _fit(self, dataset: DataFrame) -> "LeadingAxes":
        if self.keep <= 0 or (isinstance(self.keep, float) and self.keep >= 1):
            raise ValueError(
                "keep must be a positive count, or a share between 0 and 1"
            )
        with CachedRows(
            _repartition_vectors(
                dataset.select(column(self.features).alias("vector")).dropna()
            )
        ) as rows:
            summary = summarize_vectors(rows.df, "vector")
            has_variance = summary.high > summary.low
            scales = np.where(
                has_variance & self.standardize, np.sqrt(summary.variance), 1.0
            )
            total = float((summary.variance / scales**2)[has_variance].sum())
            axes, variances, errors = np.empty((0, len(scales))), [], []
            if total:
                cov_operator = _covariance_product(rows, summary.mean, scales)
                axes, variances, errors = self._solve(cov_operator, len(scales), total)
        scaling = summary.mean.tolist(), scales.tolist()
        return LeadingAxes(
            axes, variances, errors, total, *scaling, self.features, self.output
        )

    def _solve(
        self, cov_operator: _LinearOperator, dim: int, total: float
    ) -> tuple[np.ndarray, list[float], list[float]]:
        basis, images = self._starting_block(cov_operator, dim, total)
        for _ in range(MAX_PASSES):
            variances, rotation = _ritz_pairs(basis, images)
            count = min(self._needed(variances, total), len(variances))
            block_size = _oversampled_size(count)
            top_eigenvectors = rotation[:, : _MAX_BASIS_BLOCKS * block_size]
            basis = basis @ top_eigenvectors
            images = images @ top_eigenvectors
            variances = variances[:block_size]
            residuals = images[:, :block_size] - basis[:, :block_size] * variances
            errors = np.linalg.norm(residuals, axis=0)
            unconverged = (
                errors > self.tolerance * variances + _ROUNDING_TOLERANCE * variances[0]
            )
            if not unconverged[:count].any():
                axes = basis.T[:count]
                largest_loadings = axes[np.arange(count), np.abs(axes).argmax(axis=1)]
                return (
                    axes * np.sign(largest_loadings)[:, None],
                    variances[:count].tolist(),
                    errors[:count].tolist(),
                )
            new_directions = _orthonormalize(residuals[:, unconverged], basis)
            basis = np.c_[basis, new_directions]
            images = np.c_[images, cov_operator(new_directions)]
        raise NotConvergedError(
            f"The components did not converge in {MAX_PASSES} passes"
        )

    def _starting_block(
        self, cov_operator: _LinearOperator, dim: int, total: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an oversampled orthonormal basis and its images under the covariance operator."""
        rng = np.random.default_rng(self.seed)
        images = np.empty((dim, 0))
        block_size = (
            _INITIAL_BLOCK_SIZE
            if isinstance(self.keep, float)
            else _oversampled_size(self.keep)
        )
        while True:
            block_size = min(block_size, dim)
            if dim * block_size > self.max_block_values:
                raise ValueError(
                    f"{block_size} directions of {dim} values exceed max_block_values"
                )
            basis, _ = np.linalg.qr(
                np.c_[images, rng.normal(size=(dim, block_size - images.shape[1]))]
            )
            images = cov_operator(basis)
            if (
                block_size == dim
                or _oversampled_size(self._needed(_ritz_pairs(basis, images)[0], total))
                <= block_size
            ):
                return basis, images
            block_size *= 2

    def _needed(self, variances: np.ndarray, total: float) -> int:
        return (
            int((variances.cumsum() <= self.keep * total).sum()) + 1
            if isinstance(self.keep, float)
            else self.keep
        )


@dataclass
class LeadingAxes(Fitted):
    """PCA model that adds an array of component scores (null for null vectors). `errors` holds the residual norms."""

    axes: np.ndarray
    variances: list[float]
    errors: list[float]
    total_variance: float
    means: list[float]
    scales: list[float]
    features: str
    output: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = dataset.sparkSession.sparkContext.broadcast(
            (np.array(self.means), (self.axes / self.scales).T)
        )
        scores = map_vectors(
            column(self.features),
            lambda vectors: (vectors - state.value[0]) @ state.value[1],
        )
        return dataset.withColumn(self.output, scores)

    def restore(self, scores_df: DataFrame, output: str = "restored") -> DataFrame:
        """Add an approximate reconstruction of the original vectors from their component scores."""
        state = scores_df.sparkSession.sparkContext.broadcast(
            (np.array(self.means), self.axes * self.scales)
        )
        reconstructed = map_vectors(
            column(self.output), lambda scores: state.value[0] + scores @ state.value[1]
        )
        return scores_df.withColumn(output, reconstructed)

    def component_table(self, spark: SparkSession) -> DataFrame:
        """Return loadings, explained variance (absolute, %, cumulative %) and residual norm per 1-based component."""
        variance_pct = 100 * np.array(self.variances) / (self.total_variance or 1)
        columns = {
            "component": np.arange(1, len(self.axes) + 1, dtype=np.int32),
            "loadings": to_lists(self.axes),
            "variance": np.array(self.variances),
            "variance_pct": variance_pct,
            "cumulative_pct": variance_pct.cumsum(),
            "error": np.array(self.errors),
        }
        return spark.createDataFrame(pa.table(columns))

    def saved_state(self) -> dict:
        return {
            **super().saved_state(),
            "axes": self.component_table(SparkSession.active()),
        }

    @classmethod
    def from_saved_state(cls, axes: DataFrame, **state) -> "LeadingAxes":
        loadings = to_matrix(axes.toArrow().sort_by("component")["loadings"])
        return cls(loadings.reshape(len(loadings), len(state["means"])), **state)


def _repartition_vectors(df: DataFrame) -> DataFrame:
    """Balance vectors across partitions of bounded size. File size is unreliable: small files can hold many values."""
    n_values = collect_single_row(
        df.agg(F.zeroifnull(F.sum(F.size("vector"))).alias("values"))
    )["values"]
    n_cores = core_count(df.sparkSession)
    n_partitions = n_cores * (1 + n_values // (n_cores * TASK_VALUES))
    return (
        df.withColumn("origin", F.spark_partition_id())
        .repartition(n_partitions, "vector", "origin")
        .drop("origin")
    )


def _covariance_product(
    rows: CachedRows, means: np.ndarray, scales: np.ndarray
) -> _LinearOperator:
    """Return an operator that multiplies the scaled covariance by a matrix, in one pass per broadcast-sized chunk."""

    def multiply_chunk(directions: np.ndarray) -> np.ndarray:
        with shared(
            rows.df.sparkSession, (means, directions / scales[:, None])
        ) as state:

            def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Partials:
                center, weights = state.value
                sums = np.zeros(weights.shape)
                slice_size = max(64, _SLAB_VALUES // len(center))
                for batch in batches:
                    for start in range(0, len(batch), slice_size):
                        centered = (
                            to_matrix(batch["vector"][start : start + slice_size])
                            - center
                        )
                        sums += centered.T @ (centered @ weights)
                yield 0, sums

            return rows.reduce(compute_partial_sums, directions.nbytes)[0] / (
                rows.count * scales[:, None]
            )

    def multiply(directions: np.ndarray) -> np.ndarray:
        n_chunks = min(1 + directions.nbytes // BROADCAST_BYTES, directions.shape[1])
        return np.column_stack(
            [
                multiply_chunk(chunk)
                for chunk in np.array_split(directions, n_chunks, axis=1)
            ]
        )

    return multiply


def _oversampled_size(count: int) -> int:
    """Return the block size for `count` components. Oversampling widens the spectral gap, speeding up convergence."""
    return count + max(count // 2, _OVERSAMPLES)


def _ritz_pairs(basis: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values (variances) in descending order, and the rotation from the basis to the Ritz vectors."""
    variances, rotation = np.linalg.eigh(basis.T @ images)
    return variances[::-1].clip(min=0), np.ascontiguousarray(rotation[:, ::-1])


def _orthonormalize(directions: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize directions against a basis, dropping dependent ones. A second pass corrects rounding errors."""
    directions = directions / np.linalg.norm(directions, axis=0)
    for _ in range(2):
        directions = directions - basis @ (basis.T @ directions)
        eigvals, eigvecs = np.linalg.eigh(directions.T @ directions)
        directions = directions @ (
            eigvecs[:, eigvals > _ROUNDING_TOLERANCE]
            / np.sqrt(eigvals[eigvals > _ROUNDING_TOLERANCE])
        )
    return directions
