"""L2-regularised logistic regression that fits partition-local category coefficients on the executors.

Rows are hash-partitioned by category into partitions of bounded size. A category is local if all its rows fall in one
partition. Given the common coefficients (the intercept, the dense features and the remaining categories), each task
solves for its local coefficients with Newton's method. The reduced objective is convex in the common coefficients and
has the same minimum, which the driver finds with L-BFGS. Each pass therefore sends the driver gradients for the common
coefficients only.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.errors import NotConvergedError
from fitloom.functions.columns import column
from fitloom.operators.sparse_encoding import SparseIndicators, with_category_values
from fitloom.runtime.batches import CachedRows, Partials, core_count, shared, to_matrix
from fitloom.runtime.bounded import BROADCAST_BYTES
from fitloom.runtime.storage import materialize, release

# Target number of values per partition.
PART_VALUES = 1 << 22
MAX_COMMON = BROADCAST_BYTES // 8

_MIN_PARTITION_ROWS = 20_000
_VALUES_BESIDE_FEATURES = 6

# A category that would fill more than this fraction of a partition is a hot key and is not used for partitioning.
_HOT_KEY_FRACTION = 0.25

# The preconditioner uses the full Hessian block for this many coefficients, and the diagonal for the rest.
_BLOCK_SIZE = 128
_LBFGS_HISTORY_SIZE = 20
_MAX_LOCAL_STEPS = 500
_LOCAL_TOLERANCE = 1e-7
_ROUNDING_TOLERANCE = 1e-12


class _SumKind(IntEnum):
    OBJECTIVE = 0
    SLOPE = 1
    DIAGONAL = 2
    BLOCK = 3


_Sums = dict[int, np.ndarray]


def fit_sparse_logistic(
    labelled: DataFrame,
    indicators: SparseIndicators,
    label: str,
    cost: float,
    tolerance: float,
    max_iterations: int,
) -> tuple[DataFrame, list[float], float]:
    """Fit the model and return the categories with their `coefficient`, the dense coefficients and the intercept.

    Both classes must be present. The fit converges when no gradient component exceeds `tolerance` times the square
    root of its Hessian diagonal entry.
    """
    spark = labelled.sparkSession
    num_dense = 1 + indicators.dense
    examples, num_partitions = _partition_examples(labelled, indicators, label)
    common_positions = _common_positions(examples)
    with CachedRows(
        examples.repartitionById(num_partitions, "part").drop("part")
    ) as cached_rows:

        def evaluate(weights: np.ndarray) -> _Sums:
            with shared(spark, (common_positions, weights)) as broadcast_params:

                def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Partials:
                    for partition in _fit_partition(
                        batches, *broadcast_params.value, cost
                    ):
                        yield from partition.sums()

                sums = cached_rows.reduce(compute_partial_sums, 2 * weights.nbytes)
            is_penalised = np.arange(len(weights)) > 0
            penalty_block = np.diag(is_penalised[: len(sums[_SumKind.BLOCK])])
            penalties = (
                weights[1:] @ weights[1:] / 2,
                weights * is_penalised,
                is_penalised,
                penalty_block,
            )
            return {
                kind: sums[kind] + penalty for kind, penalty in zip(_SumKind, penalties)
            }

        weights = _minimise(
            evaluate,
            np.zeros(num_dense + len(common_positions)),
            tolerance,
            max_iterations,
        )
        with shared(spark, (common_positions, weights)) as fitted_params:

            def compute_local_coefficients(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for partition in _fit_partition(batches, *fitted_params.value, cost):
                    yield pa.record_batch(
                        {
                            "position": partition.positions,
                            "coefficient": partition.coefficients,
                        }
                    )

            weights_df = cached_rows.df.mapInArrow(
                compute_local_coefficients, "position bigint, coefficient double"
            )
            weights_df = weights_df.union(
                spark.createDataFrame(
                    pa.table(
                        {
                            "position": common_positions,
                            "coefficient": weights[num_dense:],
                        }
                    )
                )
            )
            categories_df = materialize(
                indicators.categories.join(weights_df.hint("shuffle_merge"), "position")
            )
    release(examples)
    return categories_df, weights[1:num_dense].tolist(), weights[0].item()


def _partition_examples(
    labelled: DataFrame, indicators: SparseIndicators, label: str
) -> tuple[DataFrame, int]:
    """Assign each row a partition ID by hashing its most frequent category that is not a hot key.

    Categories nested within that one are co-located too. Returns the examples and the number of partitions.
    """
    num_rows = labelled.count()
    row_width = indicators.dense + len(indicators.columns) + _VALUES_BESIDE_FEATURES
    min_partitions = min(
        core_count(labelled.sparkSession), num_rows // _MIN_PARTITION_ROWS
    )
    num_partitions = max(min_partitions, math.ceil(num_rows * row_width / PART_VALUES))
    lookup_df = indicators.categories.withColumn(
        "entry", F.struct("n_rows", "position")
    )
    joined_df = with_category_values(
        labelled, indicators.columns, lookup_df, "entry", "_entries"
    )
    partition_key = F.array_max(
        F.filter(
            "_entries",
            lambda entry: entry["n_rows"]
            <= _HOT_KEY_FRACTION * num_rows / num_partitions,
        )
    )
    examples = joined_df.select(
        (column(indicators.features) if indicators.dense else F.array())
        .cast("array<double>")
        .alias("features"),
        F.col("_entries.position").alias("positions"),
        (column(label) == 1).cast("double").alias("label"),
        F.pmod(
            F.xxhash64(
                F.coalesce(partition_key["position"], F.monotonically_increasing_id())
            ),
            num_partitions,
        ).alias("part"),
    )
    return (
        materialize(examples.withColumn("part", F.col("part").cast("int"))),
        num_partitions,
    )


def _common_positions(examples: DataFrame) -> np.ndarray:
    exploded_df = examples.select("part", F.explode("positions").alias("position"))
    flagged_df = exploded_df.groupBy("position").agg(
        (F.min("part") < F.max("part")).alias("is_common")
    )
    common_table = (
        flagged_df.filter("is_common")
        .select("position")
        .limit(MAX_COMMON + 1)
        .toArrow()
    )
    if len(common_table) > MAX_COMMON:
        raise ValueError(
            f"More than {MAX_COMMON} categories occur in several parts, which is too many to broadcast"
        )
    return np.sort(common_table["position"].to_numpy())


def _fit_partition(
    batches: Iterator[pa.RecordBatch],
    common_positions: np.ndarray,
    weights: np.ndarray,
    cost: float,
) -> Iterator["_Part"]:
    if non_empty_batches := list(filter(len, batches)):
        yield _Part(
            pa.concat_batches(non_empty_batches), common_positions, weights, cost
        )


class _SparseBinaryMatrix:
    """A sparse matrix in coordinate (COO) format with ones at the given row and column indices."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]):
        self._rows = rows
        self._columns = columns
        self.shape = shape

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, coefficients[self._columns], self.shape[0])

    def column_sums(self, amounts: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, amounts[self._rows], self.shape[1])


class _Part:
    """One partition's rows, with the optimal `coefficients` for its local `positions` given the common `weights`."""

    def __init__(
        self,
        rows: pa.RecordBatch,
        common_positions: np.ndarray,
        weights: np.ndarray,
        cost: float,
    ):
        self._dense = np.column_stack([np.ones(len(rows)), to_matrix(rows["features"])])
        if not np.isfinite(self._dense).all():
            raise ValueError("Features must be finite")
        self._signs = 1 - 2 * rows["label"].to_numpy()
        self._cost = cost
        row_indices = rows["positions"].value_parent_indices().to_numpy()
        positions = rows["positions"].flatten().to_numpy()
        is_local = np.isin(positions, common_positions, invert=True)
        self.positions, local_indices = np.unique(
            positions[is_local], return_inverse=True
        )
        self._common = _SparseBinaryMatrix(
            row_indices[~is_local],
            np.searchsorted(common_positions, positions[~is_local]),
            (len(rows), len(common_positions)),
        )
        self._local = _SparseBinaryMatrix(
            row_indices[is_local], local_indices, (len(rows), len(self.positions))
        )
        dense_weights, category_weights = np.split(weights, [self._dense.shape[1]])
        self._offsets = self._dense @ dense_weights + self._common.times(
            category_weights
        )
        self._move_to(np.zeros(len(self.positions)))
        self._descend()

    def sums(self) -> Partials:
        """Yield this partition's contribution to the objective and to the common weights' gradient and Hessian."""
        dense = self._dense
        block = self._dense[:, :_BLOCK_SIZE]
        yield _SumKind.OBJECTIVE, np.array([self._objective])
        yield _SumKind.SLOPE, np.r_[
            self._errors @ dense, self._common.column_sums(self._errors)
        ]
        yield _SumKind.DIAGONAL, np.r_[
            self._bends @ dense**2, self._common.column_sums(self._bends)
        ]
        yield _SumKind.BLOCK, block.T * self._bends @ block

    def _move_to(self, coefficients: np.ndarray) -> None:
        neg_margins = self._signs * (self._offsets + self._local.times(coefficients))
        odds = np.exp(-np.abs(neg_margins))
        losses = np.maximum(neg_margins, 0) + np.log1p(odds)
        self.coefficients, self._objective = (
            coefficients,
            self._cost * losses.sum() + coefficients @ coefficients / 2,
        )
        self._errors = (
            self._cost * self._signs * np.where(neg_margins > 0, 1, odds) / (1 + odds)
        )
        self._bends = self._cost * odds / (1 + odds) ** 2

    def _descend(self) -> None:
        step_norm = 1.0
        for _ in range(_MAX_LOCAL_STEPS):
            prev_coefficients = self.coefficients
            prev_objective = self._objective
            gradient = self._local.column_sums(self._errors) + prev_coefficients
            step = self._newton_step(gradient, np.clip(step_norm**2, 1e-6, 0.01))
            step_norm = np.abs(step).max(initial=0)
            self._move_to(prev_coefficients + step)
            while not _has_sufficient_decrease(
                prev_objective, self._objective, gradient @ step
            ):
                step /= 2
                self._move_to(prev_coefficients + step)
            if step_norm <= _LOCAL_TOLERANCE:
                return
        raise NotConvergedError(
            f"The local coefficients did not converge in {_MAX_LOCAL_STEPS} steps"
        )

    def _newton_step(self, slope: np.ndarray, rtol: float) -> np.ndarray:
        """Solve for the Newton step using conjugate gradients with a diagonal (Jacobi) preconditioner."""
        diagonal = 1 + self._local.column_sums(self._bends)
        step = np.zeros(len(slope))
        residual = -slope
        direction = -slope / diagonal
        sq_norm = initial_sq_norm = residual @ direction
        for _ in range(_MAX_LOCAL_STEPS):
            if sq_norm <= rtol**2 * initial_sq_norm:
                break
            hessian_product = direction + self._local.column_sums(
                self._bends * self._local.times(direction)
            )
            step_size = sq_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
            direction = residual / diagonal + sq_norm / prev_sq_norm * direction
        return step


def _minimise(
    evaluate: Callable[[np.ndarray], _Sums],
    weights: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> np.ndarray:
    sums = evaluate(weights)
    step = None
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        gradient = sums[_SumKind.SLOPE]
        if (np.abs(gradient) <= tolerance * np.sqrt(sums[_SumKind.DIAGONAL])).all():
            return weights
        step = (
            -_apply_inverse_hessian(gradient, sums, list(history))
            if step is None
            else step / 2
        )
        candidate_sums = evaluate(weights + step)
        if _has_sufficient_decrease(
            sums[_SumKind.OBJECTIVE][0],
            candidate_sums[_SumKind.OBJECTIVE][0],
            gradient @ step,
        ):
            if step @ (gradient_delta := candidate_sums[_SumKind.SLOPE] - gradient) > 0:
                history.append((step, gradient_delta))
            weights = weights + step
            sums = candidate_sums
            step = None
    raise NotConvergedError(
        f"The logistic fit did not converge in {max_iterations} iterations"
    )


def _apply_inverse_hessian(
    slope: np.ndarray, sums: _Sums, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the L-BFGS inverse Hessian, estimated from `sums` and (step, gradient delta) pairs."""
    if not history:
        sqrt_diagonal = np.sqrt(sums[_SumKind.DIAGONAL])
        scaled = slope / sqrt_diagonal
        block = slice(len(sums[_SumKind.BLOCK]))
        scaled[block] = (
            np.linalg.pinv(
                sums[_SumKind.BLOCK]
                / np.outer(sqrt_diagonal[block], sqrt_diagonal[block]),
                hermitian=True,
            )
            @ scaled[block]
        )
        return scaled / sqrt_diagonal
    *older_history, (step, gradient_delta) = history
    alpha = step @ slope / (step @ gradient_delta)
    direction = _apply_inverse_hessian(
        slope - alpha * gradient_delta, sums, older_history
    )
    return (
        direction
        + (alpha - gradient_delta @ direction / (step @ gradient_delta)) * step
    )


def _has_sufficient_decrease(
    before: float, after: float, predicted_change: float
) -> bool:
    return after <= before * (1 + _ROUNDING_TOLERANCE) + 1e-4 * predicted_change
