"""Batched training of regularized linear classifiers using Newton's method.

A search over costs, folds and class pairs requires hundreds or thousands of fits. Each pass over the
cached rows computes the gradients, Hessians and line search losses for all of them, so the whole search
takes the same 10 to 25 passes as a single fit, even with poorly scaled features.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa

from fitloom.errors import NoRowsError, NotConvergedError
from fitloom.models.linear import minimize_quadratic
from fitloom.runtime.batches import (
    CachedRows,
    Partials,
    Summarizer,
    group_indices_by_value,
    to_matrix,
)
from fitloom.runtime.bounded import collect_single_row

PROBLEM_COLUMNS = ("problem", "fold", "sign", "features")
NO_FOLD = -1
MAX_PASSES = 200

# Maximum number of Hessian entries per pass. Fits beyond this limit are deferred to a later pass.
HESSIAN_VALUES = 6_000_000

# Fractions of the proposed step at which the line search evaluates the loss.
_STEP_FRACTIONS = np.r_[0.5 ** np.arange(7), 0.0]
_VALUES_PER_BATCH = 1 << 22

# Arrays with this many elements fit in the CPU cache.
_CACHED_VALUES = 1 << 14

# With at least this many fits, it is faster to compute each row's pairwise feature products once and reuse them.
_FITS_SHARING_PRODUCTS = 8

# Row-wise transformation from a matrix of stored rows to the features used for training.
FeatureMap = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Objective:
    """Training objective `cost * summed loss + r * sum(|w|) + (1 - r) * sum(w^2) / 2`, where `r` is `l1_ratio`.

    Rows in the `held_out` fold are excluded from the loss.
    """

    cost: float = 1.0
    l1_ratio: float = 0.0
    held_out: int = NO_FOLD


class Loss(Protocol):
    """A convex loss function of the signed margin. All methods operate element-wise."""

    first_smoothing: float
    tolerance: float

    def value(self, margins: np.ndarray, smoothing: np.ndarray) -> np.ndarray:
        """Return the smoothed loss, or the exact loss when `smoothing` is 0."""

    def pull(self, margins: np.ndarray, smoothing: np.ndarray) -> np.ndarray:
        """Return the negative first derivative of the loss."""

    def curvature(self, margins: np.ndarray, smoothing: np.ndarray) -> np.ndarray:
        """Return the second derivative of the loss."""

    def gap(self, margins: np.ndarray, negative_gradient: np.ndarray) -> np.ndarray:
        """Return each row's contribution to the duality gap, which bounds the suboptimality due to smoothing."""


class LogLoss:
    """Logistic loss, which needs no smoothing."""

    first_smoothing = 0.0
    tolerance = 1e-10

    def value(self, margins: np.ndarray, smoothing: np.ndarray) -> np.ndarray:
        return np.maximum(-margins, 0) + np.log1p(np.exp(-np.abs(margins)))

    def pull(self, margins: np.ndarray, smoothing: np.ndarray) -> np.ndarray:
        return (1 - np.tanh(margins / 2)) / 2

    def curvature(self, margins: np.ndarray, smoothing: np.ndarray) -> np.ndarray:
        exp_term = np.exp(-np.minimum(np.abs(margins), 200))
        return exp_term / (1 + exp_term) ** 2

    def gap(self, margins: np.ndarray, negative_gradient: np.ndarray) -> np.ndarray:
        return np.zeros_like(margins)


class HingeLoss:
    """Smoothed hinge loss. The duality gap bounds the remaining error from smoothing."""

    first_smoothing = 1.0
    tolerance = 1e-3

    def value(self, margins: np.ndarray, smoothing: np.ndarray) -> np.ndarray:
        return (1 - margins + self._radius(margins, smoothing)) / 2

    def pull(self, margins: np.ndarray, smoothing: np.ndarray) -> np.ndarray:
        return (1 + (1 - margins) / self._radius(margins, smoothing)) / 2

    def curvature(self, margins: np.ndarray, smoothing: np.ndarray) -> np.ndarray:
        radius = self._radius(margins, smoothing)
        return smoothing**2 / (2 * radius * radius * radius)

    def gap(self, margins: np.ndarray, negative_gradient: np.ndarray) -> np.ndarray:
        return np.maximum(1 - margins, 0) - negative_gradient * (1 - margins)

    def _radius(self, margins: np.ndarray, smoothing: np.ndarray) -> np.ndarray:
        return np.sqrt((1 - margins) ** 2 + smoothing**2)


def fit_linear_classifiers(
    rows: CachedRows,
    n_problems: int,
    objectives: Sequence[Objective],
    loss: Loss,
    feature_map: FeatureMap = np.asarray,
) -> np.ndarray:
    """Minimize every objective on every problem, leaving the intercepts unpenalized.

    `rows` must have the columns `problem` (zero-based), `fold`, `sign` (1 or -1) and `features`. The result
    is indexed by problem and objective, and holds the weights followed by the intercept.

    Each pass applies `feature_map` in small chunks, so wide expanded features are never fully materialized.
    """
    if not rows.count:
        raise NoRowsError
    n_features = collect_single_row(rows.df.selectExpr("max(size(features)) AS width"))[
        "width"
    ]
    size = feature_map(np.zeros((1, n_features))).shape[1] + 1
    fits = [
        _FitState(problem, objective, loss, size)
        for problem in range(n_problems)
        for objective in objectives
    ]
    max_fits_per_pass = max(1, 2 * HESSIAN_VALUES // size**2)
    while active_fits := [fit for fit in fits if not fit.done][:max_fits_per_pass]:
        fits_by_problem = defaultdict(list)
        for fit in active_fits:
            fits_by_problem[fit.problem].append(fit)
        probes = {
            problem: np.array([fit.probe() for fit in group])
            for problem, group in fits_by_problem.items()
        }
        stats_by_problem = rows.reduce(
            _make_loss_summarizer(probes, loss, feature_map, _VALUES_PER_BATCH // size),
            4 * len(active_fits) * size**2,
        )
        for problem, group in fits_by_problem.items():
            for fit, stats in zip(group, stats_by_problem[problem], strict=True):
                fit.advance(stats)
    return np.array([fit.weights for fit in fits]).reshape(
        n_problems, len(objectives), size
    )


class _FitState:
    """Optimizer state for one fit between passes, including its current weights and proposed step."""

    def __init__(self, problem: int, objective: Objective, loss: Loss, size: int):
        self.problem = problem
        self.objective = objective
        self.loss = loss
        self.weights = np.zeros(size)
        self.step = np.zeros(size)
        self.smoothing = self.next_smoothing = loss.first_smoothing
        self.passes, self.done = 0, False
        penalty_mask = np.r_[np.ones(size - 1), 0.0]
        self._l1 = objective.l1_ratio * penalty_mask
        self._l2 = (1 - objective.l1_ratio) * penalty_mask

    def probe(self) -> np.ndarray:
        """Pack the state that executors need to evaluate this fit into a single array."""
        return np.concatenate(
            [
                [self.objective.held_out, self.smoothing, self.next_smoothing],
                self.weights,
                self.step,
            ]
        )

    def advance(self, stats: np.ndarray) -> None:
        """Accept the full step if it achieves at least half the best line search decrease; otherwise backtrack."""
        self.passes += 1
        if self.passes > MAX_PASSES:
            raise NotConvergedError(
                f"{self.objective} did not converge in {MAX_PASSES} passes"
            )
        losses, step_stats = np.split(
            self.objective.cost * stats, [len(_STEP_FRACTIONS)]
        )
        objective_values = losses + self._penalty(
            self.weights + _STEP_FRACTIONS[:, None] * self.step
        )
        decreases = objective_values[-1] - objective_values
        if decreases[0] >= decreases.max() / 2 - 1e-13 * objective_values[-1]:
            self.weights = self.weights + self.step
            self._propose(step_stats)
        else:
            self.step = self.step * (
                _STEP_FRACTIONS[decreases.argmax()] or _STEP_FRACTIONS[-2] / 2
            )

    def _propose(self, step_stats: np.ndarray) -> None:
        """Compute the next Newton step from the local quadratic model and check for convergence."""
        size = len(self.weights)
        loss, gap = step_stats[:2]
        gradient = step_stats[2 : 2 + size] + self._l2 * self.weights
        hessian = np.empty((size, size))
        upper_mask = _upper_triangle(size)
        hessian[upper_mask] = hessian.T[upper_mask] = step_stats[2 + size :]
        next_weights = minimize_quadratic(
            hessian + np.diag(self._l2), gradient, self._l1, self.weights
        )
        self.step = next_weights - self.weights
        self.smoothing = self.next_smoothing
        predicted_decrease = (
            self._l1 @ (np.abs(self.weights) - np.abs(next_weights))
            - gradient @ self.step
        )
        tolerance = (
            self.loss.tolerance * (loss + self._penalty(self.weights))
            + 1e-9 * self.objective.cost
        )
        self.done = predicted_decrease + gap <= tolerance
        if self.done and not self.smoothing:
            self.weights = next_weights
        # The next pass still uses the larger smoothing for its Hessian, which predicts the less smoothed optimum.
        if predicted_decrease <= 2 * gap and gap > tolerance / 2:
            self.next_smoothing /= 2

    def _penalty(self, weights: np.ndarray) -> np.ndarray:
        return np.abs(weights) @ self._l1 + weights**2 @ self._l2 / 2


def _make_loss_summarizer(
    probes: dict[int, np.ndarray],
    loss: Loss,
    feature_map: FeatureMap,
    max_chunk_size: int,
) -> Summarizer:
    def summarize(batches: Iterator[pa.RecordBatch]) -> Partials:
        for batch in batches:
            features = to_matrix(batch["features"])
            signs = batch["sign"].to_numpy()
            folds = batch["fold"].to_numpy()
            for problem, indices in group_indices_by_value(batch["problem"].to_numpy()):
                if problem not in probes:
                    continue
                chunk_size = min(
                    max_chunk_size, max(64, _CACHED_VALUES // len(probes[problem]))
                )
                for chunk in np.split(
                    indices, range(chunk_size, len(indices), chunk_size)
                ):
                    signed_features = (
                        np.c_[feature_map(features[chunk]), np.ones(len(chunk))]
                        * signs[chunk, None]
                    )
                    yield problem, _evaluate_probes(
                        signed_features, folds[chunk], probes[problem], loss
                    )

    return summarize


def _evaluate_probes(
    signed_features: np.ndarray, folds: np.ndarray, probes: np.ndarray, loss: Loss
) -> np.ndarray:
    """Return each fit's line search losses, then its exact loss, duality gap, gradient and Hessian at the full step."""
    held_out, smoothing, next_smoothing = probes.T[:3, :, None]
    start_margins, margin_deltas = (
        part @ signed_features.T for part in np.split(probes[:, 3:], 2, axis=1)
    )
    train_mask = folds != held_out
    margins = start_margins + margin_deltas
    negative_gradient = loss.pull(margins, next_smoothing)
    row_terms = [
        loss.value(start_margins + fraction * margin_deltas, smoothing)
        for fraction in _STEP_FRACTIONS
    ]
    row_terms += [loss.value(margins, 0.0), loss.gap(margins, negative_gradient)]
    hessians = _hessians(
        signed_features, loss.curvature(margins, smoothing) * train_mask
    )
    return np.column_stack(
        [
            *((terms * train_mask).sum(axis=1) for terms in row_terms),
            -(negative_gradient * train_mask) @ signed_features,
            hessians,
        ]
    )


def _hessians(signed_features: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    """Return the upper triangle of each fit's Hessian: the curvature-weighted sum of the rows' outer products."""
    if len(curvatures) >= _FITS_SHARING_PRODUCTS:
        features = np.ascontiguousarray(signed_features.T)
        weights = np.ascontiguousarray(curvatures.T)
        return np.concatenate(
            [(features[i:] * feature) @ weights for i, feature in enumerate(features)]
        ).T
    upper_mask = _upper_triangle(signed_features.shape[1])
    weighted_features = (
        signed_features * sqrt_curvature[:, None]
        for sqrt_curvature in np.sqrt(curvatures)
    )
    return np.array([(rows.T @ rows)[upper_mask] for rows in weighted_features])


def _upper_triangle(size: int) -> np.ndarray:
    return np.tri(size, dtype=bool).T
