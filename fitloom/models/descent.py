"""Full-batch gradient descent for logistic regression, recording the loss and weights at every step.

A naive implementation scans the table once per step. Here, one scan evaluates the gradient and Hessian
along an estimated trajectory of many steps, and replaying the descent on those values refines the estimate
(Newton's method on the recurrence; Lim et al., 2024). A step is accepted only once its evaluation point
matches the replayed weights, so the path is that of sequential descent. Hundreds of steps converge in a few scans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.errors import NoRowsError
from fitloom.functions.columns import column
from fitloom.models.logistic import LogisticModel
from fitloom.models.newton import LogLoss
from fitloom.runtime.batches import (
    CachedRows,
    Partials,
    Summarizer,
    repartition_if_small,
    to_matrix,
)
from fitloom.runtime.bounded import collect_single_row

_CONVERGENCE_TOLERANCE = 1e-13
_LOOK_AHEAD = 512
_VALUES_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class DescentPath:
    """The mean log loss before each step, and the weights after it, intercept first."""

    costs: np.ndarray
    weights: np.ndarray

    def final_model(self, features: str = "features") -> LogisticModel:
        """Return the model after the last step."""
        return LogisticModel(
            self.weights[-1, 1:].tolist(), float(self.weights[-1, 0]), features
        )


def gradient_descent(
    df: DataFrame,
    learning_rate: float = 0.01,
    steps: int = 300,
    features: str = "features",
    label: str = "label",
) -> DescentPath:
    """Start from zero weights, and at each step subtract `learning_rate` times the mean gradient over all rows."""
    sign = F.when(column(label) == 1, 1).otherwise(-1)
    with CachedRows(
        repartition_if_small(
            df.select(column(features).alias("features"), sign.alias("sign"))
        )
    ) as rows:
        if not rows.count:
            raise NoRowsError
        dim = collect_single_row(rows.df.selectExpr("max(size(features)) + 1 AS size"))[
            "size"
        ]
        path = np.zeros((steps + 1, dim))
        costs = np.zeros(steps)
        n_converged = 0
        look_ahead = max(1, min(_LOOK_AHEAD, _VALUES_PER_CHUNK // dim**2))
        while n_converged < steps:
            estimates = path[n_converged : min(n_converged + look_ahead, steps)].copy()
            mean_stats = rows.reduce(_make_loss_summarizer(estimates))[0] / rows.count
            for step, (estimate, stats) in enumerate(
                zip(estimates, mean_stats), n_converged
            ):
                delta = path[step] - estimate
                gradient = (
                    stats[1 : dim + 1] + stats[dim + 1 :].reshape(dim, dim) @ delta
                )
                if step == n_converged and np.abs(
                    delta
                ).max() <= _CONVERGENCE_TOLERANCE * (1 + np.abs(estimate).max()):
                    costs[step] = stats[0]
                    n_converged += 1
                path[step + 1] = np.clip(
                    path[step] - learning_rate * gradient, -1e100, 1e100
                )
    return DescentPath(costs, path[1:])


def _make_loss_summarizer(weights: np.ndarray) -> Summarizer:
    """Build a summarizer that sums the loss, gradient and Hessian at each of the given weight vectors."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Partials:
        loss = LogLoss()
        chunk_size = max(
            1, _VALUES_PER_CHUNK // max(len(weights), weights.shape[1] ** 2)
        )
        for batch in batches:
            signed = (
                np.c_[np.ones(len(batch)), to_matrix(batch["features"])]
                * batch["sign"].to_numpy()[:, None]
            )
            for start in range(0, len(signed), chunk_size):
                chunk = signed[start : start + chunk_size]
                margins = weights @ chunk.T
                products = (chunk[:, :, None] * chunk[:, None]).reshape(len(chunk), -1)
                summed_loss = loss.value(margins, 0.0).sum(axis=1)
                yield 0, np.c_[
                    summed_loss,
                    -loss.pull(margins, 0.0) @ chunk,
                    loss.curvature(margins, 0.0) @ products,
                ]

    return summarize
