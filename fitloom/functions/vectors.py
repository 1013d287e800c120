"""Column expressions for feature vectors and tensors stored as flat arrays."""

import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.columns import column, quote_identifier
from fitloom.runtime.batches import map_vectors

# Dot products are unrolled up to this many terms in total so that they stay within Spark codegen.
_MAX_UNROLLED_TERMS = 64


def constant_vector(values: Iterable[float]) -> Column:
    """Build a literal array of doubles from a single SQL expression, regardless of length."""
    return F.expr(f"array({', '.join(map(_double_literal, values))})").cast(
        "array<double>"
    )


def total(vector: Column) -> Column:
    """Sum the elements of an array."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, value: acc + value)


def linear_score(
    features_col: str, weights: Sequence[float], bias: float = 0.0
) -> Column:
    """Compute the dot product of the named array column and `weights`, plus `bias`."""
    return linear_scores(features_col, [weights], [bias])[0]


def linear_scores(
    features_col: str, weights: Sequence[Sequence[float]], biases: Sequence[float]
) -> Column:
    """Return an array with one linear score per row of `weights`."""
    weight_matrix = np.array(weights, float)
    bias_vector = np.array(biases, float)
    if weight_matrix.size > _MAX_UNROLLED_TERMS:
        return map_vectors(
            column(features_col), lambda batch: batch @ weight_matrix.T + bias_vector
        )
    products = [
        [
            f"{quote_identifier(features_col)}[{i}] * {_double_literal(weight)}"
            for i, weight in enumerate(row)
        ]
        for row in weight_matrix
    ]
    return F.array(
        *[
            F.expr(" + ".join([*terms, _double_literal(bias)]))
            for terms, bias in zip(products, bias_vector)
        ]
    )


def sigmoid(score: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + F.exp(-score))


def relu(score: Column, slope: float = 0.0) -> Column:
    """Apply ReLU, or leaky ReLU if `slope` is positive."""
    return F.when(score < 0, score * slope + 0.0).otherwise(score)


def log_softmax(scores: Column) -> Column:
    """Compute numerically stable log probabilities from class scores."""
    shifted = _combine_with_scalar(
        scores, F.array_max(scores), lambda score, max_score: score - max_score
    )
    return _combine_with_scalar(
        shifted,
        F.log(total(F.transform(shifted, lambda x: F.exp(x)))),
        lambda x, z: x - z,
    )


def softmax(scores: Column) -> Column:
    """Convert class scores to probabilities."""
    return F.transform(log_softmax(scores), lambda value: F.exp(value))


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def argmax_class(scores: Column, classes: Sequence) -> Column:
    """Return the entry of `classes` with the highest score."""
    return F.get(F.lit(list(classes)), argmax(scores))


def class_index(label: Column, classes: Sequence) -> Column:
    """Return the zero-based index of a label in `classes`, or -1 for an unknown label."""
    return (F.array_position(F.lit(list(classes)), label) - 1).cast("int")


def label_vector(label: Column, num_classes: int) -> Column:
    """One-hot encode a label. Return null if the label is null or out of range."""
    one_hot = F.array(*[(label == index).cast("int") for index in range(num_classes)])
    return F.when(label.between(0, num_classes - 1), one_hot)


def transpose(tensor: Column, shape: Sequence[int], axes: Sequence[int]) -> Column:
    """Permute the axes of a flat row-major tensor: output axis `i` is input axis `axes[i]`.

    Evaluation fails if the tensor is null or does not match `shape`.
    """

    def source_index(index: Column) -> Column:
        offsets = []
        for output_axis, axis in enumerate(axes):
            output_stride = math.prod(
                shape[inner_axis] for inner_axis in axes[output_axis + 1 :]
            )
            offsets.append(
                (index / output_stride).cast("int")
                % shape[axis]
                * math.prod(shape[axis + 1 :])
            )
        return sum(offsets)

    return F.transform(
        _validate_shape(tensor, shape),
        lambda _, index: F.get(tensor, source_index(index)),
    )


def reshape(tensor: Column, shape: Sequence[int]) -> Column:
    """Reshape a flat row-major tensor into nested arrays. `flatten` removes one level of nesting.

    Evaluation fails if the tensor is null or does not match `shape`.
    """
    if len(shape) == 1:
        return _validate_shape(tensor, shape)
    stride = math.prod(shape[1:])
    starts = F.sequence(F.lit(1), F.size(_validate_shape(tensor, shape)), F.lit(stride))
    return F.transform(
        starts, lambda start: reshape(F.slice(tensor, start, F.lit(stride)), shape[1:])
    )


def gramian_angular_field(series: Column) -> Column:
    """Compute the Gramian angular summation field of a series in row-major order (Wang and Oates, 2015).

    The series is rescaled to [-1, 1] and interpreted as cosines; cell (i, j) is the cosine of the sum of
    the two angles. A constant series is rescaled to all -1.
    """

    def compute_fields(batch: np.ndarray) -> np.ndarray:
        ranges = np.ptp(batch, axis=1, keepdims=True)
        cosines = (
            2
            * (
                (batch - batch.min(axis=1, keepdims=True))
                / np.where(ranges > 0, ranges, 1)
            )
            - 1
        )
        sines = np.sqrt(1 - cosines**2)
        return np.clip(
            cosines[:, :, None] * cosines[:, None] - sines[:, :, None] * sines[:, None],
            -1,
            1,
        )

    return map_vectors(series, compute_fields)


def _validate_shape(tensor: Column, shape: Sequence[int]) -> Column:
    shape_error = F.raise_error(
        f"A tensor does not fit the shape {' x '.join(map(str, shape))}"
    )
    return F.when(F.size(tensor) == math.prod(shape), tensor).otherwise(shape_error)


def _combine_with_scalar(vector: Column, scalar: Column, combine) -> Column:
    """Combine each element with a per-row scalar, which would be recomputed per element if used inside a lambda."""
    return F.zip_with(vector, F.array_repeat(scalar, F.size(vector)), combine)


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"
