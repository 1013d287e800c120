"""Configuration and tensor shapes for dense and convolutional network architectures."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np

LossName = Literal["cross_entropy", "binary_cross_entropy", "squared_error"]
Shape = tuple[int, ...]
Tensors = dict[str, np.ndarray]

NORM_TENSORS = ("scale", "bias", "running_mean", "running_variance")


@dataclass(frozen=True)
class Input:
    """The format of a flattened input row. `shape` is (features,) or (height, width, channels); a series has height 1.

    Inputs are rescaled on the fly as `value * scale + shift`, so tables can store compact raw pixels.
    """

    shape: Shape
    scale: float = 1.0
    shift: float = 0.0
    channels_first: bool = False

    def arrange(self, batch: np.ndarray, dtype: np.dtype) -> np.ndarray:
        """Reshape a batch to (features, batch) or (height, channels, width, batch), then scale and shift it."""
        if len(self.shape) == 1:
            values = batch.T
        elif self.channels_first:
            values = batch.reshape(-1, self.shape[2], *self.shape[:2]).transpose(
                2, 1, 3, 0
            )
        else:
            values = batch.reshape(-1, *self.shape).transpose(1, 3, 2, 0)
        return np.ascontiguousarray(values, dtype) * self.scale + self.shift


@dataclass(frozen=True)
class ConvolutionalLayout:
    """Blocks of convolution, ReLU and pooling, then an optional dense layer. Sizes are (height, width).

    Pooling applies to the first `pooled_blocks` blocks (all, if unset). `batch_norm` normalises `before` the ReLU or
    `after` the pooling. `dropout` follows the second block and `head_dropout` follows the dense layer.
    """

    blocks: int
    filters: Sequence[int]
    kernels: Sequence[tuple[int, int]]
    padding: Literal["valid", "same"] = "valid"
    strides: tuple[int, int] = (1, 1)
    pool_size: tuple[int, int] = (2, 2)
    pooling: Literal["max", "average"] = "max"
    pooled_blocks: int | None = None
    batch_norm: Literal["before", "after"] | None = None
    dropout: float = 0.0
    head_units: int | None = None
    head_dropout: float = 0.0

    def __post_init__(self) -> None:
        for name, values in (("filters", self.filters), ("kernels", self.kernels)):
            if len(values) != self.blocks:
                raise ValueError(
                    f"A layout of {self.blocks} blocks needs as many {name}, not {len(values)}"
                )

    def build(self, input_spec: Input, num_classes: int) -> "Architecture":
        """Build a classifier architecture with this layout."""
        return Architecture(
            input_spec,
            [self.head_units] if self.head_units else [],
            num_classes,
            layout=self,
        )

    def margins(self, block: int) -> list[tuple[int, int]]:
        """Return the (before, after) zero padding for each spatial axis of a block's input. `block` is 0-based."""
        return [
            ((size - 1) // 2, size // 2) if self.padding == "same" else (0, 0)
            for size in self.kernels[block]
        ]

    def window(self, block: int) -> tuple[int, int]:
        """Return the pooling window size of a block."""
        return (
            tuple(self.pool_size)
            if self.pooled_blocks is None or block < self.pooled_blocks
            else (1, 1)
        )


@dataclass(frozen=True)
class Architecture:
    """An optional convolutional `layout`, then dense layers separated by ReLUs with the given negative `slope`."""

    input: Input
    hidden: Sequence[int]
    outputs: int
    loss: LossName = "cross_entropy"
    slope: float = 0.0
    layout: ConvolutionalLayout | None = None

    def __post_init__(self) -> None:
        if min(self.dense_widths) < 1:
            raise ValueError("The layers shrink the input to nothing")

    @property
    def dense_names(self) -> list[str]:
        """The names of the dense layers."""
        return [*(f"dense{number}" for number in range(1, len(self.hidden) + 1)), "out"]

    @property
    def dense_widths(self) -> list[int]:
        """The input size of each dense layer, followed by the network's output size."""
        shape = self.input.shape
        for block in range(self.layout.blocks if self.layout else 0):
            layout = self.layout
            axes = zip(
                shape,
                layout.margins(block),
                layout.kernels[block],
                layout.strides,
                layout.window(block),
            )
            sizes = [
                max((size + sum(padding) - k) // stride + 1, 0) // pool
                for size, padding, k, stride, pool in axes
            ]
            shape = (*sizes, layout.filters[block])
        return [math.prod(shape), *self.hidden, self.outputs]

    def tensor_shapes(self) -> dict[str, Shape]:
        """Return each tensor's shape by name, ordered as in the flat weight vector."""
        shapes = {}
        if self.layout:
            for block, (channels, filters) in enumerate(
                pairwise([self.input.shape[2], *self.layout.filters])
            ):
                shapes[f"conv{block + 1}_weight"] = (
                    filters,
                    channels,
                    *self.layout.kernels[block],
                )
                shapes[f"conv{block + 1}_bias"] = (filters,)
                shapes |= {
                    f"norm{block + 1}_{suffix}": (filters,)
                    for suffix in NORM_TENSORS
                    if self.layout.batch_norm
                }
        for name, (inputs, units) in zip(self.dense_names, pairwise(self.dense_widths)):
            shapes |= {f"{name}_weight": (units, inputs), f"{name}_bias": (units,)}
        return shapes

    @property
    def parameter_count(self) -> int:
        """The number of trainable parameters, excluding running statistics."""
        return sum(
            math.prod(shape)
            for name, shape in self.tensor_shapes().items()
            if "running" not in name
        )

    def initial_weights(self, seed: int, init_range: float | None = None) -> np.ndarray:
        """Initialise weights uniformly within +/- `init_range`, defaulting to a per-layer bound (He et al., 2015)."""
        rng = np.random.default_rng(seed)
        flat_tensors = []
        for name, shape in self.tensor_shapes().items():
            if name.endswith("weight"):
                bound = init_range or math.sqrt(
                    (1 if name == "out_weight" else 6) / math.prod(shape[1:])
                )
                flat_tensors.append(rng.uniform(-bound, bound, math.prod(shape)))
            else:
                flat_tensors.append(
                    np.full(shape, name.endswith(("scale", "variance")))
                )
        return np.concatenate(flat_tensors).astype(np.float32)

    def views(self, vector: np.ndarray) -> Tensors:
        """Split a flat vector into named tensor views, preserving any leading dimensions."""
        shapes = self.tensor_shapes()
        flat_tensors = np.split(
            vector, np.cumsum([math.prod(shape) for shape in shapes.values()]), axis=-1
        )
        return {
            name: tensor.reshape(vector.shape[:-1] + shape)
            for (name, shape), tensor in zip(shapes.items(), flat_tensors)
        }

    @classmethod
    def from_description(cls, config: dict) -> "Architecture":
        """Rebuild an architecture from the output of `dataclasses.asdict`."""
        layout = config["layout"] and ConvolutionalLayout(**config["layout"])
        return cls(**{**config, "input": Input(**config["input"]), "layout": layout})


def dense_network(
    input_spec: Input,
    hidden_sizes: Sequence[int],
    num_outputs: int,
    loss: LossName = "cross_entropy",
    slope: float = 0.0,
) -> Architecture:
    """Build a dense network with ReLUs between layers. For regression, a leaky ReLU also applies to the output."""
    return Architecture(input_spec, hidden_sizes, num_outputs, loss, slope)
