"""Forward and backward passes of a convolutional block on (height, channels, width, batch) feature maps."""

import math
from dataclasses import dataclass

import numpy as np

from fitloom.neural.architectures import NORM_TENSORS, ConvolutionalLayout, Tensors

# Above this many multiplications, a tiled matmul is faster unless the inner dimension is very small.
SMALL_PRODUCT = 1_000_000
_MIN_STRIP_DEPTH = 25
_STRIP_FILTERS = 32
_STRIP_DEPTH = 448
_STRIP_COLUMNS = 64

# Approximate number of pooling windows processed per tile.
BAND_VALUES = 1 << 15


@dataclass
class BlockCache:
    """A block's `output` and the intermediate activations needed for the backward pass."""

    padded: np.ndarray
    unpooled: np.ndarray
    pooled: np.ndarray
    normalized: tuple[np.ndarray, np.ndarray] | None
    output: np.ndarray


def forward(
    layout: ConvolutionalLayout,
    block: int,
    tensors: Tensors,
    x: np.ndarray,
    training: bool,
) -> BlockCache:
    """Apply convolution, ReLU and pooling. In training, batch norm uses batch statistics and updates running ones."""
    padded = _pad(x, layout.margins(block))
    norm_cache = None
    y = _cross_correlate(padded, tensors[f"conv{block + 1}_weight"])[
        :: layout.strides[0], :, :: layout.strides[1]
    ]
    y += _reshape_per_channel(tensors[f"conv{block + 1}_bias"])
    if layout.batch_norm == "before":
        y, norm_cache = _batch_norm_forward(
            y, _get_batch_norm_tensors(tensors, block), training
        )
    output = pooled = _relu_pool_forward(y, layout.window(block), layout.pooling)
    if layout.batch_norm == "after":
        output, norm_cache = _batch_norm_forward(
            pooled, _get_batch_norm_tensors(tensors, block), training
        )
    return BlockCache(padded, y, pooled, norm_cache, output)


def backward(
    layout: ConvolutionalLayout,
    block: int,
    tensors: Tensors,
    cache: BlockCache,
    dy: np.ndarray,
    gradients: Tensors,
) -> np.ndarray | None:
    """Backpropagate `dy` into the block's `gradients`. Return the input gradient, or None for the first block."""
    if layout.batch_norm == "after":
        dy = _batch_norm_backward(
            dy,
            *cache.normalized,
            _get_batch_norm_tensors(tensors, block),
            _get_batch_norm_tensors(gradients, block),
        )
    dy = _relu_pool_backward(dy, cache, layout.window(block), layout.pooling)
    if layout.batch_norm == "before":
        dy = _batch_norm_backward(
            dy,
            *cache.normalized,
            _get_batch_norm_tensors(tensors, block),
            _get_batch_norm_tensors(gradients, block),
        )

    weight = tensors[f"conv{block + 1}_weight"]
    filters, _, kernel_h, kernel_w = weight.shape
    if tuple(layout.strides) != (1, 1):
        height, _, width, batch_size = cache.padded.shape
        strided_dy = dy
        dy = np.zeros(
            (height - kernel_h + 1, filters, width - kernel_w + 1, batch_size), dy.dtype
        )
        dy[:: layout.strides[0], :, :: layout.strides[1]] = strided_dy
    products = _patch_columns(cache.padded, (kernel_h, kernel_w)) @ dy.reshape(
        len(dy), filters, -1
    ).swapaxes(1, 2)
    gradients[f"conv{block + 1}_weight"][:] = (
        products.sum(axis=1).reshape(kernel_w, kernel_h, -1, filters).T
    )
    gradients[f"conv{block + 1}_bias"][:] = np.einsum("hcwn->c", dy)
    if not block:
        return None
    padding = [
        (k - 1 - before, k - 1 - after)
        for k, (before, after) in zip((kernel_h, kernel_w), layout.margins(block))
    ]
    return _cross_correlate(_pad(dy, padding), weight[:, :, ::-1, ::-1].swapaxes(0, 1))


def _reshape_per_channel(values: np.ndarray) -> np.ndarray:
    return values[:, None, None]


def _get_batch_norm_tensors(tensors: Tensors, block: int) -> list[np.ndarray]:
    return [tensors[f"norm{block + 1}_{suffix}"] for suffix in NORM_TENSORS]


def _batch_norm_forward(
    x: np.ndarray, tensors: list[np.ndarray], training: bool
) -> tuple[np.ndarray, tuple]:
    """Return the normalised feature map and a (centred input, inverse std) cache for the backward pass."""
    scale, bias, running_mean, running_variance = tensors
    count = x.size // len(scale)
    mean = np.einsum("hcwn->c", x) / count if training else running_mean
    centred = x - _reshape_per_channel(mean)
    variance = (
        np.einsum("hcwn,hcwn->c", centred, centred) / count
        if training
        else running_variance
    )
    if training:
        running_mean += 0.1 * (mean - running_mean)
        running_variance += 0.1 * (variance - running_variance)
    inv_std = 1 / np.sqrt(variance + 1e-5)
    y = centred * _reshape_per_channel(scale * inv_std)
    y += _reshape_per_channel(bias)
    return y, (centred, inv_std)


def _batch_norm_backward(
    dy: np.ndarray,
    centred: np.ndarray,
    inv_std: np.ndarray,
    tensors: list[np.ndarray],
    gradients: list[np.ndarray],
) -> np.ndarray:
    count = dy.size // len(inv_std)
    scale_grad, bias_grad = gradients[:2]
    bias_grad[:] = np.einsum("hcwn->c", dy)
    scale_grad[:] = np.einsum("hcwn,hcwn->c", dy, centred) * inv_std
    dx = np.multiply(
        centred, _reshape_per_channel(-scale_grad * inv_std / count), out=centred
    )
    dx += dy
    dx -= _reshape_per_channel(bias_grad / count)
    dx *= _reshape_per_channel(tensors[0] * inv_std)
    return dx


def _cells(x: np.ndarray, pool_size: tuple[int, int]) -> list[np.ndarray]:
    """Return one strided view per offset in the pooling window, covering complete windows only."""
    pool_h, pool_w = pool_size
    cropped = x[: len(x) // pool_h * pool_h, :, : x.shape[2] // pool_w * pool_w]
    return [
        cropped[row::pool_h, :, col::pool_w]
        for row in range(pool_h)
        for col in range(pool_w)
    ]


def _row_tiles(x: np.ndarray) -> list[slice]:
    """Split a feature map's rows into slices small enough to stay in CPU cache across several operations."""
    tile_rows = max(1, BAND_VALUES * len(x) // x.size)
    return [slice(start, start + tile_rows) for start in range(0, len(x), tile_rows)]


def _relu_pool_forward(
    x: np.ndarray, pool_size: tuple[int, int], pooling: str
) -> np.ndarray:
    """Apply ReLU followed by max or average pooling."""
    first_view, *other_views = _cells(x, pool_size)
    pooled = np.zeros(first_view.shape, x.dtype)
    for row_slice in _row_tiles(pooled):
        tile = pooled[row_slice]
        np.maximum(first_view[row_slice], tile, out=tile)
        for view in other_views:
            if pooling == "max":
                np.maximum(tile, view[row_slice], out=tile)
            else:
                tile += np.maximum(view[row_slice], 0)
        if pooling != "max":
            tile /= 1 + len(other_views)
    return pooled


def _relu_pool_backward(
    dy: np.ndarray, cache: BlockCache, pool_size: tuple[int, int], pooling: str
) -> np.ndarray:
    """Backpropagate through pooling and ReLU. On max-pooling ties, the first maximum gets the whole gradient.

    The result overwrites the unpooled activations to save memory, as they are the block's largest feature map.
    """
    if pool_size == (1, 1):
        return dy * (cache.pooled > 0)
    dx = np.ascontiguousarray(cache.unpooled)
    dx[len(dy) * pool_size[0] :] = dx[:, :, dy.shape[2] * pool_size[1] :] = 0
    views = _cells(dx, pool_size)
    for row_slice in _row_tiles(dy):
        pooled = cache.pooled[row_slice]
        tile_grad = dy[row_slice] if pooling == "max" else dy[row_slice] / len(views)
        unassigned = pooled > 0
        for view in views:
            tile = view[row_slice].copy()
            mask = (tile == pooled) & unassigned if pooling == "max" else tile > 0
            unassigned ^= mask
            tile[:] = mask
            tile *= tile_grad
            view[row_slice] = tile
    return dx


def _pad(x: np.ndarray, padding: list[tuple[int, int]]) -> np.ndarray:
    (top, bottom), (left, right) = padding
    height, channels, width, batch_size = x.shape
    padded = np.zeros(
        (top + height + bottom, channels, left + width + right, batch_size), x.dtype
    )
    padded[top : top + height, :, left : left + width] = x
    return padded


def _patch_columns(x: np.ndarray, kernel_size: tuple[int, int]) -> np.ndarray:
    """Return a strided view with one patch matrix per kernel column and output row. `x` must be contiguous."""
    height, channels, width, batch_size = x.shape
    kernel_h, kernel_w = kernel_size
    shape = (
        kernel_w,
        height - kernel_h + 1,
        kernel_h * channels,
        (width - kernel_w + 1) * batch_size,
    )
    col_stride = batch_size * x.itemsize
    return np.ndarray(
        shape,
        x.dtype,
        x,
        strides=(
            col_stride,
            channels * width * col_stride,
            width * col_stride,
            x.itemsize,
        ),
    )


def _cross_correlate(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Compute the valid-mode cross-correlation of `x` with (out channels, in channels, height, width) filters."""
    filters, _, kernel_h, kernel_w = weight.shape
    weight_matrix = weight.transpose(0, 2, 3, 1).reshape(filters, -1)
    # Treat horizontal shifts as extra channels so that each output row is a single matmul.
    shifted = _patch_columns(x, (1, kernel_w)).swapaxes(0, 1)
    if weight_matrix.shape[1] < _MIN_STRIP_DEPTH or shifted.shape[-1] <= max(
        _STRIP_COLUMNS, SMALL_PRODUCT / weight_matrix.size
    ):
        y = weight_matrix @ _stack_patch_rows(shifted, kernel_h)
    else:
        y = _tiled_matmul(weight_matrix, shifted, kernel_h)
    return y.reshape(len(y), filters, -1, x.shape[-1])


def _stack_patch_rows(shifted: np.ndarray, kernel_h: int) -> np.ndarray:
    """Stack the shifted input rows into one im2col patch matrix per output row."""
    return _patch_columns(
        np.ascontiguousarray(shifted).reshape(len(shifted), -1, 1, shifted.shape[-1]),
        (kernel_h, 1),
    )[0]


def _tiled_matmul(
    weight_matrix: np.ndarray, shifted: np.ndarray, kernel_h: int
) -> np.ndarray:
    """Compute `weight_matrix @ _stack_patch_rows(shifted, kernel_h)` in tiles that fit in CPU cache."""
    filters, depth = weight_matrix.shape
    num_cols = shifted.shape[-1]
    y = np.empty((len(shifted) - kernel_h + 1, filters, num_cols), shifted.dtype)
    tile_depth = math.ceil(depth / math.ceil(depth / _STRIP_DEPTH))
    first_slice, *other_slices = (
        slice(start, start + tile_depth) for start in range(0, depth, tile_depth)
    )
    # The last tile overlaps the previous one so that every tile is full width.
    for start in [
        *range(0, num_cols - _STRIP_COLUMNS, _STRIP_COLUMNS),
        num_cols - _STRIP_COLUMNS,
    ]:
        col_slice = slice(start, start + _STRIP_COLUMNS)
        patches = _stack_patch_rows(shifted[..., col_slice], kernel_h)
        for filter_slice in (
            slice(offset, offset + _STRIP_FILTERS)
            for offset in range(0, filters, _STRIP_FILTERS)
        ):
            acc = weight_matrix[filter_slice, first_slice] @ patches[:, first_slice]
            for depth_slice in other_slices:
                acc += (
                    weight_matrix[filter_slice, depth_slice] @ patches[:, depth_slice]
                )
            y[:, filter_slice, col_slice] = acc
    return y
