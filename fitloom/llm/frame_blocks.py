"""Patched frame-of-reference encoding (Zukowski et al. 2006) of unsigned 32-bit integers, in blocks of 128.

A block stores its values as offsets from their minimum, at a bit width that fits a given percentile of them. Offsets
that need more bits are exceptions, whose high bits are patched in afterwards. All numbers are little-endian:

    minimum      4 bytes
    width        1 byte
    exceptions   1 byte, the exception count
    patch size   1 byte, the number of bytes needed for the high bits of the largest exception
    bit planes   16 bytes per bit of width, least significant first; bit i of a plane belongs to value i
    patches      for each exception, 1 byte for its index in the block, then its high bits
"""

import math

import numpy as np

from fitloom.llm.ragged import sizes_to_bounds, parent_indices, concat_ranges

BLOCK_VALUES = 128

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_VALUES // 8
_PLANE = np.dtype((np.void, _PLANE_BYTES))


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the size of each block. A partial final block is padded with its last value."""
    blocks = np.append(
        values, np.repeat(values[-1:], -len(values) % BLOCK_VALUES)
    ).reshape(-1, BLOCK_VALUES)
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = minima = blocks.min(axis=1)
    ranges = blocks.max(axis=1) - minima
    offsets = (blocks - minima[:, None]).astype(
        np.promote_types(np.min_scalar_type(ranges.max(initial=0)), "u2")
    )
    rank = max(math.ceil(BLOCK_VALUES * percentile / 100) - 1, 0)
    headers["width"] = widths = _bit_lengths(np.sort(offsets, axis=1)[:, rank])
    headers["patch_bytes"] = (_bit_lengths(ranges) - widths + 7) // 8
    rows, cols = np.divmod(
        np.flatnonzero(offsets > ((1 << widths) - 1).astype(offsets.dtype)[:, None]),
        BLOCK_VALUES,
    )
    headers["exceptions"] = np.bincount(rows, minlength=len(blocks))

    sizes = (
        _HEADER.itemsize
        + widths * _PLANE_BYTES
        + headers["exceptions"] * (1 + headers["patch_bytes"].astype(int))
    )
    bounds = sizes_to_bounds(sizes)
    starts = bounds[:-1]
    data = np.empty(bounds[-1], np.uint8)
    _fields(data, _HEADER)[starts] = headers
    for bit in range(widths.max(initial=0)):
        planes = np.packbits((offsets & (1 << bit)) != 0, bitorder="little").view(
            _PLANE
        )
        active_blocks = np.flatnonzero(widths > bit)
        _fields(data, _PLANE)[
            starts[active_blocks] + _HEADER.itemsize + bit * _PLANE_BYTES
        ] = planes[active_blocks]
    patches = cols | offsets[rows, cols] >> widths[rows] << 8
    for byte_index, has_byte, positions in _patch_layout(headers, starts):
        data[positions] = patches[has_byte] >> 8 * byte_index & 0xFF
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets and return their concatenated values."""
    headers = _fields(data, _HEADER)[starts]
    widths = headers["width"].astype(int)
    max_width = int(widths.max(initial=0))
    offsets = np.zeros(
        len(starts) * BLOCK_VALUES, np.min_scalar_type((1 << max_width) - 1)
    )
    planes = np.zeros(len(starts), _PLANE)
    for bit in reversed(range(max_width)):
        active_blocks = np.flatnonzero(widths > bit)
        planes[active_blocks] = _fields(data, _PLANE)[
            starts[active_blocks] + _HEADER.itemsize + bit * _PLANE_BYTES
        ]
        offsets += offsets
        offsets |= np.unpackbits(planes.view(np.uint8), bitorder="little")
    values = offsets.reshape(-1, BLOCK_VALUES) + headers["minimum"][:, None]
    rows = parent_indices(headers["exceptions"])
    patches = np.zeros(len(rows), np.int64)
    for byte_index, has_byte, positions in _patch_layout(headers, starts):
        patches[has_byte] |= data[positions].astype(np.int64) << 8 * byte_index
    values[rows, patches & 0xFF] += (patches >> 8 << widths[rows]).astype(np.uint32)
    return values.ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _fields(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a strided view whose element `i` is the `dtype` value at byte offset `i`."""
    return np.ndarray(max(len(data) - dtype.itemsize + 1, 0), dtype, data, strides=(1,))


def _patch_layout(
    headers: np.ndarray, starts: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return each patch byte's index, a mask of the exceptions that have that byte, and its buffer positions."""
    counts = headers["exceptions"]
    sizes = np.repeat(1 + headers["patch_bytes"], counts)
    patch_starts = (
        starts + _HEADER.itemsize + headers["width"].astype(int) * _PLANE_BYTES
    )
    positions = np.repeat(patch_starts, counts) + concat_ranges(0, counts) * sizes
    return [
        (i, sizes > i, positions[sizes > i] + i) for i in range(sizes.max(initial=0))
    ]
