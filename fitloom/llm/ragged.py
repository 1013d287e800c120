"""Helpers for ragged arrays: variable-length lists stored as one flat array plus offsets (`bounds`)."""

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets: the start of each list, followed by the end of the last."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    values = np.repeat(starts - bounds[:-1], sizes)
    values += np.arange(bounds[-1])
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct_per_row(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows, values and counts of the sorted distinct (row, value) pairs. Values must be non-negative."""
    width = int(values.max(initial=0)) + 1
    pairs, counts = np.unique(rows * width + values, return_counts=True)
    return *np.divmod(pairs, width), counts


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary column from the raw bytes of each list.

    Spark transfers binary values much faster than arrays, which it converts element by element.
    """
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, data]
    )


def list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_column(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct column from equal-length arrays, one per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
