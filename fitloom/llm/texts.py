"""Flat byte buffers for text, so a task can process thousands of documents in a few vectorized operations."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.llm.ragged import (
    binary_column,
    sizes_to_bounds,
    parent_indices,
    concat_ranges,
)

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096


def case_folding_table(allowed_chars: str) -> bytes:
    """Build a `bytes.translate` table that lowercases A-Z, then zeroes ASCII bytes not in `allowed_chars`."""
    return bytes(
        byte if byte > 127 or chr(byte) in allowed_chars else 0
        for byte in bytes(range(256)).lower()
    )


_WORD_BYTES = case_folding_table(string.ascii_lowercase + string.digits)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` has the `vocabulary` indices `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.codes]


@dataclass(frozen=True)
class Texts:
    """Byte strings in one contiguous buffer. Text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.bounds)

    def slices(
        self, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
    ) -> Iterator[tuple[slice, "Texts"]]:
        """Yield consecutive slices of whole texts within both limits. An oversized text gets its own slice."""
        start = 0
        while start < len(self):
            max_end = (
                np.searchsorted(self.bounds, self.bounds[start] + max_bytes, "right")
                - 1
            )
            end = int(np.clip(max_end, start + 1, start + max_rows))
            bounds = self.bounds[start : end + 1]
            yield slice(start, end), Texts(
                self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            start = end

    def translated(self, table: bytes) -> np.ndarray:
        """Return the buffer with every byte mapped through the translation table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def words(self) -> Words:
        """Split the texts into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
        folded = self.translated(_WORD_BYTES)
        in_word = folded != 0
        continues_word = np.zeros(len(folded) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        encoded = binary_column(
            folded[in_word], sizes_to_bounds(ends - starts)
        ).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, self.bounds),
            starts,
            ends,
        )

    def without(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.BinaryArray:
        """Return the texts with disjoint byte spans removed. Span offsets are relative to their row's text."""
        remaining = np.delete(
            self.data, concat_ranges(self.bounds[rows] + starts, ends - starts)
        )
        removed_sizes = np.bincount(rows, ends - starts, len(self)).astype(np.int64)
        return binary_column(remaining, sizes_to_bounds(self.sizes - removed_sizes))


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating nulls as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def text_sha256(text: Column | str = "text") -> Column:
    """Return the lowercase hex SHA-256 of a text's UTF-8 bytes, treating nulls as empty."""
    return F.sha2(text_bytes(text), 256)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *cols: Column,
    max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `func` in an Arrow UDF to size-limited `Texts` slices and the matching rows of any extra columns."""

    @F.arrow_udf(return_type)
    def map_batch(*batch: pa.Array) -> pa.Array:
        slices = Texts.of(batch[0]).slices(max_bytes)
        return pa.concat_arrays(
            [func(texts, *[col[rows] for col in batch[1:]]) for rows, texts in slices]
        )

    # Mark as nondeterministic so the optimizer does not evaluate the UDF twice when its result is also filtered on.
    return map_batch.asNondeterministic()(text, *cols)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove disjoint spans from a text. Each span is a struct of `start` and `end` UTF-8 byte offsets."""

    def remove_from_batch(texts: Texts, span_lists: pa.ListArray) -> pa.Array:
        rows = parent_indices(span_lists.value_lengths().fill_null(0).to_numpy())
        return texts.without(
            rows,
            *[span_lists.flatten().field(name).to_numpy() for name in ("start", "end")]
        )

    has_spans = F.size(spans) > 0
    remaining = map_texts(remove_from_batch, "binary", F.when(has_spans, text), spans)
    return F.when(has_spans, remaining.cast("string")).otherwise(text)
