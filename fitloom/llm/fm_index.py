"""An FM-index over one shard's words (Ferragina and Manzini 2000). All queries are vectorized."""

import numpy as np

from fitloom.llm.ragged import sizes_to_bounds, run_start_mask

ABSENT = -1
PADDING = -2


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be the only 0.

    Uses prefix doubling: each round sorts only the suffixes that are still tied, by the rank of their second halves.
    """
    n_symbols = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(n_symbols, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + n_symbols]
    order = np.arange(n_symbols)
    ranks = np.empty(n_symbols, np.int64)
    unresolved = np.arange(n_symbols)
    while len(unresolved):
        key_order = np.argsort(keys)
        order[unresolved] = tied = order[unresolved][key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[tied] = np.maximum.accumulate(unresolved * is_run_start)
        unresolved = unresolved[~(is_run_start & np.roll(is_run_start, -1))]
        keys = (
            ranks[order[unresolved]] * n_symbols
            + ranks[order[unresolved] + prefix_length]
        )
        prefix_length *= 2
    return order


class _BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_bounds(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._words[places >> 6] >> (places & 63).astype(np.uint64) & 1).astype(
            bool
        )

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = places >> 6
        low_mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )

    def descend(self, places: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to the next wavelet tree level, where all zeros precede all ones."""
        ones = self.rank(places)
        return np.where(bits, self.zeros + ones, places - ones)


class FMIndex:
    """Counts and locates phrases in a sequence of positive symbols without storing the sequence.

    The Burrows-Wheeler transform is stored in a wavelet tree with one bit vector per level (Claude and Navarro 2012).
    Levels run from the least to the most significant bit, so the leaves are in symbol order, and a descent for symbol
    `c` from row `i` ends at the number of smaller symbols plus the rank of `c` before `i`.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(terminated)
        is_sampled = suffixes % sample_every == 0
        self._size = len(terminated)
        self._is_sampled = _BitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._levels = []
        bwt = terminated[suffixes - 1]
        for level in range(int(terminated.max()).bit_length()):
            bits = (bwt & (1 << level)) != 0
            self._levels.append(_BitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first matching suffix array row and its match count, using backward search.

        Each phrase is a row of symbols, with `ABSENT` for symbols not in the sequence and `PADDING` for unused slots.
        """
        bounds = np.zeros((2, len(phrases)), np.int64)
        candidates = np.flatnonzero((phrases != ABSENT).all(axis=1))
        bounds[1, candidates] = self._size
        for symbols in phrases.T[::-1]:
            active = candidates[symbols[candidates] != PADDING]
            rows = bounds[:, active]
            active_symbols = symbols[active]
            for level, bits in enumerate(self._levels):
                rows = bits.descend(rows, active_symbols >> level & 1)
            bounds[:, active] = rows
            candidates = candidates[bounds[0, candidates] < bounds[1, candidates]]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping back to a sampled suffix."""
        starts = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._is_sampled[rows]
            starts[pending[is_sampled]] += self._samples[
                self._is_sampled.rank(rows[is_sampled])
            ]
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            starts[pending] += 1
            for bits in self._levels:
                rows = bits.descend(rows, bits[rows])
        return starts
