"""Bin packing for the chunks in one shard: best-fit decreasing, then local search with swaps between underfull bins.

A swap is accepted if it increases the sum of squared bin loads (Loh, Golden and Wasil 2008). This shifts load from
emptier bins to fuller ones, concentrating free space in a few bins until they are empty.
"""

import heapq
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the tightest-fitting bin. Return bins as lists of item indices."""
    bins = []
    bins_by_space = [[] for _ in range(capacity)]
    # Bit r is set when at least one bin has exactly r units of free space.
    space_mask = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        if fit_mask := space_mask >> length:
            remaining = (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_space[remaining + length].pop()
            if not bins_by_space[remaining + length]:
                space_mask ^= 1 << (remaining + length)
        else:
            remaining, best_bin = capacity - length, []
            bins.append(best_bin)
        best_bin.append(item)
        bins_by_space[remaining].append(best_bin)
        space_mask |= 1 << remaining
    return bins


def improve_packing(
    bins: Sequence[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Swap up to two items per side until the sum of squared loads stops improving. Return the non-empty bins."""
    search = _LocalSearch(bins, lengths, capacity)
    while search.sweep():
        pass
    return [items for items in search.bins if items]


class _LocalSearch:
    """Local search that swaps single items and pairs between underfull bins.

    Swap candidates (`_offers`) are indexed by total length, in heaps ordered emptiest bin first.
    """

    def __init__(self, bins: Sequence[Bin], lengths: Sequence[int], capacity: int):
        self.bins = [list(items) for items in bins]
        self._lengths, self._capacity = lengths, capacity
        self._rooms = [0] * len(bins)
        self._bundles: list[dict[int, tuple]] = [{} for _ in bins]
        self._offers: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        for bin_index in range(len(bins)):
            self._file_offers(bin_index)

    def sweep(self) -> bool:
        """Apply improving swaps to each underfull bin, fullest first. Return whether any swap was made."""
        improved = False
        for bin_index in sorted(range(len(self.bins)), key=self._rooms.__getitem__):
            while swap := self._best_exchange(bin_index):
                donor, length_in, length_out = swap
                self._move(self._bundles[donor][length_in], donor, bin_index)
                self._move(self._bundles[bin_index][length_out], bin_index, donor)
                self._file_offers(bin_index)
                self._file_offers(donor)
                improved = True
        return improved

    def _best_exchange(self, bin_index: int) -> tuple[int, int, int] | None:
        """Return `(donor, length_in, length_out)` for the swap that increases this bin's load most, or None.

        The bin's new load must exceed the donor's load before the swap.
        """
        free_space = self._rooms[bin_index]
        best_gain = 0
        best_swap = None
        for length_out in self._bundles[bin_index]:
            for length_in in range(length_out + free_space, length_out + best_gain, -1):
                candidates = self._offers[length_in]
                remaining = free_space + length_out - length_in
                if candidates and -candidates[0][0] > remaining:
                    donor = self._emptiest_donor(length_in, bin_index)
                    if donor is not None and self._rooms[donor] > remaining:
                        best_gain = length_in - length_out
                        best_swap = (donor, length_in, length_out)
                        break
        return best_swap

    def _emptiest_donor(self, length: int, receiver: int) -> int | None:
        """Find the emptiest other bin with a swap candidate of this length, lazily removing stale heap entries."""
        candidates = self._offers[length]
        receiver_entry = None
        best_donor = None
        while candidates and best_donor is None:
            neg_free_space, donor = candidates[0]
            if (
                self._rooms[donor] != -neg_free_space
                or length not in self._bundles[donor]
            ):
                heapq.heappop(candidates)
            elif donor == receiver:
                receiver_entry = heapq.heappop(candidates)
            else:
                best_donor = donor
        if receiver_entry:
            heapq.heappush(candidates, receiver_entry)
        return best_donor

    def _move(self, items: tuple, source: int, target: int) -> None:
        for item in items:
            self.bins[source].remove(item)
            self.bins[target].append(item)

    def _file_offers(self, bin_index: int) -> None:
        lengths = self._lengths
        items = sorted(self.bins[bin_index], key=lengths.__getitem__)
        free_space = self._rooms[bin_index] = self._capacity - sum(
            lengths[item] for item in items
        )
        bundles = self._bundles[bin_index] = {}
        if not free_space or not items:
            return
        # Keep at most two items per length, since a third adds no new swap candidates.
        items = items[:2] + [
            item
            for earlier, item in zip(items, items[2:])
            if lengths[earlier] != lengths[item]
        ]
        bundles.update(
            {
                lengths[first] + lengths[second]: (first, second)
                for first, second in combinations(items, 2)
            }
        )
        bundles.update({lengths[item]: (item,) for item in items})
        for length in bundles:
            heapq.heappush(self._offers[length], (-free_space, bin_index))
        bundles[0] = ()
