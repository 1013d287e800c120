"""Find word pairs at edit distance 1 between two lists, within a single task.

Anagrams share a letter-count vector. A substitution changes that vector by an L1 distance of two and a deletion by
one, so a k-d tree can find the candidate vectors. The difference between two vectors identifies the edited letters.
Trying the edit at each occurrence of its letter then verifies the letter order without comparing all anagram pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fitloom.llm.kd_tree import KdTree
from fitloom.llm.ragged import distinct_per_row, mix64, parent_indices, concat_ranges
from fitloom.runtime.batches import group_indices_by_value

_EDIT_BATCH_SIZE = 1 << 19


def code_points(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length words to a matrix of code points with one row per word."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").reshape(
        len(words), -1
    )


def letter_counts(words: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Count the occurrences of each letter of the sorted `alphabet` in each word. Other letters are ignored."""
    letter_ids = np.searchsorted(alphabet, words).clip(max=len(alphabet) - 1)
    flat_indices = (np.arange(len(words))[:, None] * len(alphabet) + letter_ids)[
        alphabet[letter_ids] == words
    ]
    counts = np.bincount(flat_indices, minlength=len(words) * len(alphabet))
    return counts.astype(np.min_scalar_type(words.shape[1] + 1)).reshape(len(words), -1)


def pairs_one_edit_apart(
    sources: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of source and target words that are one edit apart.

    Targets must be the same length as sources or one letter shorter. A letter is only substituted by one with a higher
    code point, so two words that appear in both lists are paired only once.
    """
    is_substitution = sources.shape[1] == targets.shape[1]
    alphabet = np.union1d(sources, targets)
    queries, source_to_query = _distinct_rows(letter_counts(sources, alphabet))
    points, _ = _distinct_rows(letter_counts(targets, alphabet))
    tree = KdTree.build(points)
    matcher = _EditMatcher(sources, targets)

    keys = (
        source_to_query[:, None] * len(alphabet) + np.searchsorted(alphabet, sources)
    ).ravel()
    sort_order = keys.argsort(kind="stable")
    keys = keys[sort_order]
    for query_ids, leaf_ids in tree.search(
        queries, surplus=1, deficit=int(is_substitution)
    ):
        source_counts = queries[query_ids]
        target_counts = points[tree.point[leaf_ids]]
        removed, added = (source_counts > target_counts).argmax(axis=1), (
            source_counts < target_counts
        ).argmax(axis=1)
        if is_substitution:
            query_ids, removed, added = (
                values[removed < added] for values in (query_ids, removed, added)
            )
        starts, ends = (
            np.searchsorted(keys, query_ids * len(alphabet) + removed, side)
            for side in ("left", "right")
        )
        for _, batch in group_indices_by_value(
            (ends - starts).cumsum() // _EDIT_BATCH_SIZE
        ):
            sizes = ends[batch] - starts[batch]
            rows, positions = np.divmod(
                sort_order[concat_ranges(starts[batch], sizes)], sources.shape[1]
            )
            yield matcher.verified(
                rows, positions, np.repeat(alphabet[added[batch]], sizes)
            )


class _EditMatcher:
    """Matches edited source words to target words by hash lookup, then verifies each match letter by letter."""

    def __init__(self, sources: np.ndarray, targets: np.ndarray):
        self._visitors, self._residents = sources, targets
        self._shortens = sources.shape[1] - targets.shape[1]
        self._factors = mix64(np.arange(1, targets.shape[1] + 1, dtype=np.uint64))
        hashes = (targets * self._factors).sum(axis=1)
        self._order = hashes.argsort()
        self._hashes = hashes[self._order]
        # For each word and edit position, precompute the hash of the remaining letters at their post-edit positions.
        if self._shortens:
            self._others = np.zeros(sources.shape, np.uint64)
            self._others[:, 1:] = (sources[:, :-1] * self._factors).cumsum(axis=1)
            self._others[:, :-1] += (sources[:, 1:] * self._factors)[:, ::-1].cumsum(
                axis=1
            )[:, ::-1]
        else:
            terms = sources * self._factors
            self._others = terms.sum(axis=1, keepdims=True) - terms

    def verified(
        self, rows: np.ndarray, positions: np.ndarray, letters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (source, target) index pairs found by deleting or substituting `letters` at `positions`."""
        edit_hashes = self._others[rows, positions]
        if not self._shortens:
            edit_hashes += letters * self._factors[positions]
        starts = np.searchsorted(self._hashes, edit_hashes)
        hits = np.flatnonzero(self._hashes.take(starts, mode="clip") == edit_hashes)
        sizes = np.searchsorted(self._hashes, edit_hashes[hits], "right") - starts[hits]
        source_ids, target_ids, _ = distinct_per_row(
            rows[hits][parent_indices(sizes)],
            self._order[concat_ranges(starts[hits], sizes)],
        )

        sources = self._visitors[source_ids]
        targets = self._residents[target_ids]
        prefix_len = np.logical_and.accumulate(
            sources[:, : targets.shape[1]] == targets, axis=1
        ).sum(axis=1)
        suffix_len = np.logical_and.accumulate(
            (sources[:, self._shortens :] == targets)[:, ::-1], axis=1
        ).sum(axis=1)
        is_match = (
            prefix_len + suffix_len >= sources.shape[1] - 1
            if self._shortens
            else prefix_len + suffix_len == sources.shape[1] - 1
        )
        if not self._shortens:
            pair_ids = np.arange(len(sources))
            mismatch_pos = prefix_len.clip(max=sources.shape[1] - 1)
            is_match &= (
                sources[pair_ids, mismatch_pos] < targets[pair_ids, mismatch_pos]
            )
        return source_ids[is_match], target_ids[is_match]


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and the index of each input row among them."""
    row_bytes = matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel()
    _, first_indices, inverse = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return matrix[first_indices], inverse
