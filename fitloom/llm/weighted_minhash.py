"""Weighted shingle sets and their MinHash signatures, using improved consistent weighted sampling (ICWS)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from fitloom.llm.ragged import sizes_to_bounds, mix64, concat_ranges, run_start_mask
from fitloom.llm.texts import Texts

_UNIFORMS_PER_SAMPLE = 5
_SAMPLING_BATCH_SIZE = 128


@dataclass(frozen=True)
class Shingles:
    """Sorted distinct shingle hashes. Text `i` has `keys[bounds[i]:bounds[i + 1]]`, with frequencies in `counts`."""

    texts: Texts
    keys: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> "Shingles":
        """Hash all n-grams of `shingle_words` words. A shorter text has one shingle, or none if it has no words."""
        words = texts.words()
        word_counts = np.diff(words.bounds)
        n_shingles = np.minimum(
            word_counts, np.maximum(word_counts - shingle_words + 1, 1)
        )
        padding = shingle_words - 1
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], padding), 0
        )
        rolling_hashes = np.zeros(max(len(padded_hashes) - padding, 0), np.uint64)
        for offset in range(shingle_words):
            rolling_hashes *= 0x9E3779B97F4A7C15
            rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
        hashes = mix64(
            rolling_hashes[
                concat_ranges(
                    words.bounds[:-1] + padding * np.arange(len(texts)), n_shingles
                )
            ]
        )
        bounds = sizes_to_bounds(n_shingles)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_run_start = np.append(run_start_mask(hashes), True)
        is_run_start[bounds] = True
        run_bounds = np.flatnonzero(is_run_start)
        return cls(
            texts,
            hashes[run_bounds[:-1]],
            np.diff(run_bounds),
            np.searchsorted(run_bounds, bounds),
        )


def tf_idf(counts: np.ndarray, doc_freqs: np.ndarray, n_texts: int) -> np.ndarray:
    """Compute TF-IDF weights as `(1 + ln tf) * ln(N^2 / df)`, where `N` is `n_texts + 1`.

    The standard `ln(N / df)` tends to 0 for common shingles. A large cluster of near-duplicates makes its own shingles
    common, so its members would be compared mostly on their differences. With `N^2`, a rare shingle has at most twice
    the IDF of a common one.
    """
    return (
        (1 + np.log(counts, dtype=np.float32))
        * np.log((n_texts + 1.0) ** 2 / doc_freqs)
    ).astype(np.float32)


def minhash_signature(
    features: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of `n_samples` hashes (Ioffe, 2010).

    At each position, the collision probability of two sets equals their weighted Jaccard similarity.
    """
    salts = mix64(
        np.arange(1, -(-_UNIFORMS_PER_SAMPLE * n_samples // 4) + 1, dtype=np.uint64)
    )
    sample_indices = np.arange(n_samples)
    min_score = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(features), _SAMPLING_BATCH_SIZE):
        batch = slice(start, start + _SAMPLING_BATCH_SIZE)
        # The random numbers depend only on the feature and the sample index, which makes the sampling consistent.
        bits = mix64(features[batch, None] + salts).view(np.uint16)[
            :, : _UNIFORMS_PER_SAMPLE * n_samples
        ]
        uniform = (
            bits.reshape(-1, _UNIFORMS_PER_SAMPLE, n_samples)
            .swapaxes(0, 1)
            .astype(np.float32, order="C")
        )
        uniform += 0.5
        uniform *= 2.0**-16
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(np.log(weights[batch, None]) / r + beta)
        score = np.log(c) - r * (t - beta + 1)
        best = score.argmin(axis=0)
        hashes = mix64(
            features[batch][best]
            + t[best, sample_indices].astype(np.int64).view(np.uint64)
        )
        signature = np.where(score[best, sample_indices] < min_score, hashes, signature)
        min_score = np.minimum(min_score, score[best, sample_indices])
    return signature


def band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per band. Signatures that match on a whole band share its key."""
    return (
        mix64(signature + np.arange(len(signature), dtype=np.uint64))
        .reshape(n_bands, -1)
        .sum(axis=1)
        .view(np.int64)
    )
