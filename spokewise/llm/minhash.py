"""MinHash signatures with LSH banding, so that similar sets are likely to share a band key."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from spokewise.llm.arrays import counts_to_offsets, concat_ranges
from spokewise.llm.fingerprints import mix64

MAX_HASHES = 64


class Banding(NamedTuple):
    """LSH parameters: the number of ``bands`` and of MinHash values (``rows``) per band."""

    bands: int
    rows: int

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_banding(threshold: float, recall: float) -> Banding:
    """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    for rows in range(MAX_HASHES, 0, -1):
        miss_prob = 1 - threshold**rows
        if miss_prob ** (MAX_HASHES // rows) <= 1 - recall or rows == 1:
            return Banding(
                math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1, rows
            )


def band_keys(
    shingles: np.ndarray, offsets: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return a row with one key per band for each non-empty set of fingerprints."""
    return _band_keys(
        shingles, lambda hashes: np.minimum.reduceat(hashes, offsets[:-1]), banding
    )


def range_band_keys(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, banding: Banding
) -> np.ndarray:
    """Compute :func:`band_keys` for overlapping ranges of a sequence, hashing each shingle once."""
    boundaries = np.union1d(starts, ends[ends < len(shingles)])
    first_segments = np.searchsorted(boundaries, starts)
    segment_counts = np.searchsorted(boundaries, ends) - first_segments
    segments = concat_ranges(first_segments, segment_counts)
    offsets = counts_to_offsets(segment_counts)

    def compute_minima(hashes: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(
            np.minimum.reduceat(hashes, boundaries)[segments], offsets[:-1]
        )

    return _band_keys(shingles, compute_minima, banding)


def _band_keys(
    shingles: np.ndarray,
    compute_minima: Callable[[np.ndarray], np.ndarray],
    banding: Banding,
) -> np.ndarray:
    multipliers = mix64(
        np.arange(1, math.prod(banding) + 1, dtype=np.uint64)
    ) | np.uint64(1)
    keys = [np.uint64(0)] * banding.bands
    permuted = np.empty_like(shingles)
    for index, multiplier in enumerate(multipliers):
        band = index // banding.rows
        keys[band] = mix64(
            keys[band] + compute_minima(np.multiply(shingles, multiplier, out=permuted))
        )
    return np.stack(keys, axis=1)


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, ordered by start index."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
