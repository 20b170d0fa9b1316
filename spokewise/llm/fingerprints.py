"""Vectorized 64-bit fingerprinting of words and n-grams for batches of texts.

Operators treat equal fingerprints as equal text. The collision probability for two different
sequences is about 1 in 10^19.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from spokewise.llm.arrays import (
    from_binary,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
)

_SPACES = b" \t\n\v\f\r"


def _build_byte_classes(punctuation: int) -> bytes:
    is_word_byte = [byte > 127 or chr(byte).isalnum() for byte in range(256)]
    return bytes(
        0 if b in _SPACES else 1 if is_word_byte[b] else punctuation for b in range(256)
    )


# Word splitting modes: a word is a run of bytes of the same class, and class 0 is the delimiter.
SPLIT_ON_WHITESPACE = _build_byte_classes(punctuation=1)
SPLIT_PUNCTUATION = _build_byte_classes(punctuation=2)
DROP_PUNCTUATION = _build_byte_classes(punctuation=0)

# The odd integer nearest to 2^64 divided by the golden ratio, and the SplitMix64 multipliers.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(_MIX_MULTIPLIERS[0])
    values ^= values >> np.uint64(27)
    values *= np.uint64(_MIX_MULTIPLIERS[1])
    values ^= values >> np.uint64(31)
    return values


class RollingHash:
    """Computes the Karp-Rabin fingerprint of any slice of a sequence in constant time."""

    def __init__(self, items: np.ndarray):
        self._sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(
            items * np.full(len(items), _BASE, np.uint64).cumprod(), out=self._sums[1:]
        )
        self._shifts = np.full(
            len(items) + 1, pow(_BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each ``[start, end)`` slice."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


class Texts:
    """A text column stored as a contiguous UTF-8 buffer. Null texts are treated as empty."""

    def __init__(self, column: pa.Array, *, lower_ascii: bool = False):
        data, self.offsets = from_binary(column, np.uint8)
        padded = data.tobytes() + bytes(8)
        self._padded = padded.lower() if lower_ascii else padded
        self.bytes = np.frombuffer(self._padded, np.uint8, len(data))

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self._padded.translate(table), np.uint8, len(self.bytes))

    def cut(self, is_boundary: np.ndarray) -> np.ndarray:
        """Return segment boundaries, splitting between texts and after each flagged byte."""
        bounds = np.zeros(len(self.bytes) + 1, bool)
        bounds[1 : len(is_boundary) + 1] = is_boundary
        bounds[self.offsets] = True
        return np.flatnonzero(bounds)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each ``[start, end)`` byte range, hashing in 8-byte blocks."""
        block_view = np.ndarray(len(self.bytes) + 1, "<u8", self._padded, strides=(1,))
        lengths = ends - starts
        sums = mix64(block_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        sums += (lengths + 1).view(np.uint64) * np.uint64(_BASE)
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            counts = (lengths[long_spans] - 1) // 8
            block_offsets = 8 * concat_ranges(1, counts)
            span_indices = np.repeat(long_spans, counts)
            blocks = block_view[starts[span_indices] + block_offsets]
            blocks &= _LOW_BYTE_MASKS[
                np.minimum(lengths[span_indices] - block_offsets, 8)
            ]
            blocks += block_offsets.view(np.uint64) * np.uint64(_BASE)
            sums[long_spans] += np.add.reduceat(
                mix64(blocks), counts_to_offsets(counts)[:-1]
            )
        return mix64(sums)


class Words:
    """The words of a batch of texts in order, with their byte spans and per-text offsets."""

    def __init__(self, texts: Texts, split_mode: bytes = SPLIT_ON_WHITESPACE):
        byte_classes = texts.translated(split_mode)
        bounds = texts.cut(byte_classes[1:] != byte_classes[:-1])
        is_word = byte_classes[bounds[:-1]] != 0
        self.texts = texts
        self.starts = bounds[:-1][is_word]
        self.ends = bounds[1:][is_word]
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.fingerprints = texts.fingerprints(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fingerprint, start index and text index of each ``width``-word n-gram in a text."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        fingerprints = RollingHash(self.fingerprints).between(starts, starts + width)
        return fingerprints, starts, counts_to_row_indices(counts)

    def shingle_sets(
        self, range_starts: np.ndarray, range_ends: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingles of each word range as flat values and offsets.

        A range shorter than ``width`` words produces one shingle, and an empty range produces none.
        """
        lengths = range_ends - range_starts
        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        starts = concat_ranges(range_starts, counts)
        offsets = counts_to_offsets(counts)
        widths = np.repeat(np.minimum(lengths, width), counts)
        shingles = RollingHash(self.fingerprints).between(starts, starts + widths)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], counts_to_offsets(row_sums(is_first, offsets))


def set_digests(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest per fingerprint set, wide enough to avoid collisions across a corpus."""
    sums = np.zeros((2, len(values) + 1), np.uint64)
    np.cumsum(values, out=sums[0, 1:])
    np.cumsum(mix64(values), out=sums[1, 1:])
    return np.ascontiguousarray(np.diff(sums[:, offsets]).T).view("V16").ravel()
