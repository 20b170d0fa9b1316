"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Based on Brisaboa, Ladra and Navarro (2013). Level 0 stores the low bits of every value. A bitmap
flags the values that continue, and a flag's rank (the number of set bits before it) is the value's
index in the next level. A rank directory stores the rank at every 512th value, so a lookup reads
three short ranges per level.

The format uses little-endian 64-bit words. The header contains the number of levels and each
level's width and count. Each level then stores its packed chunks and, except for the last level,
its continuation bitmap and rank directory.
"""

from collections.abc import Callable, Sequence
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

from spokewise.llm.arrays import counts_to_offsets

MAX_LEVELS = 3
RANK_STEP = 512

_BITS_PER_FLAG = 1 + 64 / RANK_STEP
_WORD = np.dtype("<u8")


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


def optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize encoded size, using up to ``MAX_LEVELS`` levels."""
    bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << shift) for shift in range(1, bits)),
    ]

    def total_bits(bounds: Sequence[int]) -> float:
        return sum(
            counts[a] * (b - a + _BITS_PER_FLAG * (b < bits))
            for a, b in pairwise(bounds)
        )

    splits = (
        split
        for count in range(MAX_LEVELS)
        for split in combinations(range(1, bits), count)
    )
    return np.diff(
        min(((0, *split, bits) for split in splits), key=total_bits)
    ).tolist()


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned integers of up to 32 bits as directly addressable codes."""
    widths = optimal_widths(values)
    header, parts = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        parts.append(_pack(values & ((1 << width) - 1), width))
        if level < len(widths):
            bitmap = np.zeros((len(values) // RANK_STEP + 1) * RANK_STEP, bool)
            overflow_indices = np.flatnonzero(values >= 1 << width)
            bitmap[overflow_indices] = True
            directory = counts_to_offsets(
                np.count_nonzero(bitmap.reshape(-1, RANK_STEP), axis=1)
            )[:-1]
            parts += [np.packbits(bitmap, bitorder="little"), directory.astype(_WORD)]
            values = values[overflow_indices] >> width
    return b"".join(part.tobytes() for part in [np.array(header, _WORD), *parts])


class DacReader:
    """Random-access reader for encoded values, backed by a ``read(offset, length)`` function."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read = read
        n_levels = self._integer(0, 8)
        level_headers = (
            np.frombuffer(read(8, 16 * n_levels), _WORD).reshape(-1, 2).tolist()
        )
        self._count = level_headers[0][1]
        self._levels = []
        offset = 8 + 16 * n_levels
        for width, count in level_headers:
            n_blocks = count // RANK_STEP + 1
            bitmap_offset = offset + 8 * width * -(-count // 64)
            self._levels.append(
                _Level(
                    width,
                    offset,
                    bitmap_offset,
                    bitmap_offset + n_blocks * RANK_STEP // 8,
                )
            )
            offset = self._levels[-1].directory_at + 8 * n_blocks

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        """Return the value at ``index`` without decoding any other values."""
        if not 0 <= index < self._count:
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            byte, bit = divmod(index * level.width, 8)
            chunk = (
                self._integer(level.chunks_at + byte, (bit + level.width + 7) // 8)
                >> bit
            )
            value |= (chunk & ((1 << level.width) - 1)) << shift
            if level is not self._levels[-1]:
                index, has_next_chunk = self._rank(level, index)
                if not has_next_chunk:
                    break
                shift += level.width
        return value

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError((start, stop))
        return self._decode(self._levels, start, stop)

    def _decode(self, levels: Sequence[_Level], start: int, stop: int) -> np.ndarray:
        level, *higher_levels = levels
        first_group = start // 64
        n_groups = -(-stop // 64) - start // 64
        selection = slice(start - 64 * first_group, stop - 64 * first_group)
        packed = self._read(
            level.chunks_at + 8 * level.width * first_group, 8 * level.width * n_groups
        )
        values = _unpack(np.frombuffer(packed, _WORD), level.width)[selection]
        if higher_levels:
            bitmap = np.frombuffer(
                self._read(level.bitmap_at + 8 * first_group, 8 * n_groups), np.uint8
            )
            overflow_indices = np.flatnonzero(
                np.unpackbits(bitmap, bitorder="little").view(bool)[selection]
            )
            rank, _ = self._rank(level, start)
            values[overflow_indices] |= (
                self._decode(higher_levels, rank, rank + len(overflow_indices))
                << level.width
            )
        return values

    def _rank(self, level: _Level, index: int) -> tuple[int, bool]:
        """Return the number of set bits before ``index`` and whether its own bit is set."""
        block, bit = divmod(index, RANK_STEP)
        bitmap = self._integer(level.bitmap_at + block * RANK_STEP // 8, bit // 8 + 1)
        block_rank = self._integer(level.directory_at + 8 * block, 8)
        return block_rank + (bitmap & ((1 << bit) - 1)).bit_count(), bool(
            bitmap >> bit & 1
        )

    def _integer(self, offset: int, length: int) -> int:
        return int.from_bytes(self._read(offset, length), "little")


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 64 values into ``width`` words, vectorized across groups."""
    chunks_by_position = np.pad(values, (0, -len(values) % 64)).reshape(-1, 64).T.copy()
    words = np.zeros((width, chunks_by_position.shape[1]), _WORD)
    for position, chunks in enumerate(chunks_by_position):
        word, bit = divmod(position * width, 64)
        words[word] |= chunks.astype(_WORD) << np.uint64(bit)
        if bit + width > 64:
            words[word + 1] |= chunks >> (64 - bit)
    return words.T.copy()


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.reshape(-1, width).T.copy()
    chunks_by_position = np.empty((64, words.shape[1]), np.uint32)
    for position in range(64):
        word, bit = divmod(position * width, 64)
        chunks = words[word] >> np.uint64(bit)
        if bit + width > 64:
            chunks |= words[word + 1] << np.uint64(64 - bit)
        chunks_by_position[position] = chunks & np.uint64((1 << width) - 1)
    return chunks_by_position.T.flatten()
