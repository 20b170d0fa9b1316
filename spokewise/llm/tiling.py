"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from spokewise.llm.arrays import counts_to_offsets
from spokewise.llm.fingerprints import RollingHash

FIRST_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    """A run of matching tokens, with its start positions in the pattern and in the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to ``min_match`` tokens.

    Tiles never overlap in either sequence, and may appear in a different order in each. Ties in
    length are broken by the earliest start in the pattern, and then in the text.
    """
    sequences = (_MarkedSequence(pattern), _MarkedSequence(text))
    tiles = []
    search_length = max(min(FIRST_SEARCH_LENGTH, len(pattern)), min_match)
    while True:
        tiles += _mark_longest_first(*sequences, search_length)
        if search_length == min_match or sequences[0].marked.count(0) < min_match:
            return sorted(tiles)
        search_length = max(search_length // 2, min_match)


class _MarkedSequence:
    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens.tolist()
        self.sequences = RollingHash(tokens)
        # A marked sentinel stops runs at the end of the sequence, and also covers index -1.
        self.marked = bytearray(len(tokens)) + b"\1"

    def free_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Return the start and fingerprint of each window that has no marked tokens."""
        cumulative_marks = counts_to_offsets(np.array(self.marked))
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return zip(
            starts.tolist(), self.sequences.between(starts, starts + length).tolist()
        )


def _maximal_runs(
    pattern: _MarkedSequence, text: _MarkedSequence, search_length: int
) -> Iterator[Tile]:
    def matches(i: int, j: int) -> bool:
        return (
            not (pattern.marked[i] or text.marked[j])
            and pattern.tokens[i] == text.tokens[j]
        )

    # Also index windows by their preceding token. A run starts only where those tokens differ,
    # which avoids rescanning repetitive text for every pair of windows.
    window_index = defaultdict(lambda: defaultdict(list))
    for i, fingerprint in pattern.free_windows(search_length):
        window_index[fingerprint][
            None if pattern.marked[i - 1] else pattern.tokens[i - 1]
        ].append(i)
    for j, fingerprint in text.free_windows(search_length):
        for pattern_starts in window_index.get(fingerprint, {}).values():
            for i in () if matches(pattern_starts[0] - 1, j - 1) else pattern_starts:
                length = 0
                while matches(i + length, j + length):
                    length += 1
                if length >= search_length:
                    yield Tile(i, j, length)


def _mark_longest_first(
    pattern: _MarkedSequence, text: _MarkedSequence, search_length: int
) -> Iterator[Tile]:
    heap = sorted(
        (-length, i, j) for i, j, length in _maximal_runs(pattern, text, search_length)
    )
    while heap:
        neg_length, i, j = heapq.heappop(heap)
        length = -neg_length
        if pattern.marked.count(0, i, i + length) < search_length:
            continue
        marked = [
            a or b
            for a, b in zip(pattern.marked[i : i + length], text.marked[j : j + length])
        ]
        if not any(marked):
            pattern.marked[i : i + length] = text.marked[j : j + length] = (
                b"\1" * length
            )
            yield Tile(i, j, length)
            continue
        for is_marked, group in groupby(marked):
            size = len(list(group))
            if not is_marked and size >= search_length:
                heapq.heappush(heap, (-size, i, j))
            i, j = i + size, j + size
