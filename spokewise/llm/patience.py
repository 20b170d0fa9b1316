"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise
from typing import NamedTuple


class Block(NamedTuple):
    """A run of matching items, given by its start index in each sequence and its length."""

    old_start: int
    new_start: int
    length: int


def common_blocks(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[Block]:
    """Return the aligned blocks of matching items, in the order they appear in both sequences."""
    matches, gaps = [], [(0, 0, len(old), len(new))]
    while gaps:
        i, j, old_end, new_end = gaps.pop()
        while i < old_end and j < new_end and old[i] == new[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < old_end and j < new_end and old[old_end - 1] == new[new_end - 1]:
            old_end, new_end = old_end - 1, new_end - 1
            matches.append((old_end, new_end))
        old_positions, new_positions = _unique_positions(
            old, i, old_end
        ), _unique_positions(new, j, new_end)
        anchors = _longest_increasing_subsequence(
            [
                (index, new_positions[item])
                for item, index in old_positions.items()
                if item in new_positions
            ]
        )
        if anchors:
            matches += anchors
            gap_bounds = pairwise([(i - 1, j - 1), *anchors, (old_end, new_end)])
            gaps += [
                (a + 1, b + 1, c, d)
                for (a, b), (c, d) in gap_bounds
                if c > a + 1 and d > b + 1
            ]
    return _matches_to_blocks(sorted(matches))


def _unique_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions = {}
    for index in range(start, end):
        positions[items[index]] = None if items[index] in positions else index
    return {item: index for item, index in positions.items() if index is not None}


def _longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, node = [], chains[-1]
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]


def _matches_to_blocks(matches: Sequence[tuple[int, int]]) -> list[Block]:
    blocks, expected = [], None
    for i, j in matches:
        if (i, j) == expected:
            blocks[-1] = blocks[-1]._replace(length=blocks[-1].length + 1)
        else:
            blocks.append(Block(i, j, 1))
        expected = (i + 1, j + 1)
    return blocks
