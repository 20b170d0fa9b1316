"""Prefix-filter signatures from token combinations. Any two similar sets share at least one.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are globally
ordered, rarest first, and partitioned into classes. A rare token is a signature by itself, while
frequent tokens are combined k at a time. A set that shares no k of another's n tokens in a class
lacks at least n - k + 1 of them, so the prefix is extended until it forces more misses than the
threshold allows.
"""

import numpy as np

from spokewise.llm.arrays import concat_ranges, run_starts
from spokewise.llm.fingerprints import mix64

# Minimum levels (log2 of token frequency) at which tokens are combined into pairs and triples.
COMBINING_LEVELS = (5, 12)
# A set has one class of each arity per this many allowed misses, which limits the combinations.
MISSES_PER_CLASS = 2


def signatures(
    tokens: np.ndarray, levels: np.ndarray, set_size: int, threshold_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and, for each, the maximum overlap if no earlier one is shared.

    ``tokens`` must be in the global order. The remainder of ``set_size`` consists of tokens unique
    to this set, which sort first and are guaranteed misses.
    """
    min_overlap = -(-threshold_percent * set_size // 100)
    max_misses = len(tokens) - min_overlap
    arity = 1 + np.searchsorted(COMBINING_LEVELS, levels, "right")
    parts = []
    # A pair uses the classes of its smaller set, which has at least ``min_overlap`` tokens.
    for class_bits in range(
        _log2_class_count(min_overlap, threshold_percent),
        _log2_class_count(set_size, threshold_percent) + 1,
    ):
        hashes, misses, is_complete = _prefix_combinations(
            tokens, arity, class_bits, max_misses
        )
        parts.append((hashes, misses))
        if not is_complete:
            # Fall back to the single-token prefix so two sets that run out of tokens still collide.
            parts.append((tokens[: max_misses + 1], np.arange(max_misses + 1)))
    hashes, misses = map(np.concatenate, zip(*parts))
    order = np.lexsort((misses, hashes))
    distinct_indices = order[run_starts(hashes[order])]
    return hashes[distinct_indices], len(tokens) - misses[distinct_indices]


def _log2_class_count(set_size: int, threshold_percent: int) -> int:
    """Return log2 of the number of token classes."""
    return (
        max(
            set_size * (100 - threshold_percent) // (100 * MISSES_PER_CLASS), 1
        ).bit_length()
        - 1
    )


def _prefix_combinations(
    tokens: np.ndarray, arity: np.ndarray, class_bits: int, max_misses: int
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Hash the token combinations in the prefix.

    Returns the hashes, the misses forced before each, and whether the prefix forces more than
    ``max_misses``.
    """
    classes = arity << class_bits | tokens.view(np.int64) & ((1 << class_bits) - 1)
    class_order = np.argsort(classes, kind="stable")
    rank_in_class = np.empty(len(tokens), np.int64)
    rank_in_class[class_order] = concat_ranges(
        0, np.diff(run_starts(classes[class_order]), append=len(tokens))
    )
    forces_miss = rank_in_class + 1 >= arity
    misses_before = np.cumsum(forces_miss) - forces_miss

    # Build each combination from its last token by adding earlier tokens of the same class.
    prefix = class_order[misses_before[class_order] <= max_misses]
    last = earliest = np.arange(len(prefix))
    partial_hashes = tokens[prefix]
    hashes = []
    misses = []
    for combination_size in range(1, len(COMBINING_LEVELS) + 2):
        is_full = arity[prefix[last]] == combination_size
        hashes.append(partial_hashes[is_full])
        misses.append(misses_before[prefix[last[is_full]]])
        n_choices = np.where(is_full, 0, rank_in_class[prefix[earliest]])
        earliest = concat_ranges(earliest - n_choices, n_choices)
        last = np.repeat(last, n_choices)
        partial_hashes = (
            np.repeat(mix64(partial_hashes), n_choices) + tokens[prefix[earliest]]
        )
    return (
        np.concatenate(hashes),
        np.concatenate(misses),
        forces_miss.sum() > max_misses,
    )
