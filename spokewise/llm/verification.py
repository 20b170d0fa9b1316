"""Task-local helpers to verify candidate sets that share a signature and build star graphs."""

import numpy as np
import pyarrow as pa

from spokewise.llm.arrays import (
    from_lists,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
)
from spokewise.llm.fingerprints import mix64


def meets_jaccard_threshold(overlap, size, other_size, min_percent: int):
    """Check that the Jaccard index is at least ``min_percent``. Accepts arrays or Spark columns."""
    return (100 + min_percent) * overlap >= min_percent * (size + other_size)


def overlaps(
    left_lists: pa.Array, right_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the distinct fingerprints shared by each row's two non-empty lists.

    Also returns the number of left elements before the first match and after the last match. These
    are only meaningful for rows with at least one match.
    """
    (left, left_offsets), (right, right_offsets) = from_lists(left_lists), from_lists(
        right_lists
    )
    # Salt the fingerprints with a hash of their row index so that all rows can be searched at once.
    salts = mix64(np.arange(len(left_lists), dtype=np.uint64)).view(np.int64)
    rows = counts_to_row_indices(np.diff(left_offsets))
    left = left + salts[rows]
    right = np.sort(right + np.repeat(salts, np.diff(right_offsets)))
    order = np.argsort(left)
    sorted_left = left[order]
    matches = order[right[np.searchsorted(right[:-1], sorted_left)] == sorted_left]
    first_match = left_offsets[1:].copy()
    last_match = left_offsets[:-1].copy()
    np.minimum.at(first_match, rows[matches], matches)
    np.maximum.at(last_match, rows[matches], matches)
    n_shared = np.bincount(
        rows[matches[run_starts(left[matches])]], minlength=len(left_lists)
    )
    return n_shared, first_match - left_offsets[:-1], left_offsets[1:] - 1 - last_match


def find_verified_links(sets: pa.Table, min_percent: int) -> np.ndarray:
    """Return a minimal set of edges between roots that connects all similar sets.

    After one anchor set from the initially largest component is probed, only sets outside that
    component are probed. This misses no edge between components, and needs only one comparison per
    near-duplicate.
    """
    sizes = sets["size"].to_numpy()
    roots, component = np.unique(sets["root"].to_numpy(), return_inverse=True)
    tokens, token_offsets = from_lists(sets["tokens"])
    vocabulary, tokens = np.unique(tokens, return_inverse=True)
    token_counts = np.diff(token_offsets)
    in_probe = np.zeros(len(vocabulary), bool)

    signatures, offsets = from_lists(sets["signatures"])
    set_indices = counts_to_row_indices(np.diff(offsets))
    order = np.argsort(signatures)
    n_shared_locally = row_sums(np.bincount(tokens)[tokens] > 1, token_offsets)
    overlap_bounds = np.minimum(
        from_lists(sets["reaches"])[0], n_shared_locally[set_indices]
    )
    bucket_starts = np.searchsorted(signatures[order], signatures)
    bucket_sizes = (
        np.searchsorted(signatures[order], signatures, "right") - bucket_starts
    )

    def find_candidates(probe: int) -> np.ndarray:
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        matches = order[
            concat_ranges(bucket_starts[probe_slice], bucket_sizes[probe_slice])
        ]
        candidates = set_indices[matches]
        max_overlap = np.minimum(
            overlap_bounds[matches],
            np.repeat(overlap_bounds[probe_slice], bucket_sizes[probe_slice]),
        )
        candidates = candidates[
            meets_jaccard_threshold(
                max_overlap, sizes[probe], sizes[candidates], min_percent
            )
        ]
        return np.flatnonzero(
            np.bincount(candidates[component[candidates] != component[probe]])
        )

    def verify_candidates(probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_tokens = tokens[token_offsets[probe] : token_offsets[probe + 1]]
        counts = token_counts[candidates]
        in_probe[probe_tokens] = True
        overlap = row_sums(
            in_probe[tokens[concat_ranges(token_offsets[candidates], counts)]],
            counts_to_offsets(counts),
        )
        in_probe[probe_tokens] = False
        return candidates[
            meets_jaccard_threshold(
                overlap, sizes[probe], sizes[candidates], min_percent
            )
        ]

    initial_component = component.copy()
    anchor = np.argmax(component == np.bincount(component).argmax())
    for step, probe in enumerate([anchor, *range(len(sizes))]):
        if (not step or component[probe] != component[anchor]) and len(
            candidates := find_candidates(probe)
        ):
            to_merge = np.append(
                component[verify_candidates(probe, candidates)], component[probe]
            )
            component[np.isin(component, to_merge)] = to_merge.min()
    return roots[
        np.stack([initial_component, component], axis=1)[initial_component != component]
    ]


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return np.stack([nodes, nodes[parents]], axis=1)[nodes != nodes[parents]]
