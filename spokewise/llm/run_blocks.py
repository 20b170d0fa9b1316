"""Compare the runs of large LSH buckets in bounded blocks, without materializing a row per pair.

Buckets with the same earliest run form a *cell*. Probe runs (those still looking for a match) are
hash-partitioned into the rows of the cell's grid, and candidates into its columns. Each task
compares one row block with one column block, so every probe is still compared with every candidate
that shares a band with it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from spokewise.llm.arrays import (
    from_lists,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    iter_key_groups,
)
from spokewise.llm.documents import DOCUMENT_KEY_TYPE, salted_join
from spokewise.llm.verification import meets_jaccard_threshold
from spokewise.storage.scratch import materialize

BLOCK_TOKENS = 1 << 17
# Each run counts as at least this many tokens, which bounds the number of runs in a block.
MIN_RUN_TOKENS = 128


def find_similar_in_blocks(
    probes: DataFrame,
    candidates: DataFrame,
    contents: DataFrame,
    threshold_percent: int,
) -> DataFrame:
    """Find the probes similar to a candidate that shares a band and ends before they begin.

    Both tables have ``cell``, ``band``, ``wording`` and ``size``. ``probes`` also has ``reach``,
    the maximum number of shingles a run can share. ``contents`` has the ``place`` and ``tokens``
    of each ``wording`` fingerprint. Returns ``wording``, its counts of unmatched leading and
    trailing shingles (``lead`` and ``trail``), and as ``source`` the block's first document that
    produces these margins.
    """

    def verify_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_key_groups(batches, "task"):
            if matches := list(_match_block(block, threshold_percent)):
                probe_rows, candidate_rows, lead, trail = np.concatenate(
                    matches, axis=1
                )
                columns = {
                    "wording": block["wording"].take(probe_rows),
                    "source": block["doc"].take(candidate_rows),
                }
                yield from pa.table(
                    columns | {"lead": lead, "trail": trail}
                ).to_batches()

    task_runs = _assign_grid_tasks(
        _build_cell_members(probes, candidates).join(contents, "wording")
    )
    task_runs = task_runs.select(
        "task", "wording", "place.*", "tokens", "reach", "sought", "held"
    )
    schema = f"wording long, source {DOCUMENT_KEY_TYPE}, lead long, trail long"
    return (
        task_runs.repartition("task")
        .sortWithinPartitions("task", "doc")
        .mapInArrow(verify_blocks, schema)
    )


def _build_cell_members(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per run and cell, with its bands and the grid dimensions.

    ``sought`` lists the run's bands as a probe, and ``held`` its bands as a candidate.
    """
    group_cols = ["cell", "wording", "size"]
    band = col("band")
    postings = probes.select(*group_cols, "reach", band.alias("sought")).unionByName(
        candidates.select(*group_cols, band.alias("held")), allowMissingColumns=True
    )
    band_lists = [
        collect_list(band_col).alias(band_col) for band_col in ("sought", "held")
    ]
    members = materialize(
        postings.groupBy(group_cols).agg(F.max("reach").alias("reach"), *band_lists)
    )

    def count_blocks(band_col: str) -> Column:
        n_tokens = when(size(band_col) > 0, greatest("size", lit(MIN_RUN_TOKENS)))
        return least(ceil(F.sum(n_tokens) / BLOCK_TOKENS), count(n_tokens))

    dimensions = count_blocks("sought").alias("rows"), count_blocks("held").alias(
        "columns"
    )
    grids = members.groupBy("cell").agg(*dimensions).filter("rows > 0 and columns > 0")
    return salted_join(members.fillna(0, "reach"), grids, ["cell"])


def _assign_grid_tasks(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``task`` in its row and column, with only the relevant bands."""
    n_rows = col("rows")
    n_columns = col("columns")
    grid_index = col("square")
    row_start = pmod("wording", n_rows) * n_columns
    column_index = pmod("wording", n_columns)

    def array_or_empty(condition: Column, items: Column) -> Column:
        return when(condition, items).otherwise(array())

    row_tasks = array_or_empty(
        size("sought") > 0, sequence(row_start, row_start + n_columns - 1)
    )
    column_tasks = array_or_empty(
        size("held") > 0, sequence(column_index, n_rows * n_columns - 1, n_columns)
    )
    return members.withColumn(
        "square", explode(array_union(row_tasks, column_tasks))
    ).withColumns(
        {
            "task": xxhash64("cell", grid_index),
            "sought": array_or_empty(
                grid_index - grid_index % n_columns == row_start, col("sought")
            ),
            "held": array_or_empty(grid_index % n_columns == column_index, col("held")),
        }
    )


def _match_block(block: pa.Table, threshold_percent: int) -> Iterator[np.ndarray]:
    """Yield an array per matched probe whose columns are (probe row, candidate row, lead, trail)."""
    tokens, offsets = from_lists(block["tokens"])
    vocabulary, tokens = np.unique(tokens, return_inverse=True)
    row_token_keys = np.unique(
        counts_to_row_indices(np.diff(offsets)) * len(vocabulary) + tokens
    )
    token_sets = row_token_keys % len(vocabulary)
    sizes = np.bincount(row_token_keys // len(vocabulary))
    set_offsets = counts_to_offsets(sizes)
    sentinel = len(tokens)
    # Distance of each shingle from the probe's start and end, or the sentinel if not in the probe.
    distances = np.full((2, len(vocabulary)), sentinel)
    for probe, candidates in _iter_candidates(block, sizes, threshold_percent):
        probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
        candidate_sizes = sizes[candidates]
        for distance, ordered_tokens in zip(
            distances, (probe_tokens, probe_tokens[::-1])
        ):
            np.minimum.at(distance, ordered_tokens, np.arange(len(probe_tokens)))
        is_shared = (
            distances[0][
                token_sets[concat_ranges(set_offsets[candidates], candidate_sizes)]
            ]
            < sentinel
        )
        overlap = row_sums(is_shared, counts_to_offsets(candidate_sizes))
        if len(
            matches := candidates[
                meets_jaccard_threshold(
                    overlap, sizes[probe], candidate_sizes, threshold_percent
                )
            ]
        ):
            match_distances = distances[
                :, token_sets[concat_ranges(set_offsets[matches], sizes[matches])]
            ]
            lead, trail = np.minimum.reduceat(
                match_distances, counts_to_offsets(sizes[matches])[:-1], axis=1
            )
            _, first_occurrences = np.unique(lead * sentinel + trail, return_index=True)
            yield np.stack([np.full(len(matches), probe), matches, lead, trail])[
                :, first_occurrences
            ]
        distances[:, probe_tokens] = sentinel


def _iter_candidates(
    block: pa.Table, sizes: np.ndarray, threshold_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the earlier runs that share a band and pass the size filter, in order."""
    doc_keys = np.stack([field.to_numpy() for field in block["doc"].flatten()], axis=1)
    doc_ranks = counts_to_offsets((doc_keys[1:] != doc_keys[:-1]).any(axis=1))
    starts, ends, overlap_bounds = (
        block[name].to_numpy() for name in ("first_word", "end_word", "reach")
    )
    (probe_bands, probe_offsets), (candidate_bands, candidate_offsets) = from_lists(
        block["sought"]
    ), from_lists(block["held"])
    order = np.argsort(candidate_bands)
    candidate_rows = counts_to_row_indices(np.diff(candidate_offsets))[order]
    low, high = (
        np.searchsorted(candidate_bands[order], probe_bands, side)
        for side in ("left", "right")
    )
    for probe in np.flatnonzero(row_sums(high - low, probe_offsets)):
        band_slice = slice(probe_offsets[probe], probe_offsets[probe + 1])
        candidates = np.flatnonzero(
            np.bincount(
                candidate_rows[
                    concat_ranges(low[band_slice], high[band_slice] - low[band_slice])
                ]
            )
        )
        is_earlier_in_doc = (doc_ranks[candidates] == doc_ranks[probe]) & (
            ends[candidates] <= starts[probe]
        )
        candidates = candidates[
            (doc_ranks[candidates] < doc_ranks[probe]) | is_earlier_in_doc
        ]
        max_overlap = np.minimum(overlap_bounds[probe], sizes[candidates])
        if len(
            candidates := candidates[
                meets_jaccard_threshold(
                    max_overlap, sizes[probe], sizes[candidates], threshold_percent
                )
            ]
        ):
            yield probe, candidates
