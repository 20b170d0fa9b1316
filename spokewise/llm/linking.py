"""Cluster similar sets that share a signature, without materializing candidate pairs as rows.

Buckets with the same minimum node id form a *cell*, so near-duplicates, which collide in many
buckets, are shuffled to only a few cells. Each cell is verified by one task. An oversized cell is
hash-partitioned into blocks, with its minimum node replicated to each, which links most of a
near-duplicate group in one pass. The cell is then repartitioned, and only blocks that could still
link two groups are paired. No link that could change a group is lost, and no task holds more than
two blocks.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from spokewise.llm.arrays import iter_key_groups
from spokewise.llm.documents import salted_join
from spokewise.llm.verification import (
    to_star_edges,
    meets_jaccard_threshold,
    find_verified_links,
)
from spokewise.operators.graphs import connected_components
from spokewise.operators.joins import left_join
from spokewise.storage.scratch import materialize

BLOCK_TOKENS = 1 << 20
# Each set counts as at least this many tokens, which bounds the number of sets per block.
MIN_SET_TOKENS = 512
# If a block would be paired with more blocks than this, try repartitioning the cells first.
FEW_PARTNERS = 4
LINKS_PER_TASK = 500_000
MAX_ODDNESS = 255

# Two sets that share either flag cannot form a new link. _INSIDER: the set is in the cell's largest
# group. _FRINGE: its maximum overlap is too low to match a set of its own size, which the smaller
# set of a pair must be able to do.
_INSIDER, _FRINGE = 1, 2
_MEMBER = ["cell", "node", "size", "signatures", "reaches"]
_LINKS = "node long, root long"


def generate_node_id(outlier_score: Column) -> Column:
    """Generate a unique id for each set in a DataFrame that is about to be materialized.

    Give a low ``outlier_score``, and therefore a low id, to sets likely to be central to a group.
    """
    rank = greatest(least(outlier_score.cast("long"), lit(MAX_ODDNESS)), lit(0))
    return (shiftleft(rank, 55) + monotonically_increasing_id()).alias("node")


def find_similar_groups(
    sets: DataFrame, postings: DataFrame, min_percent: int
) -> DataFrame:
    """Cluster sets that share a signature and have a Jaccard similarity of at least ``min_percent``.

    ``sets`` has ``node`` and ``tokens``, which may omit tokens unique to that set. ``postings`` has
    ``signature``, ``node``, ``size`` and ``reach``: an upper bound on the set's token overlap with
    any set it first collides with on this signature. Both inputs should be materialized. Returns
    ``node`` and ``root`` for every group member except the root.
    """
    members = materialize(_build_cell_members(postings, min_percent)).withColumn(
        "root", col("node")
    )
    groups = members.select("node", "root").limit(0)
    prev_max_partners = math.inf
    for attempt in itertools.count():
        oversized_cells = materialize(
            _count_blocks(members, "cell").filter("blocks > 1")
        )
        groups = _merge_groups(
            groups,
            _find_links(
                _assign_single_blocks(members, oversized_cells, attempt),
                sets,
                min_percent,
            ),
        )
        if oversized_cells.isEmpty():
            return groups
        remaining_members = salted_join(
            members.select(_MEMBER), oversized_cells.select("cell"), ["cell"]
        )
        members = _with_flags(
            materialize(with_roots(remaining_members, groups)), min_percent
        )
        pairings = materialize(_build_pairings(_count_blocks(members, "cell", "flags")))
        (max_partners,) = pairings.agg(F.max(least("blocks", "partner_blocks"))).first()
        if max_partners is None:
            return groups
        if max_partners <= FEW_PARTNERS or max_partners > prev_max_partners / 2:
            return _merge_groups(
                groups,
                _find_links(_assign_block_pairs(members, pairings), sets, min_percent),
            )
        prev_max_partners = max_partners


def with_roots(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself if it has no group."""
    return df.join(groups, "node", "left").withColumn("root", coalesce("root", "node"))


def _is_fringe(reach: Column, min_percent: int) -> Column:
    return ~meets_jaccard_threshold(reach, col("size"), col("size"), min_percent)


def _build_cell_members(postings: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per cell and set, with the set's signatures that could yield a link there."""
    size, reach = col("size"), col("reach")
    cells = postings.groupBy("signature").agg(
        when(F.count("*") > 1, F.min("node")).alias("cell"),
        F.min(when(~_is_fringe(reach, min_percent), size)).alias("smallest"),
    )
    joined = salted_join(postings, cells.dropna(), ["signature"])
    candidates = joined.filter(
        meets_jaccard_threshold(reach, size, col("smallest"), min_percent)
    )
    grouped = candidates.groupBy("cell", "node", "size")
    members = grouped.agg(collect_list(struct("signature", "reach")).alias("postings"))
    return members.select(*_MEMBER[:3], "postings.signature", "postings.reach").toDF(
        *_MEMBER
    )


def _count_blocks(members: DataFrame, *by: str) -> DataFrame:
    n_tokens = F.sum(greatest("size", lit(MIN_SET_TOKENS)))
    n_blocks = least(ceil(n_tokens / BLOCK_TOKENS), F.count("*"))
    return members.groupBy(*by).agg(n_blocks.alias("blocks"))


def _assign_single_blocks(
    members: DataFrame, oversized_cells: DataFrame, attempt: int
) -> DataFrame:
    """Assign each member its block's ``task``, replicating the cell's minimum node to all blocks."""
    n_blocks = coalesce("blocks", lit(1))
    hashed_block = array(pmod(xxhash64("node", lit(attempt)), n_blocks))
    block_ids = when(
        col("node") == col("cell"), sequence(lit(0), n_blocks - 1)
    ).otherwise(hashed_block)
    with_block_counts = left_join(
        members, oversized_cells, ["cell"], hot_keys_in=members
    )
    assigned = with_block_counts.withColumn("block", explode(block_ids))
    return assigned.withColumn("task", xxhash64("cell", "block"))


def _with_flags(members: DataFrame, min_percent: int) -> DataFrame:
    group_sizes = members.groupBy("cell", "root").count()
    largest_groups = group_sizes.groupBy("cell").agg(
        max_by("root", "count").alias("largest")
    )
    largest_group_flag = (col("root") == col("largest")).cast("int") * _INSIDER
    low_overlap_flag = (
        _is_fringe(array_max("reaches"), min_percent).cast("int") * _FRINGE
    )
    return salted_join(members, materialize(largest_groups), ["cell"]).withColumn(
        "flags", largest_group_flag + low_overlap_flag
    )


def _build_pairings(counts: DataFrame) -> DataFrame:
    """Pair each of a cell's four flag combinations with those that share no flag with it."""
    partners = counts.toDF("cell", "partner_flags", "partner_blocks")
    return counts.join(partners, "cell").filter("flags & partner_flags = 0")


def _assign_block_pairs(members: DataFrame, pairings: DataFrame) -> DataFrame:
    """Replicate each member once per partner block, using the block pair as its ``task`` key."""
    paired = salted_join(members, pairings, ["cell", "flags"])
    paired = paired.withColumn(
        "partner", explode(sequence(lit(0), col("partner_blocks") - 1))
    )
    block_key = xxhash64("cell", "flags", pmod(xxhash64("node"), "blocks"))
    partner_key = xxhash64("cell", "partner_flags", "partner")
    return paired.withColumn(
        "task",
        xxhash64(least(block_key, partner_key), greatest(block_key, partner_key)),
    )


def _find_links(assignments: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _star_batches(
            find_verified_links(block, min_percent)
            for block in iter_key_groups(batches, "task")
        )

    members = assignments.select(
        "task", "node", "root", "size", "signatures", "reaches"
    )
    tasks = members.join(sets.select("node", "tokens"), "node").repartition("task")
    return tasks.sortWithinPartitions("task").mapInArrow(verify_partition, _LINKS)


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge new links into the groups, compressing paths per partition first to save iterations."""

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _star_batches(np.stack(batch.columns, axis=1) for batch in batches)

    links = materialize(links.union(groups))
    compressed = links.coalesce(links.count() // LINKS_PER_TASK + 1).mapInArrow(
        compress_paths, _LINKS
    )
    return connected_components(compressed, "node", "root")


def _star_batches(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for first_part in parts:
        buffer, count = [first_part], len(first_part)
        while count < LINKS_PER_TASK and (part := next(parts, None)) is not None:
            buffer.append(part)
            count += max(len(part), 1)
        nodes, roots = to_star_edges(np.concatenate(buffer)).T.copy()
        yield pa.record_batch({"node": nodes, "root": roots})
