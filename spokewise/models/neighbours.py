"""Approximate nearest neighbour search by cosine similarity, without an all-pairs comparison.

Vectors are recursively partitioned around pivots until every cell fits in a task. Each vector first
searches its own (home) cell, which bounds the distance to any better neighbour. It then probes the
nearest few cells whose boundary lies within that radius. The denser the data, the more vectors find
close enough neighbours in their home cell and need no probes.

The number of probes needed depends on the data, so recall is measured against a brute-force search
on a sample. The search widens until it meets the recall target, up to every cell within the radius.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    ceil,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    stddev_pop,
    transform,
    when,
    xxhash64,
)

from spokewise.functions.names import col
from spokewise.models.vectors import dot_products
from spokewise.operators.columns import derive_columns
from spokewise.operators.joins import left_join, matching_rows, anti_join
from spokewise.operators.ordering import Descending
from spokewise.operators.windows import top_rows
from spokewise.storage.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    replace,
)

TOLERANCE = 0.01
CELL_SIZE = 256
PROBES = 16
MAX_PIVOTS = 64
MIN_SHARE = 0.95
AUDITED = 1024

_STANDARD_ERRORS = 3
_WIDENING = 4
_QUERIES_PER_BLOCK = 1024
_NOISE = 1e-9
_NO_BAR = -2.0
_POINT = ["id", "features", "weights", "cell"]
_VECTOR = "id long, features array<string>, weights array<double>"
_MATCH = "id long, neighbour_id long, similarity double"


class _Tree(NamedTuple):
    """A pivot tree: the points in the single ``root`` cell and in leaf cells, and pivots by depth."""

    root: DataFrame
    points: DataFrame
    pivots: list[DataFrame]


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    *,
    tolerance: float = TOLERANCE,
    cell_size: int = CELL_SIZE,
    probes: int | None = PROBES,
) -> DataFrame:
    """Return each vector's ``k`` nearest other vectors as (id, rank, neighbour_id, similarity).

    A row is a hit if its similarity is at most ``tolerance`` below the exact result at that rank.
    Each vector first searches its home cell and the ``probes`` nearest cells. The probe count grows
    without limit until recall (the fraction of hits) is at least three standard errors above
    ``MIN_SHARE``. Recall is measured by brute force for the ``AUDITED`` vectors with the lowest id
    hashes. With ``probes=None``, all candidate cells are searched at once and every row is a hit.
    """
    l2_norm = sqrt(aggregate("weights", lit(0.0), lambda acc, w: acc + w * w))
    # Keep at most k + 1 copies of each distinct vector, since no top-k result needs more.
    representatives = materialize(
        derive_columns(
            top_rows(vectors, k + 1, ["id"], ["signature"], into="copy"),
            length=l2_norm,
            weights=transform("weights", lambda w: w / col("length")),
            cell=lit(""),
        )
    )
    tree = _build_tree(representatives.select(_POINT), cell_size)
    if probes and tree.pivots:
        ranked = _search_until_accurate(tree, k, tolerance, max(probes, k + 1))
    else:
        ranked = _rank_neighbours(_search_candidates(tree, k, tolerance, None), k)

    duplicates = representatives.filter(col("copy") <= k).select(
        "signature", "copy", "id"
    )
    duplicates = duplicates.toDF("signature", "rank", "neighbour_id").withColumn(
        "similarity", lit(1.0)
    )
    unindexed = anti_join(vectors.select("id", "signature"), representatives, ["id"])
    duplicate_matches = left_join(
        unindexed, duplicates, ["signature"], hot_keys_in=vectors
    )
    columns = ["id", "rank", "neighbour_id", "similarity"]
    return ranked.select(columns).union(duplicate_matches.select(columns))


def _build_tree(root: DataFrame, cell_size: int) -> _Tree:
    """Split cells around pivots until none has more than ``cell_size`` points.

    A cell's name is its pivot path from the root, so names are unique across depths.
    """
    points, leaves, pivots = root, [], []
    while True:
        oversized_cells, metrics = materialize_with_metrics(
            points.groupBy("cell").count().filter(col("count") > cell_size),
            cells=count("*"),
        )
        if not metrics["cells"]:
            return _Tree(root, reduce(DataFrame.unionByName, leaves, points), pivots)
        leaves.append(materialize(anti_join(points, oversized_cells, ["cell"])))
        sampling_hash = xxhash64("id", lit(len(pivots)))
        to_split = points.join(oversized_cells, "cell").withColumn(
            "draw", sampling_hash
        )
        # Target a quarter of the size limit, because the splits are uneven.
        is_pivot = col("position") <= ceil(4 * col("count") / cell_size)
        pivots.append(
            materialize(
                top_rows(to_split, MAX_PIVOTS, ["draw"], ["cell"]).filter(is_pivot)
            )
        )
        reassigned = _apply_in_blocks(
            to_split, pivots[-1], _nearest_pivot, f"{_VECTOR}, cell string"
        )
        points = (
            materialize(reassigned) if points is root else replace(points, reassigned)
        )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return top_rows(
        candidates, k, [Descending("similarity"), "neighbour_id"], ["id"], into="rank"
    )


def _search_until_accurate(
    tree: _Tree, k: int, tolerance: float, probes: int
) -> DataFrame:
    """Increase the probe count until the recall target is met or all cells are covered."""
    num_points, num_cells = tree.points.agg(count("*"), count_distinct("cell")).first()
    ground_truth = (
        materialize(_exact_similarities(tree.root, num_points, k))
        if probes < num_cells
        else None
    )
    while probes < num_cells:
        ranked = materialize(
            _rank_neighbours(_search_candidates(tree, k, tolerance, probes), k)
        )
        if _recall_lower_bound(ranked, ground_truth, tolerance) >= MIN_SHARE:
            return ranked
        release(ranked)
        probes *= _WIDENING
    return _rank_neighbours(_search_candidates(tree, k, tolerance, None), k)


def _exact_similarities(points: DataFrame, size: int, k: int) -> DataFrame:
    """Compute the ``best`` similarity at each rank for a sample of points, by brute force."""
    num_cells = size // _QUERIES_PER_BLOCK + 1
    targets = points.withColumn("cell", pmod(xxhash64("id"), num_cells))
    sample = materialize(
        points.drop("cell").orderBy(xxhash64("id"), "id").limit(AUDITED)
    )
    queries = (
        points.sparkSession.range(num_cells).toDF("cell").crossJoin(broadcast(sample))
    )
    queries = queries.withColumn("bar", lit(_NO_BAR))
    ranked = _rank_neighbours(
        _apply_in_blocks(queries, targets, partial(_top_k_in_cell, k), _MATCH), k
    )
    return ranked.select("id", "rank", col("similarity").alias("best"))


def _recall_lower_bound(
    ranked: DataFrame, ground_truth: DataFrame, tolerance: float
) -> float:
    """Return a lower confidence bound on recall, counting absent rows as misses."""
    is_hit = col("similarity") >= col("best") - tolerance - _NOISE
    by_query = ground_truth.join(ranked, ["id", "rank"], "left").groupBy("id")
    recalls = by_query.agg((count_if(is_hit) / count("*")).alias("share"))
    standard_error = stddev_pop("share") / sqrt(count("*"))
    return recalls.agg(avg("share") - _STANDARD_ERRORS * standard_error).first()[0]


def _search_candidates(
    tree: _Tree, k: int, tolerance: float, probes: int | None
) -> DataFrame:
    """Return each point's top ``k`` candidates from its home cell and from each probed cell."""
    search_cell = partial(_top_k_in_cell, k)
    home_queries = tree.points.withColumn("bar", lit(_NO_BAR))
    home_matches = _apply_in_blocks(home_queries, tree.points, search_cell, _MATCH)
    if not tree.pivots:
        return home_matches
    home_matches = materialize(home_matches)
    probe_queries = _select_probe_cells(tree, home_matches, k, tolerance, probes)
    return home_matches.union(
        _apply_in_blocks(probe_queries, tree.points, search_cell, _MATCH)
    )


def _select_probe_cells(
    tree: _Tree, home_matches: DataFrame, k: int, tolerance: float, probes: int | None
) -> DataFrame:
    """Pair each point with the nearest other cells that may contain a better neighbour.

    ``bar`` is the similarity threshold to beat, set by the k-th best neighbour in the home cell.
    ``gap`` is a lower bound on the distance from the point to the probed cell.
    """
    thresholds = home_matches.groupBy("id").agg(
        when(count("*") == k, F.min("similarity")).alias("bar")
    )
    home_cells = tree.points.select("id", col("cell").alias("home"))
    queries = (
        left_join(tree.root.join(home_cells, "id"), thresholds, ["id"])
        .fillna({"bar": _NO_BAR})
        .filter(col("bar") + tolerance < 1)
        .withColumn("radius", sqrt(2 - 2 * (col("bar") + tolerance)))
    )
    schema = (
        f"{_VECTOR}, home string, bar double, radius double, gap double, cell string"
    )
    descend = partial(_pivots_in_reach, probes)
    queries = materialize(queries.withColumn("gap", lit(0.0)))
    for pivots in tree.pivots:
        leaf_queries = anti_join(queries, pivots, ["cell"])
        frontier = _apply_in_blocks(queries, pivots, descend, schema).unionByName(
            leaf_queries
        )
        if probes:
            frontier = top_rows(frontier, probes, ["gap", "cell"], ["id"]).drop(
                "position"
            )
        queries = replace(queries, frontier)
    return queries.filter("cell != home")


def _apply_in_blocks(
    queries: DataFrame,
    targets: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash each cell's queries into evenly sized blocks and apply ``func`` to each block.

    The cell's targets, which should be few, are replicated to every block.
    """
    block_counts = queries.groupBy("cell").agg(
        ceil(count("*") / _QUERIES_PER_BLOCK).alias("blocks")
    )
    block_counts = materialize(matching_rows(block_counts, targets, ["cell"]))
    salted = queries.join(block_counts, "cell").withColumn(
        "block", pmod(xxhash64("id"), "blocks")
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    replicated = targets.join(block_counts, "cell").select(*_POINT, block_ids)
    # Both sides may share lineage, so re-alias their columns to avoid ambiguous references.
    salted = salted.toDF(*salted.columns).drop("blocks")
    replicated = replicated.toDF(*_POINT, "block")
    cogrouped = salted.groupBy("cell", "block").cogroup(
        replicated.groupBy("cell", "block")
    )
    return cogrouped.applyInArrow(
        lambda block, cell: func(block, cell.sort_by("id")), schema
    )


def _nearest_pivot(points: pa.Table, pivots: pa.Table) -> pa.Table:
    # Break ties by hash to spread points across equidistant pivots, so cells always shrink.
    offsets = (points["draw"].to_numpy()[:, None] >> 1) + np.arange(pivots.num_rows)
    jitter = _NOISE / 2 * (offsets % pivots.num_rows) / pivots.num_rows
    nearest = (dot_products(points, pivots) + jitter).argmax(axis=1)
    return _assign_child_cells(
        points.select(["id", "features", "weights"]), pivots, nearest
    )


def _pivots_in_reach(
    probes: int | None, travellers: pa.Table, pivots: pa.Table
) -> pa.Table:
    """Route each query in ``travellers`` to the nearest child cells within its search radius.

    A pivot's cell lies beyond the hyperplane halfway between that pivot and the query's nearest
    pivot, which gives a lower bound on the distance to the cell.
    """
    similarity = dot_products(travellers, pivots)
    pivot_distances = np.sqrt(np.maximum(2 - 2 * dot_products(pivots, pivots), 0))
    margins = similarity.max(axis=1, keepdims=True) - similarity
    bounds = (margins - 2 * _NOISE) / np.maximum(
        pivot_distances[similarity.argmax(axis=1)], _NOISE
    )
    bounds = np.maximum(bounds, travellers["gap"].to_numpy()[:, None])
    nearest = np.argsort(bounds, axis=1, kind="stable")[:, :probes]
    in_radius = (
        np.take_along_axis(bounds, nearest, 1)
        <= travellers["radius"].to_numpy()[:, None]
    )
    rows = np.nonzero(in_radius)[0]
    pivot_indices = nearest[in_radius]
    routed = travellers.drop_columns(["cell", "block", "gap"]).take(rows)
    return _assign_child_cells(
        routed.append_column("gap", pa.array(bounds[rows, pivot_indices])),
        pivots,
        pivot_indices,
    )


def _assign_child_cells(
    rows: pa.Table, pivots: pa.Table, pivot_indices: np.ndarray
) -> pa.Table:
    parent = pivots["cell"][0].as_py()
    children = pa.array([f"{parent}/{index}" for index in range(pivots.num_rows)])
    return rows.append_column("cell", children.take(pivot_indices))


def _top_k_in_cell(k: int, queries: pa.Table, members: pa.Table) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    member_ids = members["id"].to_numpy()
    similarity = dot_products(queries, members)
    similarity[query_ids[:, None] == member_ids] = -np.inf
    limit = min(k, len(member_ids))
    rows = np.repeat(np.arange(len(query_ids)), limit)
    top_indices = np.argpartition(similarity.round(12, out=similarity), -limit, axis=1)[
        :, -limit:
    ].ravel()
    matches = {
        "id": query_ids[rows],
        "neighbour_id": member_ids[top_indices],
        "similarity": similarity[rows, top_indices],
    }
    return pa.table(matches).filter(
        matches["similarity"] > queries["bar"].to_numpy()[rows]
    )
