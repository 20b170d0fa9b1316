"""Null-safe equi-joins.

These joins never force a broadcast: Spark broadcasts a side only if it is within the session's
threshold. For larger tables, hot keys are salted if the caller opts in to the extra scan needed to
detect them (``skewed``, ``hot_keys_in``, ``right_repeats``), and adaptive query execution splits
any partition that is still oversized. :func:`fact_join` controls its own task size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct
from pyspark.sql.types import IntegralType

from spokewise.functions.names import col, cols
from spokewise.operators.cells import (
    CELL,
    GridAxis,
    estimate_replicated_bytes,
    replicate_dimension,
    partition_facts,
    compute_grid_shape,
)
from spokewise.operators.columns import rename_columns, require_columns
from spokewise.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    fits_hash_join,
    hash_slices,
    estimate_join_task_count,
)
from spokewise.operators.skew import (
    HotKeys,
    JoinSide,
    detect_hot_keys,
    salted_left_join,
)

JoinKeys = Sequence[str] | Mapping[str, str]

SUFFIXES = ("_x", "_y")
# Approximate cost of reshuffling the joined fact table, in replicated dimension bytes per stored
# byte of the fact table.
RESHUFFLE_COST = 3
# Double the cell size when replication exceeds this fraction of the fact table's stored size.
HEAVY_REPLICATION_RATIO = 0.5


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    *,
    match_nulls: bool = True,
    suffixes: tuple[str, str] = SUFFIXES,
    hot_keys_in: DataFrame | HotKeys | None = None,
    right_repeats: bool = False,
) -> DataFrame:
    """Left-join two DataFrames, matching null keys by default.

    ``on`` lists the shared join keys, or maps left key names to right ones. The right keys are
    dropped, and other columns present on both sides get ``suffixes``.

    The skew hints apply only if ``right`` is too large to broadcast. ``hot_keys_in`` is either the
    precomputed hot keys or a table to sample for them, which should be cheap to scan and have about
    the same key distribution as ``left``. With ``right_repeats``, ``right`` is sampled too.
    """
    keys = _resolve_join_keys(left, right, on)
    left, right, key_map = _disambiguate_columns(left, right, keys, suffixes)
    if not match_nulls:
        right = right.filter(
            " and ".join(f"{name} is not null" for name in key_map.values())
        )

    conditions = _key_conditions(left, key_map)
    if (hot_keys_in is None and not right_repeats) or fits_broadcast(right):
        return left.join(right, conditions, "left").drop(*key_map.values())

    right_keys = [col(b).try_cast(left.schema[a].dataType) for a, b in key_map.items()]
    if isinstance(hot_keys_in, DataFrame):
        (hot_keys_in,) = detect_hot_keys(hot_keys_in, cols(keys))
    (hot_right,) = detect_hot_keys(right, right_keys) if right_repeats else ({},)
    sides = JoinSide(left, cols(key_map), hot_keys_in or {}), JoinSide(
        right, right_keys, hot_right
    )
    return salted_left_join(*sides, conditions).drop(*key_map.values())


def fact_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: JoinKeys,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a :func:`left_join` whose task size stays constant as the tables grow.

    This also bounds any downstream aggregation or sort in the same task. ``like`` is a
    cheap-to-scan proxy for ``facts``, used to estimate its size and key distribution.
    """
    like = facts if like is None else like
    if fits_broadcast(dimension) or not _partitions_evenly(facts, dimension, on):
        return left_join(facts, dimension, on, hot_keys_in=like, right_repeats=True)
    (hot_keys,) = detect_hot_keys(like, cols(_resolve_join_keys(facts, dimension, on)))
    return _grid_join(
        facts,
        [(dimension, on)],
        [GridAxis(estimate_join_task_count(like, dimension), hot_keys)],
    )


def star_join(facts: DataFrame, *dimensions: tuple[DataFrame, JoinKeys]) -> DataFrame:
    """Left-join a fact table to each ``(dimension, keys)`` in order, salting all hot keys.

    Dimensions that are too large to broadcast share one shuffle of the fact table, provided that
    replicating them costs less than the shuffles it saves.
    """
    broadcastable = [fits_broadcast(dimension) for dimension, _ in dimensions]
    hot_keys = [{}] * len(dimensions)
    if not all(broadcastable):
        hot_keys = detect_hot_keys(
            facts,
            *(cols(_resolve_join_keys(facts, *join_spec)) for join_spec in dimensions),
        )
    if len(dimensions) > 1 and not any(broadcastable):
        shape = _plan_grid_join(facts, [dimension for dimension, _ in dimensions])
        if shape and all(
            _partitions_evenly(facts, *join_spec) for join_spec in dimensions
        ):
            return _grid_join(facts, dimensions, list(map(GridAxis, shape, hot_keys)))
    joined = facts
    for (dimension, on), keys in zip(dimensions, hot_keys):
        joined = left_join(joined, dimension, on, hot_keys_in=keys, right_repeats=True)
    return joined


def matching_rows(
    df: DataFrame, other: DataFrame, on: JoinKeys, *, skewed: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose join key exists in ``other`` (left semi join)."""
    return _filter_by_keys(df, other, on, keep_matches=True, skewed=skewed)


def anti_join(
    df: DataFrame, other: DataFrame, on: JoinKeys, *, skewed: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose join key does not exist in ``other``."""
    return _filter_by_keys(df, other, on, keep_matches=False, skewed=skewed)


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = (), *, skewed: bool = False
) -> DataFrame:
    """Join ``summary``, which has one row per group, to every row in that group.

    Without ``by`` the summary is a single row, and is read as a scalar subquery.
    """
    if by:
        return left_join(df, summary, by, hot_keys_in=df if skewed else None)
    summary_struct = summary.select(struct("*")).scalar()
    return df.withColumn("_summary", summary_struct).select(
        *cols(df.columns), "_summary.*"
    )


def _resolve_join_keys(
    left: DataFrame, right: DataFrame, on: JoinKeys
) -> dict[str, str]:
    keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    if not keys:
        raise ValueError("a join needs at least one key")
    require_columns(left, keys, "the left table")
    require_columns(right, keys.values(), "the right table")
    return keys


def _disambiguate_columns(
    left: DataFrame,
    right: DataFrame,
    keys: Mapping[str, str],
    suffixes: tuple[str, str],
) -> tuple[DataFrame, DataFrame, dict[str, str]]:
    """Rename conflicting columns and return both sides with the updated join key mapping."""
    aliases = {name: f"_key_{index}" for index, name in enumerate(keys.values())}
    shared = {name.lower() for name in left.columns}
    shared &= {name.lower() for name in right.columns if name not in aliases}
    left_names = {
        name: name + suffixes[0] for name in left.columns if name.lower() in shared
    }
    right_names = {
        name: name + suffixes[1] for name in right.columns if name.lower() in shared
    }
    left = rename_columns(left, left_names) if left_names else left
    right = rename_columns(right, right_names | aliases)
    return left, right, {left_names.get(a, a): aliases[b] for a, b in keys.items()}


def _partitions_evenly(facts: DataFrame, dimension: DataFrame, on: JoinKeys) -> bool:
    """Return whether all join keys are integers and the dimension has no hot keys.

    Integer keys hash consistently on both sides, and a hot key could fill a whole slice.
    """
    keys = _resolve_join_keys(facts, dimension, on)
    fields = [
        *facts.select(cols(keys)).schema,
        *dimension.select(cols(keys.values())).schema,
    ]
    if not all(isinstance(field.dataType, IntegralType) for field in fields):
        return False
    return not any(detect_hot_keys(dimension, cols(keys.values())))


def _plan_grid_join(
    facts: DataFrame, dimensions: Sequence[DataFrame]
) -> list[int] | None:
    """Return the grid's slice count per dimension, or ``None`` if sequential joins are cheaper."""
    sizes = [estimated_bytes(dimension) for dimension in dimensions]
    shape = compute_grid_shape(sizes, estimate_join_task_count(facts, *dimensions))
    if estimate_replicated_bytes(
        sizes, shape
    ) > HEAVY_REPLICATION_RATIO * estimated_bytes(facts):
        coarse_shape = compute_grid_shape(
            sizes, estimate_join_task_count(facts, *dimensions, parts=2)
        )
        # A slice too large for a hash join would force a sort of the fact table.
        min_slices = map(min, shape, map(hash_slices, dimensions))
        shape = list(map(max, coarse_shape, min_slices))
    shuffle_savings = RESHUFFLE_COST * (len(dimensions) - 1) * estimated_bytes(facts)
    return shape if estimate_replicated_bytes(sizes, shape) <= shuffle_savings else None


def _grid_join(
    facts: DataFrame,
    dimensions: Sequence[tuple[DataFrame, JoinKeys]],
    axes: Sequence[GridAxis],
) -> DataFrame:
    key_maps = [_resolve_join_keys(facts, *join_spec) for join_spec in dimensions]
    joined = partition_facts(facts, [cols(keys) for keys in key_maps], axes)
    for index, ((dimension, _), keys) in enumerate(zip(dimensions, key_maps)):
        dimension_keys = [
            col(b).try_cast(facts.schema[a].dataType) for a, b in keys.items()
        ]
        replicated = replicate_dimension(dimension, dimension_keys, axes, index)
        # A shuffle hash join avoids sorting the fact table, but its hash table cannot spill.
        if fits_hash_join(dimension, axes[index].slices):
            replicated = replicated.hint("shuffle_hash")
        joined, replicated, key_map = _disambiguate_columns(
            joined, replicated, keys | {CELL: CELL}, SUFFIXES
        )
        cell_alias = key_map.pop(CELL)
        conditions = [*_key_conditions(joined, key_map), col(CELL) == col(cell_alias)]
        joined = joined.join(replicated, conditions, "left").drop(
            cell_alias, *key_map.values()
        )
    return joined.drop(CELL)


def _filter_by_keys(
    df: DataFrame, other: DataFrame, on: JoinKeys, *, keep_matches: bool, skewed: bool
) -> DataFrame:
    keys = _resolve_join_keys(df, other, on)
    key_map = {name: f"_key_{index}" for index, name in enumerate(keys)}
    # Deduplicate first so that hot keys in the other table do not skew the shuffle.
    distinct_keys = other.select(cols(keys.values())).toDF(*key_map.values()).distinct()
    if not skewed:
        return df.join(
            distinct_keys,
            _key_conditions(df, key_map),
            "left_semi" if keep_matches else "left_anti",
        )
    flagged = left_join(
        df, distinct_keys.withColumn("_found", lit(True)), key_map, hot_keys_in=df
    )
    return flagged.filter(col("_found").isNotNull() == keep_matches).drop("_found")


def _key_conditions(left: DataFrame, keys: Mapping[str, str]) -> list[Column]:
    key_pairs = [(col(a), col(b)) for a, b in keys.items()]
    if len(keys) > 1 or not isinstance(
        left.schema[next(iter(keys))].dataType, IntegralType
    ):
        return [a.eqNullSafe(b) for a, b in key_pairs]
    # Spark joins faster on a single integer key than on the two keys that eqNullSafe expands to.
    # Coalesce null to 0 for the equi-join, then distinguish it from a real 0 in a second condition.
    ((a, b),) = key_pairs
    equi_condition = coalesce(a, lit(0)) == coalesce(b, lit(0))
    return [equi_condition, coalesce(a == b, a.isNull() & b.isNull())]
