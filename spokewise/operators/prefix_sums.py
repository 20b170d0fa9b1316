"""Running sums and row numbers over groups of any size.

A Spark window processes each group in one task, or the whole table if it is unpartitioned. These
operators instead sort rows into balanced range partitions, which can split large groups. Each range
is summed independently, then offset by the totals of the preceding ranges. The ranges are
materialized so that both steps see the same partition boundaries even if tasks are retried.
"""

import itertools
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    from_json,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    when,
)

from spokewise.functions.names import col, cols
from spokewise.operators.joins import left_join, matching_rows
from spokewise.operators.ordering import (
    OrderBy,
    ordered_window,
    sort_columns,
    with_fast_sort_keys,
)
from spokewise.operators.sizing import fits_plain_window
from spokewise.storage.scratch import materialize

_RANGE = "_range"
_POSITION_IN_RANGE = "_place_in_range"
_ORIGIN = "_input_partition"
_TARGET_RANGE = "_host_range"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


class RunningSumSpec(NamedTuple):
    """Named expressions to sum cumulatively within each group of ``by``."""

    amounts: Mapping[str, Column]
    by: Sequence[str]


def add_running_sums(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: OrderBy,
    by: Sequence[str] = (),
    *,
    also: RunningSumSpec | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Add a running sum for each named amount, and its group total as ``<name>_total``.

    Null amounts count as 0. ``also`` reuses the sort for additional sums over finer groups, keyed
    on ``by`` plus a prefix of ``order_by``. Set ``bounded`` if groups are known to be small.
    """
    specs = (
        [RunningSumSpec(amounts, by), also] if also else [RunningSumSpec(amounts, by)]
    )
    if bounded or fits_plain_window(df, by):
        for spec in specs:
            df = _add_window_sums(df, spec, order_by)
        return df

    partitioned = _materialize_range_partitions(df, [*by, *order_by])
    result = partitioned.repartitionById(len(partitioned.inputFiles()), _RANGE)
    for spec in specs:
        result = _add_window_sums(
            result,
            RunningSumSpec(spec.amounts, [*spec.by, _RANGE]),
            [_POSITION_IN_RANGE],
        )
    for spec in specs:
        result = _add_cross_range_sums(result, partitioned, spec)
    return result.drop(_RANGE, _POSITION_IN_RANGE)


def add_running_count(
    df: DataFrame,
    name: str,
    order_by: OrderBy,
    by: Sequence[str] = (),
    *,
    bounded: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group, and the group size as ``<name>_total``."""
    if by or bounded or fits_plain_window(df):
        return add_running_sums(df, {name: lit(1)}, order_by, by, bounded=bounded)

    # Without groups, use row positions within the sorted ranges to avoid a window and its shuffle.
    partitioned = _materialize_range_partitions(df, order_by)
    offsets, row_count = _compute_range_offsets(partitioned)
    return partitioned.select(
        *cols(df.columns),
        (offsets[col(_RANGE)] + col(_POSITION_IN_RANGE)).alias(name),
        lit(row_count).cast("long").alias(f"{name}_total"),
    )


def distributed_lag(
    df: DataFrame,
    column: str,
    order_by: OrderBy,
    by: Sequence[str],
    *,
    into: str,
    offset: int,
) -> DataFrame:
    """Add the value from ``offset`` rows earlier, replicating boundary rows across ranges."""
    partitioned = _materialize_range_partitions(df, [*by, *order_by])
    offsets, _ = _compute_range_offsets(partitioned)
    range_id = col(_RANGE)
    position = offsets[col(_RANGE)] + col(_POSITION_IN_RANGE)
    target_pos = position + offset
    target_range = (
        size(F.filter(offsets, lambda start: start < greatest(target_pos, lit(1)))) - 1
    )
    in_same_range = (offsets[range_id] < target_pos) & (
        target_pos <= offsets[range_id + 1]
    )
    replica_ranges = explode(
        sequence(range_id, when(in_same_range, range_id).otherwise(target_range))
    )
    replicated = partitioned.withColumn(_TARGET_RANGE, replica_ranges).repartitionById(
        len(partitioned.inputFiles()), _TARGET_RANGE
    )
    lag_value = lag(col(column), offset).over(
        ordered_window([_RANGE, _POSITION_IN_RANGE], [_TARGET_RANGE, *by])
    )
    return (
        replicated.withColumn(into, lag_value)
        .filter(col(_TARGET_RANGE) == range_id)
        .drop(_RANGE, _POSITION_IN_RANGE, _TARGET_RANGE)
    )


def _compute_range_offsets(partitioned: DataFrame) -> tuple[Column, int]:
    """Return an array of range boundary offsets, from 0 to the total row count, and that count."""
    counts = dict(partitioned.groupBy(_RANGE).count().collect())
    range_sizes = (counts.get(index, 0) for index in range(max(counts, default=0) + 1))
    offsets = list(itertools.accumulate(range_sizes, initial=0))
    return from_json(lit(str(offsets)), "array<bigint>"), offsets[-1]


def _materialize_range_partitions(df: DataFrame, order_by: OrderBy) -> DataFrame:
    keyed, order_by = with_fast_sort_keys(df, order_by)
    keys = sort_columns(order_by)
    # Use the input partition ID as the last key, so rows that tie on every sort key can be split.
    ranges = keyed.withColumn(_ORIGIN, spark_partition_id()).repartitionByRange(
        *keys, _ORIGIN
    )
    return materialize(
        ranges.sortWithinPartitions(*keys).select(
            *cols(df.columns),
            spark_partition_id().alias(_RANGE),
            (monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK) + 1).alias(
                _POSITION_IN_RANGE
            ),
        )
    )


def _sum(amount: Column) -> Column:
    return F.sum(coalesce(amount, lit(0)))


def _add_window_sums(
    df: DataFrame, spec: RunningSumSpec, order_by: OrderBy
) -> DataFrame:
    window = ordered_window(order_by, spec.by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name, amount in spec.amounts.items():
        columns[name] = _sum(amount).over(running_window)
        columns[f"{name}_total"] = _sum(amount).over(full_window)
    return df.withColumns(columns)


def _add_cross_range_sums(
    df: DataFrame, partitioned: DataFrame, spec: RunningSumSpec
) -> DataFrame:
    """Add subtotals from other ranges to the sums of groups that span multiple ranges."""
    subtotal_keys = [*spec.by, _RANGE]
    window = ordered_window([_RANGE], spec.by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_cols, final_cols = {}, {}
    for name in spec.amounts:
        carry_cols[f"{name}_before"] = F.sum(col(name)).over(preceding_window)
        carry_cols[f"{name}_overall"] = F.sum(col(name)).over(full_window)
        final_cols[name] = col(name) + coalesce(col(f"{name}_before"), lit(0))
        final_cols[f"{name}_total"] = coalesce(
            col(f"{name}_overall"), col(f"{name}_total")
        )
    # A group can span ranges only if it contains the first row of a range. Each range overlaps at
    # most two such groups, so the size of both broadcasts is bounded by the task count.
    first_rows = broadcast(partitioned.filter(col(_POSITION_IN_RANGE) == 1))
    boundary_groups = (
        matching_rows(partitioned, first_rows, spec.by) if spec.by else partitioned
    )
    subtotals = (
        boundary_groups.groupBy(cols(subtotal_keys))
        .agg(*[_sum(amount).alias(name) for name, amount in spec.amounts.items()])
        .withColumns(carry_cols)
        .drop(*spec.amounts)
    )
    return (
        left_join(df, broadcast(subtotals), subtotal_keys)
        .withColumns(final_cols)
        .drop(*carry_cols)
    )
