"""Grid partitioning of a fact table and its dimensions into bounded-size cells, one per task.

Adaptive query execution sizes tasks by compressed bytes, which can leave one task with millions of
narrow rows to sort and aggregate. Here the task count scales with table size instead.

The grid has one axis per dimension. Each fact row is assigned to one cell by its join keys, and
each dimension row is replicated to every cell in its key's slice, so all joins share a single
shuffle of the fact table.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from spokewise.functions.names import col
from spokewise.operators.skew import HotKeys, key_hash, salt_count

CELL = "_cell"


class GridAxis(NamedTuple):
    """A grid axis, defined by its slice count and the fact table's hot keys."""

    slices: int
    hot: HotKeys

    def shares(self, keys: Sequence[Column]) -> Column:
        """Return the number of salt buckets for a key, capped at the slice count."""
        return least(salt_count(keys, self.hot), lit(self.slices))

    def slice_of(self, keys: Sequence[Column], salt: Column) -> Column:
        """Return the slice index for a key and salt value."""
        return (pmod(key_hash(keys), self.slices).cast("int") + salt) % self.slices


def compute_grid_shape(sizes: Sequence[int], target_cells: int) -> list[int]:
    """Return the slice count per axis for a grid of about ``target_cells`` cells.

    Slice counts are proportional to the dimension sizes, which minimizes replication.
    """
    shape = [1] * len(sizes)
    remaining = sorted(range(len(sizes)), key=lambda index: sizes[index])
    while remaining:
        log_sizes = [math.log(max(sizes[index], 1)) for index in remaining]
        log_scale = (math.log(target_cells / math.prod(shape)) - sum(log_sizes)) / len(
            log_sizes
        )
        shape[remaining.pop(0)] = max(1, round(math.exp(log_sizes[0] + log_scale)))
    return shape


def estimate_replicated_bytes(sizes: Sequence[int], shape: Sequence[int]) -> int:
    """Estimate the extra bytes needed to replicate the dimensions across a grid of this shape."""
    return sum(
        size * (math.prod(shape) // slices - 1) for size, slices in zip(sizes, shape)
    )


def partition_facts(
    facts: DataFrame, key_lists: Sequence[Sequence[Column]], axes: Sequence[GridAxis]
) -> DataFrame:
    """Assign each fact row to exactly one ``CELL`` and repartition by it."""
    cell, stride = lit(0), 1
    for keys, axis in zip(key_lists, axes):
        # Salt by input partition ID, which is stable across task retries, unlike a random salt.
        salt = spark_partition_id() % axis.shares(keys) if axis.hot else lit(0)
        cell = cell + axis.slice_of(keys, salt) * stride
        stride = stride * axis.slices
    return facts.withColumn(CELL, cell).repartitionById(stride, CELL)


def replicate_dimension(
    dimension: DataFrame,
    keys: Sequence[Column],
    axes: Sequence[GridAxis],
    axis_index: int,
) -> DataFrame:
    """Replicate each dimension row to every ``CELL`` that may contain matching fact rows."""
    axis, num_cells = axes[axis_index], math.prod(axis.slices for axis in axes)
    stride = math.prod(prior_axis.slices for prior_axis in axes[:axis_index])
    salted = dimension.withColumn(
        "_share", explode(sequence(lit(0), axis.shares(keys) - 1))
    )
    replica_ids = sequence(lit(0), lit(num_cells // axis.slices - 1))
    inner_offset = col("_copy") % stride
    slice_id = axis.slice_of(keys, col("_share"))
    cell = (
        inner_offset + slice_id * stride + (col("_copy") - inner_offset) * axis.slices
    )
    replicated = salted.withColumn("_copy", explode(replica_ids)).withColumn(CELL, cell)
    return replicated.drop("_share", "_copy").repartitionById(num_cells, CELL)
