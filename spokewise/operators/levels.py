"""Categorical ordering for chart axis labels.

An ordering is stored as a level table: one row per non-null label, with a 1-based ``level``. It is
never collected to the driver, because labels can be high-cardinality, such as one per customer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, struct, when

from spokewise.functions.names import col, cols
from spokewise.operators.joins import join_group_summary, left_join
from spokewise.operators.ordering import Descending, OrderBy
from spokewise.operators.quantiles import add_cumulative_counts, quantile, value_counts
from spokewise.operators.sorting import sort_rows
from spokewise.operators.windows import add_row_number, with_group_aggregates

LEVEL = "level"


def levels_in_order(labels: DataFrame, label: str, order_by: OrderBy) -> DataFrame:
    """Assign levels to unique labels, breaking ties by label. A null label gets a null level."""
    flagged = labels.withColumn("_unlabelled", col(label).isNull())
    ranked = add_row_number(flagged, ["_unlabelled", *order_by, label], into=LEVEL)
    return ranked.withColumn(LEVEL, when(~col("_unlabelled"), col(LEVEL))).drop(
        "_unlabelled"
    )


def levels_sorted(df: DataFrame, label: str, *, descending: bool = False) -> DataFrame:
    """Assign levels in label sort order. Strings sort by code point."""
    labels = _drop_null_labels(df, label).select(col(label)).distinct()
    return add_row_number(
        labels, [Descending(label) if descending else label], into=LEVEL
    )


def levels_by_appearance(
    df: DataFrame, label: str, row_order: Sequence[str]
) -> DataFrame:
    """Assign levels by each label's first appearance in ascending ``row_order``."""
    labels = (
        _drop_null_labels(df, label).groupBy(col(label)).agg(_first_seen(row_order))
    )
    return add_row_number(labels, ["_first_seen", label], into=LEVEL).drop(
        "_first_seen"
    )


def levels_by_measure(
    df: DataFrame,
    label: str,
    measure: str,
    row_order: Sequence[str] = (),
    *,
    descending: bool = False,
) -> DataFrame:
    """Assign levels by each label's exact median of ``measure``, also returned as ``median``.

    Ties are broken by first appearance in ``row_order``, then by label. Null measures are ignored.
    """
    counts = value_counts(
        _drop_null_labels(df, label), measure, [label], _first_seen(row_order)
    )
    medians = (
        add_cumulative_counts(counts, [label])
        .groupBy(col(label))
        .agg(quantile(0.5).alias("median"), F.min("_first_seen").alias("_first_seen"))
    )
    order_by = [Descending("median") if descending else "median", "_first_seen", label]
    return add_row_number(medians, order_by, into=LEVEL).drop("_first_seen")


def reverse_levels(levels: DataFrame, *, into: str = LEVEL) -> DataFrame:
    """Reverse the level order."""
    with_max_level = with_group_aggregates(levels, {"_levels": F.max(LEVEL)})
    return with_max_level.withColumn(into, col("_levels") + 1 - col(LEVEL)).drop(
        "_levels"
    )


def move_level(
    levels: DataFrame, label: str, value: str, position: int = 1
) -> DataFrame:
    """Move one label to ``position``, clamped to the valid range. Other labels keep their order."""
    is_target, level = col(label) == value, col(LEVEL)
    positions = levels.agg(
        F.max(when(is_target, level)).alias("_from"),
        least(lit(max(position, 1)), F.max(level)).alias("_to"),
    )
    new_level = (
        when(is_target, col("_to"))
        .when((level >= col("_to")) & (level < col("_from")), level + 1)
        .when((level <= col("_to")) & (level > col("_from")), level - 1)
        .otherwise(level)
    )
    return (
        join_group_summary(levels, positions)
        .withColumn(LEVEL, new_level)
        .drop("_from", "_to")
    )


def add_level_codes(
    df: DataFrame, levels: DataFrame, label: str, *, into: str = LEVEL
) -> DataFrame:
    """Add each row's level by joining on its label. Unmatched labels get a null level."""
    codes = levels.select(col(label), col(LEVEL).alias(into))
    return left_join(df, codes, [label], hot_keys_in=df)


def sort_by_level(
    df: DataFrame,
    levels: DataFrame,
    label: str,
    tie_break: OrderBy = (),
    *,
    descending: bool = False,
) -> DataFrame:
    """Add each row's level and sort by it instead of by the label text."""
    order_by = [Descending(LEVEL) if descending else LEVEL, *tie_break]
    return sort_rows(add_level_codes(df, levels, label), order_by)


def _drop_null_labels(df: DataFrame, label: str) -> DataFrame:
    return df.filter(col(label).isNotNull())


def _first_seen(row_order: Sequence[str]) -> Column:
    """Build an aggregate that returns the sort key of the group's first row."""
    if len(row_order) > 1:
        key = struct(*[part for key in cols(row_order) for part in (key.isNull(), key)])
    else:
        key = col(row_order[0]) if row_order else lit(0)
    return F.min(key).alias("_first_seen")
