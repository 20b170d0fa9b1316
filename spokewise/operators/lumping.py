"""Operators that keep the top N labels by weight and group the rest as 'Other'."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from spokewise.functions.names import col, cols
from spokewise.operators.aggregates import sum_by_group
from spokewise.operators.joins import join_group_summary, left_join
from spokewise.operators.ordering import Descending
from spokewise.operators.windows import top_rows
from spokewise.storage.scratch import materialize

OTHER = "Other"


def lump_totals(
    df: DataFrame,
    label: str,
    weight: str,
    n: int,
    by: Sequence[str] = (),
    *,
    other: str = OTHER,
) -> DataFrame:
    """Sum ``weight`` for each group's top ``n`` labels, combining the rest into one row.

    Labels tied with the n-th are kept, and the null label gets its own row. ``is_other``
    distinguishes the combined row from a real label with the same name; ``label_count`` is the
    number of labels in each row.
    """
    weights = _compute_label_weights(df, label, weight, n, by)
    lumped = weights.withColumn(
        label, when(col("is_other"), other).otherwise(col(label))
    )
    return lumped.groupBy(*cols(by), col(label), "is_other").agg(
        count("*").alias("label_count"), F.sum(col(weight)).alias(weight)
    )


def lump_top_n(
    df: DataFrame,
    label: str,
    weight: str,
    n: int,
    by: Sequence[str] = (),
    *,
    other: str = OTHER,
    pooled: DataFrame | None = None,
) -> DataFrame:
    """Keep every row, but relabel and flag those that :func:`lump_totals` would group as 'Other'.

    ``pooled`` is a cheaper table with the same totals per label, used instead of ``df`` to compute
    the weights.
    """
    top_labels = (
        _compute_label_weights(pooled or df, label, weight, n, by)
        .filter(~col("is_other"))
        .drop(weight)
    )
    joined = left_join(df, materialize(top_labels), [*by, label], hot_keys_in=df)
    is_other = col("is_other").isNull()
    return joined.withColumns(
        {label: when(is_other, other).otherwise(col(label)), "is_other": is_other}
    )


def _compute_label_weights(
    df: DataFrame, label: str, weight: str, n: int, by: Sequence[str]
) -> DataFrame:
    """Sum the weight per group and label, flagging labels below the top-``n`` threshold."""
    if n < 1:
        raise ValueError("at least one label must be kept")
    weights = materialize(
        sum_by_group(df, {weight: weight}, [*by, label], skip_nulls=True)
    )
    has_label = col(label).isNotNull()
    top_labels = top_rows(
        weights.filter(has_label), n, [Descending(weight)], by, into="_place"
    )
    thresholds = top_labels.groupBy(cols(by)).agg(F.min(col(weight)).alias("_cut"))
    is_other = has_label & (col(weight) < col("_cut"))
    return (
        join_group_summary(weights, thresholds, by, skewed=True)
        .withColumn("is_other", is_other)
        .drop("_cut")
    )
