"""Exact quantiles over groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module counts
the values, computes cumulative counts across tasks, and selects the two values around each quantile
with a regular aggregation. Quantile p is linearly interpolated at position 1 + (n - 1)p, using
decimal arithmetic for integer and decimal columns, so comparisons against it are exact.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, floor, lit, when

from spokewise.functions.names import col, cols
from spokewise.operators.prefix_sums import add_running_sums

VALUE = "_value"
FREQUENCY = "_copies"
CUMULATIVE_COUNT = "_through"
GROUP_SIZE = "_through_total"

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Return the ``FREQUENCY`` and any extra aggregates of each non-null ``VALUE`` per group."""
    grouped = df.filter(col(column).isNotNull()).groupBy(
        *cols(by), col(column).alias(VALUE)
    )
    return grouped.agg(count("*").alias(FREQUENCY), *extra_aggs)


def add_cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the inclusive ``CUMULATIVE_COUNT`` and the ``GROUP_SIZE`` to value counts."""
    return add_running_sums(counts, {CUMULATIVE_COUNT: col(FREQUENCY)}, [VALUE], by)


def exact_probability(probability: float) -> Decimal:
    """Validate a probability and convert it to a Decimal via its string representation."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies between 0 and 1: {probability}")
    return Decimal(str(probability))


def quantile(probability: float) -> Column:
    """Build an aggregate expression that computes one quantile from cumulative value counts."""
    exact_p = exact_probability(probability)
    scale = max(1, -exact_p.as_tuple().exponent)
    index = (col(GROUP_SIZE) - 1) * lit(exact_p)
    lower = F.min(when(col(CUMULATIVE_COUNT) > floor(index), col(VALUE)))
    upper = F.min(when(col(CUMULATIVE_COUNT) > ceil(index), col(VALUE)))
    fraction = ((F.max(GROUP_SIZE) - 1) * lit(exact_p) % 1).cast(
        f"decimal({scale},{scale})"
    )
    return lower + fraction * (upper - lower)


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    *,
    copies: str | None = None,
) -> DataFrame:
    """Return one row per group with a quantile column per named probability. Nulls are ignored.

    ``copies`` names an optional column of frequency weights.
    """
    weight = F.sum(col(copies) if copies else lit(1)).alias("_weight")
    counts = (
        value_counts(df, column, by, weight)
        .drop(FREQUENCY)
        .withColumnRenamed("_weight", FREQUENCY)
    )
    cumulative_counts = add_cumulative_counts(counts, by)
    agg_exprs = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return cumulative_counts.groupBy(cols(by)).agg(*agg_exprs)
