"""Numeric chart labels, formatted with a consistent precision derived from the whole column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, lit, log10, nullif, when

from spokewise.functions.labels import (
    WORKING_PLACES,
    format_currency,
    format_number,
    format_percent,
    scaled,
)
from spokewise.functions.names import col, cols
from spokewise.operators.joins import join_group_summary
from spokewise.operators.sizing import fits_plain_window
from spokewise.operators.windows import add_lag, with_group_aggregates

MAX_AMOUNT_WITH_CENTS = 100_000
MIN_PERCENT_GAP = 1.5e-8


def add_currency_labels(
    df: DataFrame,
    column: str,
    *,
    into: str,
    scale: float = 1,
    suffix: str = "",
    bounded: bool = False,
) -> DataFrame:
    """Add dollar labels, with cents if any scaled amount is fractional and none exceeds 100,000."""
    amount = scaled(col(column), scale)
    aggs = {"_fractional": F.max(amount % 1 != 0), "_largest": F.max(F.abs(amount))}
    digits = when(
        col("_fractional") & (col("_largest") <= MAX_AMOUNT_WITH_CENTS), 2
    ).otherwise(0)
    label = format_currency(col(column), digits, scale=scale, suffix=suffix)
    return (
        with_group_aggregates(df, aggs, bounded=bounded)
        .withColumn(into, label)
        .drop(*aggs)
    )


def add_percent_labels(
    df: DataFrame, column: str, *, into: str, bounded: bool = False
) -> DataFrame:
    """Add percent labels with just enough decimal places to distinguish the two closest values.

    If g is the smallest gap between distinct percentages, labels use 1 - floor(log10 g) decimal
    places, or one fewer if every label would end in 0. No decimals are shown if there is no gap
    or g is below ``MIN_PERCENT_GAP``.
    """
    percent = scaled(col(column), 100).alias("_percent")
    if bounded or fits_plain_window(df):
        with_digits = _with_percent_digits(df.select("*", percent), bounded=True)
    else:
        distinct_percents = _with_percent_digits(
            df.select(percent).distinct(), bounded=False
        )
        with_digits = join_group_summary(
            df, distinct_percents.select("_digits").limit(1)
        )
    return with_digits.select(
        *cols(df.columns), format_percent(col(column), col("_digits")).alias(into)
    )


def _with_percent_digits(df: DataFrame, *, bounded: bool) -> DataFrame:
    lagged = add_lag(df, "_percent", ["_percent"], into="_below", bounded=bounded)
    gap = nullif(col("_percent") - col("_below"), lit(0))
    with_min_gap = with_group_aggregates(lagged, {"_gap": F.min(gap)}, bounded=bounded)

    # Scale to an integer first, so float error cannot lower the exponent of a gap like 0.001.
    exponent = floor(log10(col("_gap") * 10**WORKING_PLACES)) - WORKING_PLACES
    required_digits = when(col("_gap") >= MIN_PERCENT_GAP, 1 - exponent)
    with_digits = with_min_gap.withColumn("_needed", greatest(required_digits, lit(0)))

    ends_in_zero = (
        format_number(col("_percent"), col("_needed")).endswith("0").cast("int")
    )
    flagged = with_group_aggregates(
        with_digits, {"_spare": F.min(ends_in_zero)}, bounded=bounded
    )
    return flagged.withColumn(
        "_digits", greatest(col("_needed") - col("_spare"), lit(0))
    )
