"""Row filters. Rows with a null in the filter column are dropped unless explicitly included."""

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import IntegralType

from spokewise.functions.names import col
from spokewise.operators.joins import join_group_summary


def filter_range(
    df: DataFrame, column: str, lower_bound: Any, upper_bound: Any
) -> DataFrame:
    """Return rows whose value is strictly between the two bounds."""
    return df.filter((col(column) > lower_bound) & (col(column) < upper_bound))


def filter_in(df: DataFrame, column: str, values: Collection[Any]) -> DataFrame:
    """Return rows whose value is in ``values``. Include ``None`` to match nulls."""
    is_match = col(column).isin([value for value in values if value is not None])
    return df.filter(is_match | col(column).isNull() if None in values else is_match)


def filter_above_mean(df: DataFrame, column: str) -> DataFrame:
    """Return rows strictly above the mean of the column's non-null values.

    Comparing value * count with the sum avoids rounding errors for integers and decimals.
    """
    value = col(column)
    if isinstance(df.schema[column].dataType, IntegralType):
        value = value.cast("decimal(20,0)")
    summary = df.agg(F.sum(value).alias("_sum"), count(value).alias("_count"))
    return (
        join_group_summary(df, summary)
        .filter(value * col("_count") > col("_sum"))
        .drop("_sum", "_count")
    )
