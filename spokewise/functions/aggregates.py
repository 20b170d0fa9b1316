"""Aggregate functions with explicit null handling.

Spark's built-in sum skips nulls, which silently understates revenue when a price is missing.
These aggregates propagate nulls unless the caller asks to skip them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, try_divide, when


def missing(value: Column) -> Column:
    """Count the null values."""
    return count_if(value.isNull())


def total(value: Column, *, skip_nulls: bool = False) -> Column:
    """Return the sum, or 0 for empty input. Nulls propagate unless ``skip_nulls`` is set."""
    non_null_sum = coalesce(F.sum(value), lit(0))
    return non_null_sum if skip_nulls else when(missing(value) == 0, non_null_sum)


def mean(value: Column, *, skip_nulls: bool = False) -> Column:
    """Return the mean as a double (null if empty). Nulls propagate unless ``skip_nulls`` is set."""
    return try_divide(total(value, skip_nulls=skip_nulls).cast("double"), count(value))
