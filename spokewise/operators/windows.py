"""Window operations over groups: ranks, lags, running totals and shares of a total.

Pass ``bounded=True`` where groups are small by construction, such as one row per month; those use
plain windows. Otherwise groups may have any size, and the input may be scanned more than once.
Ties on ``order_by`` are ordered nondeterministically, so end it with a unique tiebreaker.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lag, lit, row_number, when

from spokewise.functions.names import col, cols
from spokewise.functions.numbers import ratio
from spokewise.operators.joins import join_group_summary
from spokewise.operators.ordering import OrderBy, ordered_window
from spokewise.operators.prefix_sums import (
    distributed_lag,
    add_running_count,
    add_running_sums,
)
from spokewise.operators.sizing import fits_plain_window

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_group_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    by: Sequence[str] = (),
    *,
    bounded: bool = False,
) -> DataFrame:
    """Add group-level aggregates to every row. Each must be a single aggregate function."""
    if bounded or fits_plain_window(df, by):
        window = Window.partitionBy(*cols(by))
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    summary = df.groupBy(cols(by)).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_group_summary(df, summary, by, skewed=True)


def add_row_number(
    df: DataFrame,
    order_by: OrderBy,
    by: Sequence[str] = (),
    *,
    into: str = "position",
    bounded: bool = False,
) -> DataFrame:
    """Number the rows of each group from 1, without gaps or ties."""
    return add_running_count(df, into, order_by, by, bounded=bounded).drop(
        f"{into}_total"
    )


def top_rows(
    df: DataFrame,
    n: int,
    order_by: OrderBy,
    by: Sequence[str] = (),
    *,
    into: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Below the window group limit threshold, Spark prunes each group to ``n`` rows before the shuffle.
    """
    if n < int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranked = df.withColumn(into, row_number().over(ordered_window(order_by, by)))
    else:
        ranked = add_row_number(df, order_by, by, into=into)
    return ranked.filter(col(into) <= n).withColumn(into, col(into).cast("long"))


def first_rows(df: DataFrame, order_by: OrderBy, by: Sequence[str] = ()) -> DataFrame:
    """Return the first row of each group, preserving the input schema."""
    return top_rows(df, 1, order_by, by, into="_first").drop("_first")


def mask_last_rank(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    *,
    into: str = "rank",
    bounded: bool = False,
) -> DataFrame:
    """Copy a rank column, replacing each group's maximum with null."""
    with_max = with_group_aggregates(
        df, {"_last": F.max(col(column))}, by, bounded=bounded
    )
    return with_max.withColumn(
        into, when(col(column) < col("_last"), col(column))
    ).drop("_last")


def add_lag(
    df: DataFrame,
    column: str,
    order_by: OrderBy,
    by: Sequence[str] = (),
    *,
    into: str,
    offset: int = 1,
    bounded: bool = False,
) -> DataFrame:
    """Add the value from ``offset`` rows earlier in the group, or null if there is no such row."""
    if bounded or fits_plain_window(df, by):
        return df.withColumn(
            into, lag(col(column), offset).over(ordered_window(order_by, by))
        )
    return distributed_lag(df, column, order_by, by, into=into, offset=offset)


def first_value(
    df: DataFrame,
    column: str,
    order_by: OrderBy,
    by: Sequence[str] = (),
    *,
    into: str,
    bounded: bool = False,
) -> DataFrame:
    """Add each group's first value to all of its rows, even if that value is null."""
    if bounded or fits_plain_window(df, by):
        return df.withColumn(
            into, first(col(column)).over(ordered_window(order_by, by))
        )
    first_values = first_rows(df, order_by, by).select(
        *cols(by), col(column).alias(into)
    )
    return join_group_summary(df, first_values, by, skewed=True)


def add_running_total(
    df: DataFrame,
    column: str,
    order_by: OrderBy,
    by: Sequence[str] = (),
    *,
    into: str | None = None,
    share_into: str | None = None,
    total_into: str | None = None,
    rank_into: str | None = None,
    skip_nulls: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Add any combination of running sum, cumulative share, group total and row number.

    All use a single sort. Unless ``skip_nulls`` is set, a null value makes the running sum null from
    that row onward, and the group's total and shares null throughout. A zero total gives null shares.
    """
    sum_exprs = {"_sum": col(column), "_row": lit(1)}
    running_sum = col("_sum")
    total = col("_sum_total")
    if not skip_nulls:
        sum_exprs["_gaps"] = col(column).isNull().cast("int")
        running_sum = when(col("_gaps") == 0, running_sum)
        total = when(col("_gaps_total") == 0, total)
    share = ratio(running_sum, total)
    outputs = {
        into: running_sum,
        share_into: share,
        total_into: total,
        rank_into: col("_row"),
    }
    output_cols = [expr.alias(name) for name, expr in outputs.items() if name]
    with_sums = add_running_sums(df, sum_exprs, order_by, by, bounded=bounded)
    return with_sums.select(*cols(df.columns), *output_cols)


def add_group_share(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    *,
    into: str = "share",
    skip_nulls: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Add each value's share of its group total.

    The share is null if the total is zero or, unless ``skip_nulls`` is set, the group contains nulls.
    """
    aggregates = {"_sum": F.sum(col(column)), "_has_gap": F.max(col(column).isNull())}
    share = ratio(col(column), col("_sum"))
    with_sums = with_group_aggregates(df, aggregates, by, bounded=bounded)
    masked_share = share if skip_nulls else when(~col("_has_gap"), share)
    return with_sums.withColumn(into, masked_share).drop(*aggregates)
