"""Sort rows and select them by position."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, row_number

from spokewise.functions.names import col
from spokewise.operators.ordering import OrderBy, sort_columns
from spokewise.operators.prefix_sums import add_running_count
from spokewise.operators.windows import top_rows

# Tails of up to this many rows use a top-k query; longer ones require a global sort.
SMALL_TAIL_THRESHOLD = 1000


def sort_rows(df: DataFrame, order_by: OrderBy) -> DataFrame:
    """Sort rows, with nulls last in both ascending and descending order."""
    return df.orderBy(sort_columns(order_by))


def slice_rows(
    df: DataFrame, start: int, end: int, order_by: OrderBy, *, into: str = "position"
) -> DataFrame:
    """Return any rows at positions ``start`` to ``end`` (1-based, inclusive)."""
    return top_rows(df, end, order_by, into=into).filter(col(into) >= start)


def last_rows(
    df: DataFrame, n: int, order_by: OrderBy, *, into: str = "position"
) -> DataFrame:
    """Return the last ``n`` rows, or all if there are fewer, with their global row numbers."""
    if n > SMALL_TAIL_THRESHOLD:
        ranked = add_running_count(df, into, order_by)
        return ranked.filter(col(into) > col(f"{into}_total") - n).drop(f"{into}_total")
    reverse_order = sort_columns(order_by, reverse=True)
    reverse_row_number = row_number().over(Window.orderBy(reverse_order))
    row_count = df.agg(count("*")).scalar()
    return (
        df.orderBy(reverse_order)
        .limit(n)
        .withColumn(into, row_count + 1 - reverse_row_number)
    )
