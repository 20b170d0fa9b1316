"""Sort keys. A plain column name sorts ascending; nulls come last in both directions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DecimalType

from spokewise.functions.names import col, cols

# Maximum precision at which distinct decimals remain distinct when cast to double.
_DOUBLE_DIGITS = 15
# Spark stores decimals above this precision as objects, which are slow to compare.
_COMPACT_DIGITS = 18


@dataclass(frozen=True)
class Descending:
    """A sort key that orders a column in descending order."""

    name: str


OrderBy = Sequence[str | Descending]


def sort_columns(order_by: OrderBy, *, reverse: bool = False) -> list[Column]:
    """Convert keys to Spark sort expressions. ``reverse`` flips both direction and null order."""
    if not order_by or isinstance(order_by, str):
        raise ValueError("order_by must be a list of at least one sort key")
    expressions = []
    for key in order_by:
        if isinstance(key, Descending):
            column = col(key.name)
            expressions.append(
                column.asc_nulls_first() if reverse else column.desc_nulls_last()
            )
        else:
            column = col(key)
            expressions.append(
                column.desc_nulls_first() if reverse else column.asc_nulls_last()
            )
    return expressions


def ordered_window(order_by: OrderBy, by: Sequence[str] = ()) -> WindowSpec:
    """Build a window partitioned by ``by`` and ordered by ``order_by``."""
    return Window.partitionBy(*cols(by)).orderBy(*sort_columns(order_by))


def with_fast_sort_keys(df: DataFrame, order_by: OrderBy) -> tuple[DataFrame, OrderBy]:
    """Add columns that sort faster in the same order, and return the DataFrame and its sort keys.

    High-precision decimals are compared as doubles, with the exact value as a tiebreaker only where
    the cast may lose precision.
    """
    keys, new_cols = [], {}
    for key in order_by:
        name, direction = (
            (key.name, Descending) if isinstance(key, Descending) else (key, str)
        )
        data_type = df.schema[name].dataType
        if (
            not isinstance(data_type, DecimalType)
            or data_type.precision <= _COMPACT_DIGITS
        ):
            keys.append(key)
            continue
        as_double = col(name).cast("double")
        is_lossy = F.abs(as_double) >= 10.0 ** (_DOUBLE_DIGITS - data_type.scale)
        proxy_cols = {
            f"_rough_{name}": as_double,
            f"_exact_{name}": when(is_lossy, col(name)),
        }
        new_cols |= proxy_cols
        keys += map(direction, proxy_cols)
    return df.withColumns(new_cols), keys
