"""Time series operators for tables with one row per group and observed period.

Series length is bounded by the number of calendar periods, so plain windows are safe at any scale.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from spokewise.functions.names import col
from spokewise.functions.numbers import ratio
from spokewise.operators.columns import derive_columns
from spokewise.operators.windows import add_lag


def add_period_change(
    series: DataFrame, column: str, period_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_lag_1``, ``diff_1`` and ``pct_diff_1`` against the previous observed period.

    If the previous value is missing or null, the lag defaults to the current value, so a series
    starts with a change of 0. Missing periods are skipped, not treated as zero.
    """
    lag_col = f"{column}_lag_1"
    return derive_columns(
        add_lag(series, column, [period_col], by, into=lag_col, bounded=True),
        **{lag_col: coalesce(col(lag_col), col(column))},
        diff_1=col(column) - col(lag_col),
        pct_diff_1=ratio(col("diff_1"), col(lag_col)),
    )
