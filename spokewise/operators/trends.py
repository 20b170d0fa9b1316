"""Fit a linear trend per group."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count_if,
    pandas_udf,
    regr_slope,
    sort_array,
    struct,
    when,
)

from spokewise.functions.names import col, cols
from spokewise.operators.windows import with_group_aggregates

# Enough iterations to narrow the slope interval below double precision.
BISECTION_ITERATIONS = 60


def fit_linear_trend(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), *, bounded: bool = False
) -> DataFrame:
    """Add the ``slope``, ``intercept`` and ``fitted`` values of each group's least-squares line.

    All three are null in a group with fewer than two distinct x values.
    """
    x_value = col(x).cast("double")
    y_value = col(y).cast("double")
    aggregates = {
        "slope": regr_slope(y_value, x_value),
        "_mean_x": avg(when(y_value.isNotNull(), x_value)),
        "_mean_y": avg(when(x_value.isNotNull(), y_value)),
    }
    trend_cols = {
        "intercept": col("_mean_y") - col("slope") * col("_mean_x"),
        "fitted": col("_mean_y") + col("slope") * (x_value - col("_mean_x")),
    }
    fitted = with_group_aggregates(df, aggregates, by, bounded=bounded).withColumns(
        trend_cols
    )
    return fitted.drop("_mean_x", "_mean_y")


def fit_robust_trend(series: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Fit an outlier-robust least absolute deviations line to each series.

    A series has one row per period ``x``, so its size in a task is bounded by the number of
    calendar periods. Returns one row per group with its point count ``n``, its ``first_x``, and
    the line's ``slope``, ``intercept`` at ``first_x`` and total ``abs_error``.
    """
    is_valid = col(x).isNotNull() & col(y).isNotNull()
    point = struct(col(x).cast("double").alias("x"), col(y).cast("double").alias("y"))
    grouped = series.groupBy(cols(by)).agg(
        count_if(is_valid).alias("n"),
        F.min(when(is_valid, col(x))).alias("first_x"),
        sort_array(collect_list(when(is_valid, point))).alias("_points"),
    )
    fit_udf = pandas_udf(_fit_batch, "slope double, intercept double, abs_error double")
    fitted = grouped.where("n > 0").withColumn(
        "_line", fit_udf("_points.x", "_points.y")
    )
    return fitted.select(*cols(by), "n", "first_x", "_line.*")


def _fit_batch(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
    fits = np.empty((len(xs), 3))
    lengths = xs.map(len).to_numpy()
    for length in np.unique(lengths):
        mask = lengths == length
        x = np.stack(xs[mask].to_list())
        y = np.stack(ys[mask].to_list())
        fits[mask] = _fit_least_absolute_deviations(x - x[:, :1], y)
    return pd.DataFrame(fits, columns=["slope", "intercept", "abs_error"])


def _fit_least_absolute_deviations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit equal-length series, one per row, by bisection on the slope.

    For a given slope, the optimal intercept is the median residual. The remaining error is convex
    in the slope, and decreases while the points above the median have a larger sum of x than
    those below.
    """
    half = x.shape[1] // 2
    dx = np.diff(x)
    segment_slopes = np.divide(np.diff(y), dx, out=np.zeros_like(dx), where=dx > 0)
    low = segment_slopes.min(axis=1, initial=0)
    high = segment_slopes.max(axis=1, initial=0)
    for _ in range(BISECTION_ITERATIONS):
        slope = (low + high) / 2
        x_by_residual = np.take_along_axis(
            x, np.argsort(y - slope[:, None] * x), axis=1
        )
        slope_too_low = x_by_residual[:, ::-1][:, :half].sum(axis=1) > x_by_residual[
            :, :half
        ].sum(axis=1)
        low = np.where(slope_too_low, slope, low)
        high = np.where(slope_too_low, high, slope)
    residuals = y - slope[:, None] * x
    intercept = np.median(residuals, axis=1)
    return np.column_stack(
        [slope, intercept, np.abs(residuals - intercept[:, None]).sum(axis=1)]
    )
