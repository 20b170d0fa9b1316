"""Top-down seasonal forecasting: market trend * seasonal index * each group's market share.

Individual groups are too noisy to estimate seasonality, so trend and seasonality are fitted on the
total across all groups. A month with no sales at all is treated as missing data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    collect_list,
    count,
    explode,
    least,
    lit,
    map_from_entries,
    median,
    percentile,
    regr_slope,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from spokewise.functions.dates import month_index
from spokewise.functions.names import col
from spokewise.functions.numbers import finite
from spokewise.operators.joins import join_group_summary
from spokewise.operators.windows import with_group_aggregates

# Minimum history needed to separate trend from seasonality.
MIN_MONTHS_FOR_TREND = 24
# When fitting the trend, cap monthly sales at this multiple of the centred one-year rolling median.
SPIKE_LIMIT = 3.0
# Half-life of the exponential decay applied to past sales when computing a group's share.
SHARE_HALF_LIFE_MONTHS = 24


def seasonal_forecast(
    history: DataFrame,
    group: str,
    start: Column,
    months: int,
    trend_months: int = MIN_MONTHS_FOR_TREND,
    spike_limit: float = SPIKE_LIMIT,
) -> DataFrame:
    """Return a finite ``forecast`` per group and ``year_month``, from the constant ``start`` on.

    ``history`` has one row of ``sales`` per group and earlier ``year_month``. The trend is flat
    with fewer than ``trend_months`` months of history. When fitting it, monthly sales are capped
    at ``spike_limit`` times the centred one-year rolling median.
    """
    age = month_index(start) - month_index(col("year_month"))
    weighted_history = history.withColumns(
        {"age": age, "recency": F.pow(0.5, age / SHARE_HALF_LIFE_MONTHS)}
    )
    group_sales = weighted_history.groupBy(col(group)).agg(
        F.sum(col("sales") * col("recency")).alias("recent")
    )

    month = add_months(start, col("ahead"))
    seasonal_index = coalesce(try_element_at("seasons", F.month(month)), lit(1.0))
    trend = col("level") + col("growth") * col("ahead")
    forecast = finite(trend * seasonal_index * try_divide("recent", "market_recent"))
    return (
        join_group_summary(
            group_sales,
            _fit_trend_and_seasonality(weighted_history, trend_months, spike_limit),
        )
        .withColumn("ahead", explode(sequence(lit(0), lit(months - 1))))
        .select(
            col(group),
            month.alias("year_month"),
            F.round(coalesce(forecast, lit(0.0)), 2).alias("forecast"),
        )
    )


def _fit_trend_and_seasonality(
    history: DataFrame, trend_months: int, spike_limit: float
) -> DataFrame:
    """Return one row with the ``level`` at the forecast start, monthly ``growth`` and ``seasons``.

    Each seasonal index is the median ratio of sales to trend for that calendar month, so a single
    bulk order is not mistaken for seasonality.
    """
    rolling_median = percentile(F.abs("sales"), 0.5).over(
        Window.orderBy("age").rangeBetween(-6, 6)
    )
    monthly_sales = (
        history.groupBy("year_month", "age", "recency")
        .agg(F.sum("sales").cast("double").alias("sales"))
        .withColumn("tamed", least("sales", rolling_median * spike_limit))
    )
    fit_stats = {
        "decline": regr_slope("tamed", "age"),
        "mean_age": avg("age"),
        "mean_sales": avg("tamed"),
        "months": count("*"),
        "market_recent": F.sum(col("sales") * col("recency")),
    }
    growth = when(col("months") >= max(trend_months, 2), -col("decline")).otherwise(0.0)
    trend_params = {
        "growth": growth,
        "level": col("mean_sales") + growth * col("mean_age"),
    }
    trend = col("level") - col("growth") * col("age")
    market_columns = [*trend_params, "market_recent"]
    return (
        with_group_aggregates(monthly_sales, fit_stats, bounded=True)
        .withColumns(trend_params)
        .groupBy(*market_columns, F.month("year_month").alias("month"))
        .agg(median(when(trend > 0, try_divide("sales", trend))).alias("season"))
        .groupBy(market_columns)
        .agg(map_from_entries(collect_list(struct("month", "season"))).alias("seasons"))
    )
