"""Predict prices and categories missing from the catalogue, and forecast sales.

Each plan excludes a holdout set from training and includes it in the output, so prediction
accuracy can be evaluated directly from the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, lit

from spokewise.functions.names import col
from spokewise.models.categories import predict_categories
from spokewise.models.forecast import (
    MIN_MONTHS_FOR_TREND,
    SPIKE_LIMIT,
    seasonal_forecast,
)
from spokewise.models.prices import predict_prices
from spokewise.operators.joins import left_join
from spokewise.plans.lines import drop_nulls, priced_lines, split_description
from spokewise.plans.periods import monthly_sales
from spokewise.plans.results import result
from spokewise.sources.tables import InputTables
from spokewise.storage.scratch import materialize_with_metrics

HOLDOUT_MODULUS = 5
FORECAST_MONTHS = 12


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each catalogue row from its name and description."""
    bikes = _with_holdout_flag(InputTables(spark, data_dir).bikes)
    return result(predict_prices(bikes.filter("not held_out"), bikes))


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary category of each catalogue row from its name and price."""
    bikes = _with_holdout_flag(InputTables(spark, data_dir).bikes)
    train_df = split_description(bikes.filter("not held_out")).filter(
        "category_1 != ''"
    )
    return result(predict_categories(train_df, "category_1", bikes))


def monthly_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    months: int = FORECAST_MONTHS,
    trend_months: int = MIN_MONTHS_FOR_TREND,
    spike_limit: float = SPIKE_LIMIT,
) -> DataFrame:
    """Backtest the latest ``months``, returning actual and forecast sales per primary category.

    Fitting a trend requires ``trend_months`` of history and caps each month's sales at
    ``spike_limit`` times those of a typical month.
    """
    tables = InputTables(spark, data_dir)
    join_keys = ["category_1", "year_month"]
    lines = priced_lines(drop_nulls(tables.orderlines, "order_date"), tables.bikes)
    sales, metrics = materialize_with_metrics(
        monthly_sales(drop_nulls(lines, "total_price", "category_1"), "category_1"),
        start=add_months(F.max("year_month"), 1 - months).cast("string"),
    )
    start = lit(metrics["start"]).cast("date")
    history = sales.filter(col("year_month") < start)
    forecast = seasonal_forecast(
        history, join_keys[0], start, months, trend_months, spike_limit
    )
    actual = coalesce(col("sales").cast("double"), lit(0.0)).alias("actual")
    return left_join(forecast, sales, join_keys).select(*join_keys, actual, "forecast")


def _with_holdout_flag(bikes: DataFrame) -> DataFrame:
    return bikes.withColumn(
        "held_out", (col("bike_id") % HOLDOUT_MODULUS).eqNullSafe(0)
    )
