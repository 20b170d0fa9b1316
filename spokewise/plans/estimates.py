"""Approximate aggregates with bounded error that avoid a full shuffle of the order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators.sketches import (
    approx_distinct_by_period,
    approx_quantiles,
    heavy_hitters,
)
from spokewise.plans.lines import priced_lines
from spokewise.sources.tables import InputTables


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate line value percentiles per primary category, with rank error of at most 0.01%."""
    tables = InputTables(spark, data_dir)
    lines = priced_lines(tables.orderlines, tables.bikes)
    estimates = approx_quantiles(lines, "total_price", percents, ["category_1"])
    return estimates.select("category_1", "percent", "n", "value")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products per month and year, with about 1% error."""
    orderlines = InputTables(spark, data_dir).orderlines
    count_cols = {
        f"{entity}_count": f"{entity}_id" for entity in ("order", "customer", "product")
    }
    period_counts = approx_distinct_by_period(orderlines, "order_date", count_cols)
    return period_counts.withColumnRenamed("row_count", "line_count")


def approx_best_sellers(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find products that reach ``share`` of all units sold. May include some just below it."""
    orderlines = InputTables(spark, data_dir).orderlines
    best_sellers = heavy_hitters(
        orderlines, "product_id", "quantity", share, error=share / 5
    )
    return best_sellers.toDF("product_id", "units", "total_units")
