"""Unit price distributions of the ordered models.

Rows are deduplicated by model and price, so order frequency does not affect the distributions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.distributions import box_stats, density, histogram, outliers
from spokewise.operators.joins import join_group_summary
from spokewise.operators.levels import levels_in_order
from spokewise.plans.lines import drop_nulls, ordered_bikes
from spokewise.plans.results import result
from spokewise.sources.tables import InputTables
from spokewise.storage.scratch import materialize


def model_prices(bikes: DataFrame, *by: str) -> DataFrame:
    """Return distinct (group, model, price) rows of :func:`ordered_bikes` with ``first_row_id``."""
    grouped = drop_nulls(bikes, "price").groupBy(*by, "model", "price")
    return materialize(grouped.agg(F.min("first_row_id").alias("first_row_id")))


def ranked_price_box_stats(prices: DataFrame, group_col: str) -> DataFrame:
    """Compute box-plot statistics for :func:`model_prices`, ranked by median in ``level``."""
    stats = box_stats(prices, "price", [group_col])
    first_seen = prices.groupBy(group_col).agg(
        F.min("first_row_id").alias("first_row_id")
    )
    ranked = levels_in_order(
        materialize(join_group_summary(stats, first_seen, [group_col])),
        group_col,
        ["median", "first_row_id"],
    )
    return ranked.select(group_col, "level", *stats.columns[1:])


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a unit price histogram for the ordered models."""
    return histogram(_load_model_prices(spark, data_dir), "price")


def price_histogram_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a unit price histogram per frame material, using shared bin edges."""
    return histogram(
        _load_model_prices(spark, data_dir, "frame_material"),
        "price",
        ["frame_material"],
    )


def price_density_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit price density per frame material."""
    return density(
        _load_model_prices(spark, data_dir, "frame_material"),
        "price",
        ["frame_material"],
    )


def price_density_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit price density per primary category."""
    return density(
        _load_model_prices(spark, data_dir, "category_1"), "price", ["category_1"]
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of unit price per secondary category, ranked by median."""
    return result(
        ranked_price_box_stats(
            _load_model_prices(spark, data_dir, "category_2"), "category_2"
        )
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return models priced outside the box-plot whiskers of their secondary category."""
    prices = _load_model_prices(spark, data_dir, "category_2").drop("first_row_id")
    return result(outliers(prices, "price", ["category_2"]))


def _load_model_prices(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return model_prices(ordered_bikes(tables.orderlines, tables.bikes), *by)
