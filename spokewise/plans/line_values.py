"""Columns derived from each order line's value: transforms, buckets and bands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from spokewise.functions import text
from spokewise.functions.names import col
from spokewise.functions.numbers import logarithm, power, ratio
from spokewise.operators import binning, windows
from spokewise.operators.columns import derive_columns
from spokewise.plans.lines import count_lines_by_product_quantity, priced_lines
from spokewise.plans.results import result
from spokewise.sources.tables import InputTables

BUCKETS = 3
BULK_QUANTITY = 10


def value_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's value with log and square root transforms to reduce skewness."""
    value = col("total_price")
    transforms = {
        "total_price_log": logarithm(value),
        "total_price_sqrt": power(value, 0.5),
    }
    return result(_load_line_values(spark, data_dir)).withColumns(transforms)


def ntile_bins(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Assign each line to an equal-frequency bucket by value."""
    values = _load_line_values(spark, data_dir)
    return result(
        binning.add_ntile_bins(
            values, "total_price", buckets, ["row_id"], into="total_price_binned"
        )
    )


def quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line High, Medium or Low using the exact quartiles of line value."""
    star_tables = InputTables(spark, data_dir).star
    values = priced_lines(*star_tables).select("row_id", "total_price")
    return result(
        binning.add_quantile_bands(
            values, "total_price", counted=count_lines_by_product_quantity(*star_tables)
        )
    )


def shop_value_bins(
    spark: SparkSession, data_dir: str, buckets: int = BUCKETS
) -> DataFrame:
    """Assign each line a value bucket and band, partitioned by customer."""
    tables = InputTables(spark, data_dir)
    group_cols = ["customer_id"]
    values = priced_lines(tables.orderlines, tables.bikes).select(
        "row_id", *group_cols, "total_price"
    )
    return result(
        binning.add_bins_and_bands(
            values, "total_price", buckets, ["row_id"], group_cols
        )
    )


def line_share_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's share of its order's total quantity."""
    orderlines = InputTables(spark, data_dir).orderlines.select(
        "row_id", "order_id", "quantity"
    )
    return windows.add_group_share(orderlines, "quantity", ["order_id"])


def extra_unit_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount and share of each line's value that comes from units beyond the first."""
    tables = InputTables(spark, data_dir)
    lines = derive_columns(
        priced_lines(tables.orderlines, tables.bikes),
        extra_value=col("total_price") - col("price"),
        extra_share=ratio(col("extra_value"), col("total_price")),
    )
    return result(lines, "row_id", "total_price", "extra_value", "extra_share")


def quantity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order line by quantity as 'Bulk', 'Sale', 'Return' or 'None'."""
    quantity = col("quantity")
    quantity_class = (
        when(quantity > BULK_QUANTITY, "Bulk")
        .when(quantity > 0, "Sale")
        .when(quantity < 0, "Return")
        .otherwise("None")
    )
    return InputTables(spark, data_dir).orderlines.select(
        "row_id", quantity, quantity_class.alias("kind")
    )


def concat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a display label for each order line from its order id and line number."""
    label = text.concat_text("Order Line: ", col("order_id"), ".", col("order_line"))
    return InputTables(spark, data_dir).orderlines.select(
        "row_id", label.alias("label")
    )


def _load_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced_lines(*InputTables(spark, data_dir).star).select(
        "row_id", "total_price"
    )
