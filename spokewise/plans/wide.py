"""Build and save the wide order-line table and its extracts."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions.dates import year
from spokewise.functions.names import col
from spokewise.operators import columns, filters, joins
from spokewise.plans.lines import BIKE_KEY, SHOP_KEY, joined_lines, build_wide_table
from spokewise.plans.results import result
from spokewise.sources.tables import InputTables
from spokewise.storage.store import Transaction, TableStore

WIDE = "wide"
YEAR_PARTITION = "order_year"
FEATURED_CATEGORIES = ("Over Mountain", "Trail", "Endurance Road")


def with_year_partition(lines: DataFrame) -> DataFrame:
    """Add the order year partition column."""
    return lines.withColumn(YEAR_PARTITION, year(col("order_date")))


def save_wide_table(txn: Transaction, wide: DataFrame) -> DataFrame:
    """Overwrite the wide table, partitioned by year, and return the written rows."""
    return txn.replace(WIDE, with_year_partition(wide), [YEAR_PARTITION]).drop(
        YEAR_PARTITION
    )


def wrangle_orderlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the wide order-line table from the three typed inputs, save it and read it back."""
    wide = build_wide_table(*InputTables(spark, data_dir).star)
    with TableStore(spark, output_dir).change() as txn:
        return result(save_wide_table(txn, wide))


def archive_orderlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the raw order lines partitioned by year to allow partition pruning."""
    lines = with_year_partition(InputTables(spark, data_dir).orderlines)
    return TableStore(spark, output_dir).save("orderlines", lines, [YEAR_PARTITION])


def lines_with_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to the catalogue, without reshaping."""
    tables = InputTables(spark, data_dir)
    lines, bikes = tables.orderlines, tables.bikes
    return result(
        joins.left_join(lines, bikes, BIKE_KEY, hot_keys_in=lines, right_repeats=True)
    )


def lines_with_bikes_and_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to the catalogue and shops, without reshaping."""
    orderlines, bikes, bikeshops = InputTables(spark, data_dir).star
    return result(joins.star_join(orderlines, (bikes, BIKE_KEY), (bikeshops, SHOP_KEY)))


def filter_in(
    spark: SparkSession,
    data_dir: str,
    categories: Collection[str] = FEATURED_CATEGORIES,
) -> DataFrame:
    """Filter the wide table to the given secondary categories."""
    wide = build_wide_table(*InputTables(spark, data_dir).star)
    return result(filters.filter_in(wide, "category_2", categories))


def select_by_type(
    spark: SparkSession, data_dir: str, type_class: str = "numeric"
) -> DataFrame:
    """Select the wide table's columns of one type class, such as 'numeric' or 'text'."""
    wide = build_wide_table(*InputTables(spark, data_dir).star)
    return result(columns.select_by_type(wide, type_class))


def lines_without_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop customer-identifying columns from the wide table, for sharing with suppliers."""
    wide = build_wide_table(*InputTables(spark, data_dir).star)
    return result(columns.drop_columns(wide, "customer_id", "bikeshop_name", "city"))


def lines_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the wide table's id columns, which are not meaningful to end users."""
    wide = build_wide_table(*InputTables(spark, data_dir).star)
    return result(columns.drop_matching(wide, r"_id$"))


def lines_keys_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder the joined lines' columns: dates, ids, order columns, amounts, then the rest."""
    lines = joined_lines(*InputTables(spark, data_dir).star)
    selectors = [columns.containing(substring) for substring in ("date", "id", "order")]
    return result(
        columns.reorder_columns(lines, *selectors, "quantity", "price", "total_price")
    )
