"""Clean, sort and encode shop names and locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from spokewise.functions.names import col
from spokewise.functions.text import render_template, trim_text, upper_case
from spokewise.operators.levels import (
    add_level_codes,
    levels_sorted,
    move_level,
    reverse_levels,
)
from spokewise.operators.lumping import OTHER
from spokewise.plans.lines import LOCATION_PARTS, split_location
from spokewise.sources.tables import InputTables

NAME_COLUMN = "bikeshop_name"
ADDRESS_TEMPLATE = "{bikeshop_name} ({city}, {state})"


def shops_with_city_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shops with ``location`` replaced by city and state columns."""
    return split_location(InputTables(spark, data_dir).bikeshops)


def shop_locations_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shops with city and state columns, keeping ``location`` for manual verification."""
    return split_location(InputTables(spark, data_dir).bikeshops, keep_source=True)


def served_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (city, state) pairs that have a shop."""
    return shops_with_city_and_state(spark, data_dir).select(LOCATION_PARTS).distinct()


def shop_address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format an address line for each shop, rendering missing values as NA."""
    shops = shops_with_city_and_state(spark, data_dir)
    return shops.select(
        "bikeshop_id", render_template(ADDRESS_TEMPLATE).alias("address_line")
    )


def shop_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's display name, falling back to its location if the name is null."""
    display_name = coalesce(NAME_COLUMN, "location").alias("display_name")
    return InputTables(spark, data_dir).bikeshops.select("bikeshop_id", display_name)


def shop_names_in_capitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert shop names to uppercase for printed statements."""
    uppercase_name = upper_case(col(NAME_COLUMN)).alias("printed_name")
    return InputTables(spark, data_dir).bikeshops.select(
        "bikeshop_id", NAME_COLUMN, uppercase_name
    )


def trimmed_shop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from shop names so that branches of a chain group together in reports."""
    trimmed_name = trim_text(col(NAME_COLUMN)).alias("trimmed_name")
    return InputTables(spark, data_dir).bikeshops.select(
        "bikeshop_id", NAME_COLUMN, trimmed_name
    )


def shop_name_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the distinct shop names in code point order."""
    return levels_sorted(InputTables(spark, data_dir).bikeshops, NAME_COLUMN)


def shop_name_levels_reversed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the distinct shop names in reverse order, for a top-to-bottom chart axis."""
    return reverse_levels(shop_name_levels(spark, data_dir))


def shop_name_levels_pinned(
    spark: SparkSession, data_dir: str, first: str = OTHER
) -> DataFrame:
    """Number the distinct shop names in code point order, with ``first`` moved to the front."""
    return move_level(shop_name_levels(spark, data_dir), NAME_COLUMN, first)


def shop_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each shop's state as ``state_code``."""
    shops = shops_with_city_and_state(spark, data_dir).select("bikeshop_id", "state")
    return add_level_codes(
        shops, levels_sorted(shops, "state"), "state", into="state_code"
    )
