"""Price lists, searches and column splits for the bike catalogue. Duplicate rows are preserved."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions import text
from spokewise.functions.names import col
from spokewise.operators import columns, filters, levels
from spokewise.operators.joins import join_group_summary
from spokewise.operators.ordering import Descending
from spokewise.operators.sorting import last_rows
from spokewise.operators.windows import add_row_number, top_rows
from spokewise.plans.lines import drop_nulls, split_description
from spokewise.plans.results import result
from spokewise.sources.tables import InputTables
from spokewise.storage.scratch import materialize

PRICE_DESC_ORDER = [Descending("price"), "bike_id", "model"]
MODEL_WORDS = 7
# Maps each flag column to its case-sensitive search pattern.
SEARCH_KEYWORDS = {"supersix": "Supersix", "black": "Black"}


def price_list(bikes: DataFrame) -> DataFrame:
    """Return models and prices with their ``position`` by descending price."""
    ranked = add_row_number(bikes.select("bike_id", "model", "price"), PRICE_DESC_ORDER)
    return ranked.select("position", "model", "price")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalogue as a price list, ranked by descending price."""
    return result(price_list(InputTables(spark, data_dir).bikes))


def head_rows(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Return the first ``n`` catalogue rows, in an order independent of storage layout."""
    bikes = InputTables(spark, data_dir).bikes
    return result(top_rows(bikes, n, bikes.columns), "position", *bikes.columns)


def slice_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` cheapest bikes with their positions in the price list."""
    bikes = drop_nulls(InputTables(spark, data_dir).bikes, "price")
    return result(
        last_rows(bikes, n, [*PRICE_DESC_ORDER, "description"]),
        "position",
        *bikes.columns,
    )


def filter_range(
    spark: SparkSession, data_dir: str, above: int = 5000, below: int = 10000
) -> DataFrame:
    """Return the price list for models priced strictly between ``above`` and ``below``."""
    bikes = InputTables(spark, data_dir).bikes
    return result(price_list(filters.filter_range(bikes, "price", above, below)))


def filter_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models priced above the catalogue mean."""
    bikes = InputTables(spark, data_dir).bikes
    return result(filters.filter_above_mean(bikes, "price"), "model", "price")


def filter_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "Supersix", above: int = 6000
) -> DataFrame:
    """Return the models above a price threshold whose name matches the regex ``pattern``."""
    condition = (col("price") > above) & col("model").rlike(pattern)
    return result(
        InputTables(spark, data_dir).bikes.filter(condition), "model", "price"
    )


def keyword_flags(
    spark: SparkSession, data_dir: str, keywords: Mapping[str, str] = SEARCH_KEYWORDS
) -> DataFrame:
    """Return each model name with a 0/1 flag per keyword."""
    models = InputTables(spark, data_dir).bikes.select("model")
    return columns.add_keyword_flags(models, col("model"), keywords)


def separate_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each description into two categories and a frame material, keeping the original."""
    descriptions = InputTables(spark, data_dir).bikes.select("description")
    return split_description(descriptions, keep_source=True)


def separate_ragged(
    spark: SparkSession, data_dir: str, num_words: int = MODEL_WORDS
) -> DataFrame:
    """Split each model name into a fixed number of word columns."""
    models = InputTables(spark, data_dir).bikes.select("bike_id", "model")
    output_cols = [f"model_{i}" for i in range(1, num_words + 1)]
    return columns.separate_column(models, "model", output_cols, " ", keep_source=True)


def replace_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the first occurrence of each bike's frame material from its model name."""
    bikes = split_description(InputTables(spark, data_dir).bikes)
    materials = bikes.select("frame_material").distinct()
    patterns = materials.withColumn(
        "pattern", text.first_match_pattern(col("frame_material"))
    )
    short_model = text.trim_text(text.replace_match(col("model"), col("pattern")))
    joined = join_group_summary(
        bikes, materialize(patterns), ["frame_material"], skewed=True
    )
    return joined.select(
        "bike_id", "model", "frame_material", short_model.alias("short_model")
    )


def models_and_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model name and price of every catalogue row."""
    return result(
        columns.select_columns(InputTables(spark, data_dir).bikes, "model", "price")
    )


def catalogue_as_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the catalogue columns to match the names used in the order data."""
    column_mapping = {
        "bike_id": "product_id",
        "model": "product_name",
        "price": "unit_price",
    }
    return result(
        columns.rename_columns(InputTables(spark, data_dir).bikes, column_mapping)
    )


def distinct_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with exact duplicate rows removed."""
    return result(InputTables(spark, data_dir).bikes.distinct())


def numbered_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each model name ends in a single-digit edition number."""
    is_numbered = col("model").rlike(r" [0-9]\z").alias("is_numbered")
    return InputTables(spark, data_dir).bikes.select("bike_id", "model", is_numbered)


def model_search_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model name with a lowercase key for case-insensitive search."""
    search_key = text.lower_case(col("model")).alias("search_key")
    return InputTables(spark, data_dir).bikes.select("bike_id", "model", search_key)


def catalogue_by_price_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the catalogue by the median price of each secondary category, in descending order."""
    bikes = split_description(InputTables(spark, data_dir).bikes)
    bikes = bikes.select("category_2", "bike_id", "model", "price")
    category_levels = levels.levels_by_measure(bikes, "category_2", "price")
    return result(
        levels.sort_by_level(
            bikes, category_levels, "category_2", PRICE_DESC_ORDER, descending=True
        )
    )
