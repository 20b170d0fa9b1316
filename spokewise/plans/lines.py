"""Base DataFrames for the analyses: order lines joined to the bike and shop dimensions.

The inputs are maintained manually, so the joins are null-safe left joins: unmatched lines are kept
with nulls, null keys match each other, and duplicate dimension keys duplicate the line.

Both dimensions grow with the business and are never assumed to fit in memory.
Reports that only need sums should use the pre-aggregated variants, which reduce rows before a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from spokewise.functions.aggregates import total
from spokewise.functions.dates import year
from spokewise.functions.names import col
from spokewise.operators.aggregates import pre_aggregate
from spokewise.operators.columns import separate_column
from spokewise.operators.joins import fact_join, left_join, matching_rows, star_join
from spokewise.operators.sizing import fits_broadcast
from spokewise.storage.scratch import materialize

DESCRIPTION_SEPARATOR = " - "
DESCRIPTION_PARTS = ["category_1", "category_2", "frame_material"]
LOCATION_SEPARATOR = ", "
LOCATION_PARTS = ["city", "state"]
CATEGORY_PAIR = DESCRIPTION_PARTS[:2]

BIKE_KEY = {"product_id": "bike_id"}
SHOP_KEY = {"customer_id": "bikeshop_id"}
WIDE_COLUMNS = [
    "order_date",
    "order_id",
    "customer_id",
    "product_id",
    "order_line",
    "quantity",
    "price",
    "total_price",
    "model",
    *DESCRIPTION_PARTS,
    "bikeshop_name",
    *LOCATION_PARTS,
]


def split_description(bikes: DataFrame, *, keep_source: bool = False) -> DataFrame:
    """Split ``description`` into two categories and a frame material."""
    return separate_column(
        bikes,
        "description",
        DESCRIPTION_PARTS,
        DESCRIPTION_SEPARATOR,
        keep_source=keep_source,
    )


def split_location(bikeshops: DataFrame, *, keep_source: bool = False) -> DataFrame:
    """Split ``location`` into city and state."""
    return separate_column(
        bikeshops,
        "location",
        LOCATION_PARTS,
        LOCATION_SEPARATOR,
        keep_source=keep_source,
    )


def with_total_price(lines: DataFrame) -> DataFrame:
    """Add price x quantity, exact to the cent for any quantity and null if either input is null."""
    return lines.withColumn("total_price", col("price") * col("quantity"))


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(" and ".join(f"`{name}` is not null" for name in columns))


def join_bikes(df: DataFrame, bikes: DataFrame) -> DataFrame:
    """Left join the bike catalogue on ``product_id``, with the description split."""
    return left_join(df, split_description(bikes), BIKE_KEY, right_repeats=True)


def join_shops(df: DataFrame, bikeshops: DataFrame) -> DataFrame:
    """Left join the shops on ``customer_id``, with the location split."""
    return left_join(df, split_location(bikeshops), SHOP_KEY, right_repeats=True)


def joined_lines(
    orderlines: DataFrame, bikes: DataFrame, bikeshops: DataFrame
) -> DataFrame:
    """Join order lines to bikes and shops, keeping all columns and adding ``total_price``."""
    dimensions = (split_description(bikes), BIKE_KEY), (
        split_location(bikeshops),
        SHOP_KEY,
    )
    return with_total_price(star_join(orderlines, *dimensions))


def build_wide_table(
    orderlines: DataFrame, bikes: DataFrame, bikeshops: DataFrame
) -> DataFrame:
    """Build the denormalized order-line table, from which every sales report can be derived."""
    return joined_lines(orderlines, bikes, bikeshops).select(WIDE_COLUMNS)


def priced_lines(
    orderlines: DataFrame, bikes: DataFrame, bikeshops: DataFrame | None = None
) -> DataFrame:
    """Join order lines to bikes and add ``total_price``.

    With ``bikeshops``, duplicate shop ids fan out lines as in the wide table, adding no columns.
    """
    lines = _apply_shop_fanout(orderlines, bikeshops)
    return with_total_price(
        fact_join(lines, split_description(bikes), BIKE_KEY, like=orderlines)
    )


def aggregate_lines_by_product(
    orderlines: DataFrame, bikes: DataFrame, bikeshops: DataFrame | None = None
) -> DataFrame:
    """Return :func:`priced_lines` pre-aggregated by product, for sums by category or model."""
    aggregated = pre_aggregate(
        _apply_shop_fanout(orderlines, bikeshops), "quantity", ["product_id"]
    )
    return with_total_price(join_bikes(aggregated, bikes))


def count_lines_by_product_quantity(
    orderlines: DataFrame, bikes: DataFrame, bikeshops: DataFrame
) -> DataFrame:
    """Return :func:`priced_lines` per product and quantity with a ``count``, for quantiles."""
    line_counts = (
        _apply_shop_fanout(orderlines, bikeshops)
        .groupBy("product_id", "quantity")
        .count()
    )
    return with_total_price(join_bikes(line_counts, bikes))


def aggregate_lines_by_customer(
    lines: DataFrame, bikeshops: DataFrame, measure: str, by: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate priced lines by customer and ``by``, then join the shops, for sums by shop."""
    return join_shops(pre_aggregate(lines, measure, ["customer_id", *by]), bikeshops)


def compute_line_values(orderlines: DataFrame, bikes: DataFrame) -> DataFrame:
    """Return one row per line, with ``line_value`` summed over matching bikes, or 0 if null."""
    prices = bikes.groupBy("bike_id").agg(F.sum("price").alias("price"))
    value = coalesce(col("price") * col("quantity"), lit(0))
    joined = left_join(orderlines, prices, BIKE_KEY, hot_keys_in=orderlines)
    return joined.withColumn("line_value", value).drop("price")


def compute_order_values(orderlines: DataFrame, bikes: DataFrame) -> DataFrame:
    """Return the year, total quantity and ``order_value`` of orders with no null line values."""
    lines = priced_lines(drop_nulls(orderlines, "order_id"), bikes)
    orders = lines.groupBy("order_id").agg(
        year(F.min("order_date")).alias("year"),
        F.sum("quantity").alias("total_quantity"),
        total(col("total_price")).alias("order_value"),
    )
    return drop_nulls(orders, "order_value")


def ordered_bikes(orderlines: DataFrame, bikes: DataFrame) -> DataFrame:
    """Return the catalogue rows of ordered products, each with its line's ``first_row_id``.

    Products missing from the catalogue have null catalogue columns.
    """
    products = orderlines.groupBy("product_id").agg(
        F.min("row_id").alias("first_row_id")
    )
    return join_bikes(products, bikes)


def _apply_shop_fanout(orderlines: DataFrame, bikeshops: DataFrame | None) -> DataFrame:
    """Duplicate lines to match the fan-out of a join to the shops.

    Only duplicate shop ids affect the result. They are usually few enough to broadcast even when
    the full shop table is too large, which avoids shuffling the order lines.
    """
    if bikeshops is None:
        return orderlines
    shop_ids = bikeshops.select("bikeshop_id")
    if not fits_broadcast(shop_ids):
        duplicate_ids = shop_ids.groupBy("bikeshop_id").count().filter(col("count") > 1)
        shop_ids = materialize(matching_rows(shop_ids, duplicate_ids, ["bikeshop_id"]))
    return left_join(
        orderlines, shop_ids, SHOP_KEY, hot_keys_in=orderlines, right_repeats=True
    )
