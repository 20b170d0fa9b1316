"""Total revenue and revenue by product category.

``revenue`` is null if any contributing line value is null; ``known_revenue`` ignores nulls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from spokewise.functions.aggregates import mean, missing, total
from spokewise.functions.dates import year
from spokewise.functions.names import col
from spokewise.functions.numbers import ratio
from spokewise.operators import windows
from spokewise.operators.aggregates import distinct_values, summarize, sum_by_group
from spokewise.operators.columns import rename_columns
from spokewise.operators.labels import add_currency_labels
from spokewise.operators.levels import levels_in_order
from spokewise.operators.ordering import Descending
from spokewise.operators.sorting import sort_rows
from spokewise.plans.lines import (
    CATEGORY_PAIR,
    DESCRIPTION_PARTS,
    drop_nulls,
    ordered_bikes,
    priced_lines,
    aggregate_lines_by_product,
)
from spokewise.plans.results import result
from spokewise.sources.tables import InputTables
from spokewise.storage.scratch import materialize

MEASURES = ("quantity", "price", "total_price")


def revenue_ranking(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum revenue per group and add ``position``, the rank by descending revenue."""
    revenue = lines.groupBy(*by).agg(
        total(col("total_price")).alias("revenue"),
        total(col("total_price"), skip_nulls=True).alias("known_revenue"),
    )
    return windows.add_row_number(materialize(revenue), [Descending("revenue"), *by])


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue and mean line value, both propagating and ignoring nulls."""
    line_value = col("total_price")
    summary = priced_lines(*InputTables(spark, data_dir).star).agg(
        count("*").alias("line_count"),
        missing(line_value).alias("missing_lines"),
        total(line_value).alias("revenue"),
        mean(line_value).alias("mean_value"),
        total(line_value, skip_nulls=True).alias("known_revenue"),
        mean(line_value, skip_nulls=True).alias("known_mean"),
    )
    return result(summary)


def mean_line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean quantity, unit price and value across order lines, ignoring nulls."""
    means = [
        mean(col(name), skip_nulls=True).alias(f"mean_{name}") for name in MEASURES
    ]
    return priced_lines(*InputTables(spark, data_dir).star).agg(*means)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank primary categories by descending revenue."""
    lines = aggregate_lines_by_product(*InputTables(spark, data_dir).star)
    return result(revenue_ranking(lines, ["category_1"]))


def revenue_by_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (primary category, secondary category, frame material) groups by descending revenue."""
    lines = aggregate_lines_by_product(*InputTables(spark, data_dir).star)
    return result(revenue_ranking(lines, DESCRIPTION_PARTS))


def ranked_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per secondary category, with a ``level`` column for bar chart ordering."""
    lines = aggregate_lines_by_product(*InputTables(spark, data_dir).star)
    revenue = materialize(
        sum_by_group(lines, {"revenue": "total_price"}, ["category_2"])
    )
    return result(levels_in_order(revenue, "category_2", [Descending("revenue")]))


def category_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales per primary category, largest first, with display headers and dollar labels."""
    lines = aggregate_lines_by_product(*InputTables(spark, data_dir).star)
    sales = materialize(sum_by_group(lines, {"sales": "total_price"}, ["category_1"]))
    report = sort_rows(
        add_currency_labels(sales, "sales", into="label"), [Descending("sales")]
    )
    headers = {"category_1": "Primary Category", "sales": "Sales", "label": "Sales1"}
    return result(rename_columns(report, headers))


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct primary and secondary categories and frame materials of ordered bikes."""
    tables = InputTables(spark, data_dir)
    return distinct_values(
        ordered_bikes(tables.orderlines, tables.bikes), DESCRIPTION_PARTS
    )


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (primary, secondary) category pairs of ordered bikes."""
    tables = InputTables(spark, data_dir)
    return (
        ordered_bikes(tables.orderlines, tables.bikes).select(CATEGORY_PAIR).distinct()
    )


def summarize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean, min and max of each measure per primary category."""
    return summarize(
        priced_lines(*InputTables(spark, data_dir).star), MEASURES, ["category_1"]
    )


def category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each secondary category's share of yearly sales and growth since its first year."""
    by = ["category_2"]
    shares = windows.add_group_share(
        _yearly_category_sales(spark, data_dir), "sales", ["year"]
    )
    shares = windows.add_lag(
        shares, "share", ["year"], by, into="previous_share", bounded=True
    )
    shares = windows.first_value(
        shares, "sales", ["year"], by, into="first_sales", bounded=True
    )
    indexed = shares.withColumn("sales_index", ratio(col("sales"), col("first_sales")))
    return result(indexed.drop("first_sales"))


def mask_last_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank secondary categories per year, setting the last rank to null for a catch-all group."""
    sales = _yearly_category_sales(spark, data_dir).withColumnRenamed(
        "sales", "revenue"
    )
    sales = sales.withColumn("unnamed", col("category_2").isNull())
    ranked = windows.add_row_number(
        sales, ["unnamed", Descending("revenue"), "category_2"], ["year"]
    )
    masked = windows.mask_last_rank(ranked, "position", ["year"])
    return result(masked, "year", "position", "category_2", "revenue", "rank")


def _yearly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    lines = drop_nulls(
        priced_lines(tables.orderlines, tables.bikes), "order_date", "total_price"
    )
    with_year = lines.withColumn("year", year(col("order_date")))
    return materialize(
        sum_by_group(with_year, {"sales": "total_price"}, ["year", "category_2"])
    )
