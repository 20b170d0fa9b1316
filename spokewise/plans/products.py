"""Sales by product, model and product family."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from spokewise.operators import levels
from spokewise.operators.aggregates import sum_by_group
from spokewise.operators.ordering import Descending
from spokewise.operators.windows import add_row_number, add_running_total
from spokewise.plans.lines import drop_nulls, priced_lines, aggregate_lines_by_product
from spokewise.plans.product_names import ORIGINAL_RULES, with_model_base
from spokewise.plans.results import result
from spokewise.sources.tables import InputTables


def model_base_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model count, units and revenue per product family, ranked by descending revenue."""
    tables = InputTables(spark, data_dir)
    lines = drop_nulls(
        aggregate_lines_by_product(tables.orderlines, tables.bikes), "total_price"
    )
    family_totals = (
        with_model_base(lines, ORIGINAL_RULES.base_rules)
        .groupBy("model_base")
        .agg(
            count_distinct("model").alias("model_count"),
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("revenue"),
        )
    )
    ranked = add_row_number(
        family_totals, [Descending("revenue"), "model_base"], into="rank"
    )
    return result(ranked, "rank", *family_totals.columns)


def levels_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sold models by median line value, in both ascending and descending order."""
    tables = InputTables(spark, data_dir)
    lines = priced_lines(tables.orderlines, tables.bikes)
    model_levels = levels.levels_by_measure(lines, "model", "total_price", ["row_id"])
    with_reversed_level = levels.reverse_levels(model_levels, into="reversed_level")
    return result(with_reversed_level.withColumnRenamed("median", "median_value"))


def product_running_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its product's running total of units sold, ignoring nulls."""
    order_by = ["order_date", "row_id"]
    lines = InputTables(spark, data_dir).orderlines.select(
        "product_id", *order_by, "quantity"
    )
    return add_running_total(
        lines, "quantity", order_by, ["product_id"], into="units_sold", skip_nulls=True
    )


def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by units sold, ignoring nulls, and add the cumulative share of all units."""
    lines = drop_nulls(
        InputTables(spark, data_dir).orderlines, "product_id", "quantity"
    )
    units = sum_by_group(lines, {"units": "quantity"}, ["product_id"])
    order_by = [Descending("units"), "product_id"]
    return add_running_total(
        units, "units", order_by, share_into="cum_pct", rank_into="rank"
    )
