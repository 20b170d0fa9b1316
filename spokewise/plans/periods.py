"""Sales over time. Empty periods are omitted; undated lines form a null period that sorts last."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions.aggregates import total
from spokewise.functions.dates import (
    ceiling_date,
    floor_date,
    month_label,
    month_number,
    year,
)
from spokewise.functions.labels import format_currency
from spokewise.functions.names import col
from spokewise.operators.aggregates import sum_by_group
from spokewise.operators.labels import add_currency_labels, add_percent_labels
from spokewise.operators.series import add_period_change
from spokewise.operators.trends import fit_linear_trend
from spokewise.operators.windows import first_value, add_running_total
from spokewise.plans.lines import drop_nulls, priced_lines
from spokewise.plans.results import result
from spokewise.sources.tables import InputTables

SALES = {"sales": "total_price"}


def aggregate_yearly_sales(
    lines: DataFrame, *by: str, with_known: bool = False
) -> DataFrame:
    """Sum sales by group and ``year``."""
    lines_with_year = lines.withColumn("year", year(col("order_date")))
    return sum_by_group(lines_with_year, SALES, [*by, "year"], with_known=with_known)


def monthly_sales(lines: DataFrame, *by: str, with_known: bool = False) -> DataFrame:
    """Sum sales by group and ``year_month``, the first day of the month."""
    lines_with_month = lines.withColumn("year_month", floor_date(col("order_date")))
    return sum_by_group(
        lines_with_month, SALES, [*by, "year_month"], with_known=with_known
    )


def add_sales_change(sales: DataFrame, period_col: str) -> DataFrame:
    """Add the period-over-period change to a single sales series, as amount, ratio and label."""
    changes = add_period_change(sales, "sales", period_col)
    return add_percent_labels(
        changes, "pct_diff_1", into="pct_diff_1_chr", bounded=True
    )


def add_sales_trend(yearly_sales: DataFrame) -> DataFrame:
    """Add a least-squares trend to yearly sales, dropping rows with a null year or sales."""
    return fit_linear_trend(
        drop_nulls(yearly_sales, "year", "sales"), "year", "sales", bounded=True
    )


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per calendar year."""
    return result(aggregate_yearly_sales(_load_priced_lines(spark, data_dir)))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per month, keyed by the first day of the month."""
    return result(monthly_sales(_load_priced_lines(spark, data_dir)))


def sales_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per year and month name, as both null-propagating and null-skipping sums."""
    start = col("start")
    monthly_totals = (
        _load_priced_lines(spark, data_dir)
        .groupBy(floor_date(col("order_date")).alias("start"))
        .agg(
            total(col("total_price")).alias("sales"),
            total(col("total_price"), skip_nulls=True).alias("known_sales"),
        )
        .withColumns(
            {
                "year": year(start),
                "month": month_label(start),
                "month_number": month_number(start),
            }
        )
    )
    return result(
        monthly_totals, "year", "month", "month_number", "sales", "known_sales"
    )


def monthly_sales_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with the change from the previous observed month."""
    return result(
        add_sales_change(
            monthly_sales(_load_priced_lines(spark, data_dir)), "year_month"
        )
    )


def yearly_sales_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales with the change from the previous observed year."""
    return result(
        add_sales_change(
            aggregate_yearly_sales(_load_priced_lines(spark, data_dir)), "year"
        )
    )


def quarterly_category_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null sales per primary category and quarter, with quarter-over-quarter change."""
    lines = drop_nulls(_load_priced_lines(spark, data_dir), "order_date", "total_price")
    lines_with_quarter = lines.withColumn(
        "quarter", floor_date(col("order_date"), "quarter")
    )
    sales = sum_by_group(lines_with_quarter, SALES, ["category_1", "quarter"])
    return result(add_period_change(sales, "sales", "quarter", ["category_1"]))


def yearly_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales with the first year's sales and the running total."""
    sales = aggregate_yearly_sales(_load_priced_lines(spark, data_dir))
    sales = first_value(sales, "sales", ["year"], into="first_sales", bounded=True)
    return result(
        add_running_total(
            sales, "sales", ["year"], into="cumulative_sales", bounded=True
        )
    )


def yearly_revenue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per year with a chart label in millions of dollars."""
    revenue = aggregate_yearly_sales(
        _load_priced_lines(spark, data_dir)
    ).withColumnRenamed("sales", "revenue")
    return result(
        add_currency_labels(
            revenue, "revenue", into="label", scale=1e-6, suffix="M", bounded=True
        )
    )


def monthly_sales_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per month with an axis label in thousands of dollars."""
    label = format_currency(col("sales"), 1, scale=1e-3, suffix="K")
    return result(
        monthly_sales(_load_priced_lines(spark, data_dir)).withColumn("label", label)
    )


def yearly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to yearly sales and return it with each year's fitted value."""
    return result(
        add_sales_trend(aggregate_yearly_sales(_load_priced_lines(spark, data_dir)))
    )


def category_sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each primary category's yearly sales, ignoring nulls."""
    lines = drop_nulls(_load_priced_lines(spark, data_dir), "order_date", "total_price")
    sales = aggregate_yearly_sales(lines, "category_1")
    return result(
        fit_linear_trend(sales, "year", "sales", ["category_1"], bounded=True)
    )


def order_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year of each order line."""
    lines = InputTables(spark, data_dir).orderlines
    return lines.select("row_id", "order_date", year(col("order_date")).alias("year"))


def order_month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start dates of each order line's billing month and the following month."""
    return InputTables(spark, data_dir).orderlines.select(
        "row_id",
        floor_date(col("order_date")).alias("month_start"),
        ceiling_date(col("order_date")).alias("next_month_start"),
    )


def units_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum non-null quantities by calendar month across all years, to show seasonality."""
    date = col("order_date")
    month_cols = {"month_number": month_number(date), "month": month_label(date)}
    lines = InputTables(spark, data_dir).orderlines.withColumns(month_cols)
    return sum_by_group(lines, {"units": "quantity"}, list(month_cols), skip_nulls=True)


def _load_priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced_lines(*InputTables(spark, data_dir).star)
