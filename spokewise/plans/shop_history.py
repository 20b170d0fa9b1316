"""Customer spending over time. Customers are keyed by ID, so each branch is counted separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, regr_slope

from spokewise.functions.dates import month_index
from spokewise.functions.names import col
from spokewise.operators.series import add_period_change
from spokewise.operators.trends import fit_robust_trend
from spokewise.operators.windows import (
    first_value,
    add_lag,
    add_row_number,
    add_running_total,
)
from spokewise.plans.lines import drop_nulls, priced_lines, compute_line_values
from spokewise.plans.periods import monthly_sales, aggregate_yearly_sales
from spokewise.plans.results import result
from spokewise.sources.tables import InputTables

CUSTOMER_KEY = ["customer_id"]
TIME_ORDER = ["order_date", "row_id"]


def shop_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per customer with period change, first-month sales and running total."""
    order_by = ["year_month"]
    sales = monthly_sales(_read_dated_sales(spark, data_dir), *CUSTOMER_KEY)
    sales = add_period_change(sales, "sales", "year_month", CUSTOMER_KEY)
    sales = first_value(
        sales, "sales", order_by, CUSTOMER_KEY, into="first_sales", bounded=True
    )
    sales = add_running_total(
        sales, "sales", order_by, CUSTOMER_KEY, into="cumulative_sales", bounded=True
    )
    return result(sales)


def shop_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its customer's running spend and cumulative share of spend."""
    tables = InputTables(spark, data_dir)
    lines = compute_line_values(tables.orderlines, tables.bikes)
    lines = lines.select(*CUSTOMER_KEY, *TIME_ORDER, "line_value")
    output_cols = {"into": "running_spend", "share_into": "cum_pct"}
    spend = add_running_total(
        lines, "line_value", TIME_ORDER, CUSTOMER_KEY, **output_cols, skip_nulls=True
    )
    return result(
        spend, "row_id", "customer_id", "line_value", "running_spend", "cum_pct"
    )


def shop_sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares trend to each customer's yearly sales to identify growth or decline."""
    sales = col("sales").cast("double")
    year = col("year")
    slope = regr_slope(sales, year)
    return (
        aggregate_yearly_sales(_read_dated_sales(spark, data_dir), *CUSTOMER_KEY)
        .groupBy(CUSTOMER_KEY)
        .agg(
            count("*").alias("n_years"),
            F.max(year).alias("last_year"),
            slope.alias("slope"),
            (avg(sales) + slope * (F.max(year) - avg(year))).alias("fitted_last"),
        )
    )


def robust_sales_trend(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Fit a trend to each customer's monthly sales that is robust to outliers like bulk orders."""
    sales = monthly_sales(_read_dated_sales(spark, data_dir), *CUSTOMER_KEY)
    series = sales.withColumn("month", month_index(col("year_month")))
    trends = fit_robust_trend(series, "month", "sales", CUSTOMER_KEY).filter(
        col("n") >= min_months
    )
    return trends.select(
        *CUSTOMER_KEY, col("n").alias("n_months"), "slope", "intercept", "abs_error"
    )


def previous_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with the date of its customer's previous line for reorder analysis."""
    return add_lag(
        _read_orderlines(spark, data_dir),
        "order_date",
        TIME_ORDER,
        CUSTOMER_KEY,
        into="previous",
    )


def first_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its customer's first order date to identify repeat business."""
    return first_value(
        _read_orderlines(spark, data_dir),
        "order_date",
        TIME_ORDER,
        CUSTOMER_KEY,
        into="since",
    )


def entry_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's order lines in chronological order."""
    return add_row_number(_read_orderlines(spark, data_dir), TIME_ORDER, CUSTOMER_KEY)


def _read_orderlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).orderlines.select(
        "row_id", "customer_id", "order_date"
    )


def _read_dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    lines = drop_nulls(tables.orderlines, "customer_id", "order_date")
    return drop_nulls(priced_lines(lines, tables.bikes), "total_price")
