"""Streaming sales tables maintained incrementally from order lines, regardless of arrival order.

Each plan processes all available order lines and returns its table. Rerunning it with the same
``output_dir`` processes only new data. To run a plan continuously, pass its micro-batch function to
:func:`spokewise.streaming.runner.start`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from spokewise.functions.aggregates import missing, total
from spokewise.functions.dates import floor_date, year
from spokewise.functions.names import col
from spokewise.functions.numbers import ratio
from spokewise.operators.aggregates import add_up, sum_by_group
from spokewise.operators.joins import join_group_summary
from spokewise.operators.ordering import Descending, ordered_window
from spokewise.operators.skew import detect_hot_keys
from spokewise.operators.windows import add_group_share
from spokewise.plans.customers import NAME, TOP_CUSTOMERS
from spokewise.plans.lines import (
    CATEGORY_PAIR,
    WIDE_COLUMNS,
    aggregate_lines_by_customer,
    joined_lines,
    drop_nulls,
    priced_lines,
    compute_line_values,
)
from spokewise.plans.results import result
from spokewise.plans.upkeep import CURRENT_LINES, LINE_KEY, latest_entries
from spokewise.plans.wide import WIDE, YEAR_PARTITION, with_year_partition
from spokewise.sources.tables import InputTables
from spokewise.storage.merge import KeyedTable
from spokewise.storage.scratch import materialize
from spokewise.storage.store import Transaction, TableStore
from spokewise.streaming.runner import ApplyBatch, process_available, read_table_stream

ORDER_TOTALS = KeyedTable("order_totals", ["order_id"])
CUSTOMER_YEARS = KeyedTable("customer_years", ["year", NAME])
CUSTOMER_MIX = KeyedTable("customer_mix", ["customer_id"], skewed=True)
CATEGORY_MONTHS = "category_months"
LEADERBOARD = "leaderboard"


def append_wide_lines(
    change: Transaction, batch: DataFrame, bikes: DataFrame, bikeshops: DataFrame
) -> None:
    """Join a micro-batch to the dimension tables and append it to the wide table."""
    wide_df = joined_lines(batch, bikes, bikeshops).select("row_id", *WIDE_COLUMNS)
    change.append(WIDE, with_year_partition(wide_df), [YEAR_PARTITION])


def update_category_months(
    change: Transaction, batch: DataFrame, bikes: DataFrame
) -> None:
    """Merge a micro-batch into the totals by month and primary category."""
    monthly_df = (
        priced_lines(batch, bikes)
        .groupBy(floor_date(col("order_date")).alias("year_month"), "category_1")
        .agg(
            count("*").alias("line_count"),
            missing(col("total_price")).alias("missing_lines"),
            total(col("total_price"), skip_nulls=True).alias("known_sales"),
        )
    )
    if CATEGORY_MONTHS in change:
        monthly_df = monthly_df.unionByName(change.read(CATEGORY_MONTHS))
    change.replace(CATEGORY_MONTHS, add_up(monthly_df, ["year_month", "category_1"]))


def update_order_totals(
    change: Transaction, batch: DataFrame, bikes: DataFrame
) -> None:
    """Upsert a micro-batch into the current lines and apply the deltas to the order totals."""
    valid_df = drop_nulls(batch, *LINE_KEY)
    updates_df = compute_line_values(valid_df, bikes).select(
        *LINE_KEY, "row_id", "quantity", "line_value"
    )
    (hot_order_keys,) = detect_hot_keys(valid_df, [col("order_id")])

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        # Co-locating an order's lines improves compression and allows pre-shuffle aggregation.
        return latest_entries(df if hot_order_keys else df.repartition("order_id"))

    merge_result = CURRENT_LINES.merge(change, updates_df, deduplicate_lines)

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "order_id",
            lit(sign).alias("line_count"),
            (col("quantity") * sign).alias("total_quantity"),
            (col("line_value") * sign).alias("total_price"),
        )

    deltas_df = compute_deltas(merge_result.after, 1).union(
        compute_deltas(merge_result.before, -1)
    )
    ORDER_TOTALS.merge(change, deltas_df, partial(add_up, by=ORDER_TOTALS.key))


def update_leaderboard(
    change: Transaction,
    batch: DataFrame,
    bikes: DataFrame,
    bikeshops: DataFrame,
    n: int = TOP_CUSTOMERS,
) -> None:
    """Update yearly revenue by customer name and publish each year's top ``n``, including ties.

    Totals are stored for all names because returns can drop a top customer below an unranked one.
    """
    sales_df = drop_nulls(
        priced_lines(drop_nulls(batch, "order_date"), bikes), "total_price"
    )
    sales_df = sales_df.withColumn("year", year(col("order_date")))
    spend_df = drop_nulls(
        aggregate_lines_by_customer(sales_df, bikeshops, "total_price", ["year"]), NAME
    )
    spend_df = materialize(
        spend_df.select("year", NAME, col("total_price").alias("revenue"))
    )
    CUSTOMER_YEARS.merge(change, spend_df, partial(add_up, by=CUSTOMER_YEARS.key))

    revenue_df = change.read(CUSTOMER_YEARS.name)
    # Spark also applies the rank filter before the shuffle, so no task gets all rows for a year.
    rank = F.rank().over(ordered_window([Descending("revenue")], ["year"]))
    top_customers_df = revenue_df.withColumn("rank", rank).filter(col("rank") <= n)
    yearly_totals_df = revenue_df.groupBy("year").agg(
        F.sum("revenue").alias("year_revenue")
    )
    leaderboard_df = join_group_summary(
        top_customers_df, yearly_totals_df, ["year"]
    ).select(
        "year",
        NAME,
        col("rank").cast("long"),
        "revenue",
        ratio(col("revenue"), col("year_revenue")).alias("share"),
    )
    change.replace(LEADERBOARD, leaderboard_df)


def update_customer_mix(
    change: Transaction, batch: DataFrame, bikes: DataFrame
) -> None:
    """Merge a micro-batch into quantities by customer and category pair, and recompute shares."""
    group_keys = ["customer_id", *CATEGORY_PAIR]

    def recompute_shares(df: DataFrame) -> DataFrame:
        quantities_df = add_up(df.select(*group_keys, "total_qty"), group_keys)
        return add_group_share(quantities_df, "total_qty", ["customer_id"], into="pct")

    lines_df = priced_lines(drop_nulls(batch, "customer_id", "quantity"), bikes)
    CUSTOMER_MIX.merge(
        change,
        materialize(sum_by_group(lines_df, {"total_qty": "quantity"}, group_keys)),
        recompute_shares,
    )


def stream_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new order lines to the persisted wide table."""
    tables = InputTables(spark, data_dir)
    apply_batch = partial(
        append_wide_lines, bikes=tables.bikes, bikeshops=tables.bikeshops
    )
    return result(
        _run_orderlines_stream(tables, output_dir, apply_batch, WIDE).drop(
            YEAR_PARTITION
        )
    )


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly sales by primary category, including late-arriving lines."""
    tables = InputTables(spark, data_dir)
    apply_batch = partial(update_category_months, bikes=tables.bikes)
    return result(
        _run_orderlines_stream(tables, output_dir, apply_batch, CATEGORY_MONTHS)
    )


def stream_order_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update order quantity and value, handling new, duplicate and amended lines."""
    tables = InputTables(spark, data_dir)
    apply_batch = partial(update_order_totals, bikes=tables.bikes)
    return result(
        _run_orderlines_stream(tables, output_dir, apply_batch, ORDER_TOTALS.name)
    )


def stream_top_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the leaderboard of each year's top ten customers by revenue."""
    tables = InputTables(spark, data_dir)
    apply_batch = partial(
        update_leaderboard, bikes=tables.bikes, bikeshops=tables.bikeshops
    )
    return result(_run_orderlines_stream(tables, output_dir, apply_batch, LEADERBOARD))


def stream_purchase_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's quantity and share by category pair."""
    tables = InputTables(spark, data_dir)
    apply_batch = partial(update_customer_mix, bikes=tables.bikes)
    return _run_orderlines_stream(tables, output_dir, apply_batch, CUSTOMER_MIX.name)


def _run_orderlines_stream(
    tables: InputTables, output_dir: str | None, apply_batch: ApplyBatch, name: str
) -> DataFrame:
    """Process all available order lines with ``apply_batch`` and return the table ``name``."""
    store = TableStore(tables.spark, output_dir, job=f"the stream into {name}")
    process_available(
        read_table_stream(tables, "orderlines", store), store, apply_batch
    )
    return store.read(name)
