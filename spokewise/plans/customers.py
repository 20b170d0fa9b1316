"""Customer sales reports. Customers are grouped by exact name, so a chain counts as one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct, when

from spokewise.functions.labels import format_percent
from spokewise.functions.names import col
from spokewise.functions.numbers import ratio
from spokewise.functions.text import render_template
from spokewise.operators import levels
from spokewise.operators.aggregates import sum_by_group
from spokewise.operators.joins import join_group_summary, star_join
from spokewise.operators.labels import add_currency_labels, add_percent_labels
from spokewise.operators.lumping import lump_top_n, lump_totals
from spokewise.operators.ordering import Descending
from spokewise.operators.windows import (
    add_row_number,
    add_running_total,
    add_group_share,
)
from spokewise.plans.lines import (
    CATEGORY_PAIR,
    SHOP_KEY,
    aggregate_lines_by_customer,
    joined_lines,
    drop_nulls,
    priced_lines,
    join_shops,
)
from spokewise.plans.results import result
from spokewise.sources.tables import InputTables
from spokewise.storage.scratch import materialize

NAME = "bikeshop_name"
TOP_CUSTOMERS = 10
TOP_CUSTOMERS_PER_STATE = 5
# Label template for each customer in the top-customer chart.
CUSTOMER_LABEL = "Rank: {rank}\nRev {revenue_text} \ncum {cum_pct_txt}"


def rank_top_customers(lines: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Rank each group's top ``n`` customers by revenue with ties, then 'Other', then null names."""
    revenue = drop_nulls(lines, "total_price").withColumnRenamed(
        "total_price", "revenue"
    )
    lumped = materialize(lump_totals(revenue, NAME, "revenue", n, by))
    flagged = lumped.withColumn("nameless", col(NAME).isNull())
    order_by = ["nameless", "is_other", Descending("revenue"), NAME]
    ranked = add_running_total(
        flagged, "revenue", order_by, by, share_into="cum_pct", rank_into="position"
    )
    return ranked.withColumnRenamed("label_count", "name_count").drop("nameless")


def top_customer_chart(lines: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the overall top customers with their ranks and chart labels."""
    report = add_currency_labels(
        rank_top_customers(lines, n), "revenue", into="revenue_text"
    )
    report = add_percent_labels(report, "cum_pct", into="cum_pct_txt")
    return report.select(
        "position",
        NAME,
        "is_other",
        "revenue",
        "revenue_text",
        "cum_pct",
        "cum_pct_txt",
        when(~col("is_other"), col("position")).alias("rank"),
    ).withColumn("label_text", render_template(CUSTOMER_LABEL))


def purchase_heatmap(lines: DataFrame, *, with_known: bool = False) -> DataFrame:
    """Return each customer's units and share per category pair, with a label and heatmap row."""
    group_cols = [NAME, *CATEGORY_PAIR]
    units = materialize(
        sum_by_group(
            lines, {"total_qty": "quantity"}, group_cols, with_known=with_known
        )
    )
    totals = add_row_number(
        sum_by_group(units, {"name_qty": "total_qty"}, [NAME]), [Descending(NAME)]
    )
    share = ratio(col("total_qty"), col("name_qty"))
    return join_group_summary(units, totals, [NAME], skewed=True).select(
        *units.columns,
        share.alias("pct"),
        format_percent(share, 2).alias("pct_text"),
        when(col(NAME).isNotNull(), col("position")).alias("bikeshop_name_num"),
    )


def top_customers(
    spark: SparkSession, data_dir: str, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top customers and an 'Other' row, with cumulative share, rank and chart labels."""
    return result(top_customer_chart(_load_customer_spend(spark, data_dir), n))


def top_customers_by_state(
    spark: SparkSession, data_dir: str, n: int = TOP_CUSTOMERS_PER_STATE
) -> DataFrame:
    """Return the top customers in each state, grouping the rest as 'Other'."""
    report = rank_top_customers(
        drop_nulls(_load_customer_spend(spark, data_dir), NAME), n, ["state"]
    )
    return result(
        report,
        "state",
        "position",
        NAME,
        "is_other",
        "name_count",
        "revenue",
        "cum_pct",
    )


def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with cumulative shares to show revenue concentration."""
    order_by = [Descending("revenue"), NAME]
    revenue = _revenue_by_customer_name(spark, data_dir)
    ranked = add_running_total(
        revenue,
        "revenue",
        order_by,
        share_into="cum_pct",
        rank_into="rank",
        total_into="total",
    )
    shares = ranked.withColumn("share", ratio(col("revenue"), col("total")))
    return result(shares, NAME, "rank", "revenue", "share", "cum_pct")


def customer_revenue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's revenue with a dollar label."""
    revenue = materialize(_revenue_by_customer_name(spark, data_dir))
    return result(add_currency_labels(revenue, "revenue", into="revenue_text"))


def state_share_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's share of non-null revenue, labelled with enough precision to differ."""
    spend = drop_nulls(_load_customer_spend(spark, data_dir), "total_price")
    revenue = materialize(sum_by_group(spend, {"revenue": "total_price"}, ["state"]))
    return result(
        add_percent_labels(
            add_group_share(revenue, "revenue"), "share", into="share_text"
        )
    )


def lines_by_top_customer(
    spark: SparkSession, data_dir: str, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return lines with a non-null value, labelling customers outside the top ``n`` as 'Other'."""
    lines = drop_nulls(joined_lines(*InputTables(spark, data_dir).star), "total_price")
    spend = drop_nulls(_load_customer_spend(spark, data_dir), "total_price")
    customer_lines = lines.select("row_id", NAME, "total_price")
    return result(lump_top_n(customer_lines, NAME, "total_price", n, pooled=spend))


def purchase_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's share of units per category pair, for the purchase heatmap."""
    orderlines, bikes, bikeshops = InputTables(spark, data_dir).star
    lines = aggregate_lines_by_customer(
        priced_lines(orderlines, bikes), bikeshops, "quantity", CATEGORY_PAIR
    )
    return purchase_heatmap(lines)


def shop_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top primary category, its unit share and its lift over the market."""
    orderlines, bikes, bikeshops = InputTables(spark, data_dir).star
    category_cols = ["category_1"]
    purchases = drop_nulls(
        priced_lines(orderlines.filter("quantity > 0"), bikes), *category_cols
    )
    lines = drop_nulls(
        aggregate_lines_by_customer(purchases, bikeshops, "quantity", category_cols),
        NAME,
    )
    units = materialize(
        sum_by_group(lines, {"units": "quantity"}, [NAME, *category_cols])
    )

    top_categories = units.groupBy(NAME).agg(
        F.sum("units").alias("total_qty"),
        min_by("category_1", struct(-col("units"), "category_1")).alias("category_1"),
        ratio(F.max("units"), F.sum("units")).alias("share"),
    )
    market_shares = add_group_share(
        sum_by_group(units, {"units": "units"}, category_cols), "units", into="usual"
    )
    return join_group_summary(
        top_categories, materialize(market_shares), category_cols, skewed=True
    ).select(
        NAME,
        "total_qty",
        col("category_1").alias("preferred_category"),
        "share",
        ratio(col("share"), col("usual")).alias("lift"),
    )


def levels_by_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each order line's customer name as an integer, in order of first appearance."""
    tables = InputTables(spark, data_dir)
    orderlines = tables.orderlines.select("row_id", "customer_id")
    shops = tables.bikeshops
    # Encode the shop dimension instead of the lines, so the full fact table is joined only once.
    first_row_ids = orderlines.groupBy("customer_id").agg(
        F.min("row_id").alias("row_id")
    )
    name_levels = levels.levels_by_appearance(
        join_shops(first_row_ids, shops), NAME, ["row_id"]
    )
    encoded_shops = materialize(
        levels.add_level_codes(shops.select("bikeshop_id", NAME), name_levels, NAME)
    )
    return star_join(orderlines, (encoded_shops, SHOP_KEY)).drop("customer_id")


def _load_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    orderlines, bikes, bikeshops = InputTables(spark, data_dir).star
    return aggregate_lines_by_customer(
        priced_lines(orderlines, bikes), bikeshops, "total_price"
    )


def _revenue_by_customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    spend = drop_nulls(_load_customer_spend(spark, data_dir), NAME, "total_price")
    return sum_by_group(spend, {"revenue": "total_price"}, [NAME])
