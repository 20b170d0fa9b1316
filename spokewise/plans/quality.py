"""Data quality checks to catch errors in manually maintained inputs before they affect reports."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    lit,
    size,
    split,
    struct,
    when,
)

from spokewise.functions.aggregates import total
from spokewise.functions.names import col
from spokewise.operators.joins import left_join, star_join
from spokewise.plans.catalogue import MODEL_WORDS
from spokewise.plans.lines import (
    BIKE_KEY,
    DESCRIPTION_PARTS,
    DESCRIPTION_SEPARATOR,
    LOCATION_PARTS,
    LOCATION_SEPARATOR,
    SHOP_KEY,
)
from spokewise.sources.tables import InputTables
from spokewise.storage.store import TableStore


def audit(orderlines: DataFrame, bikes: DataFrame, bikeshops: DataFrame) -> DataFrame:
    """Return one row per data quality check, with counts of checked and failing rows."""
    bike_checks = {
        "null_bike_id": col("bike_id").isNull(),
        "null_price": col("price").isNull(),
        "bad_description": _has_wrong_part_count(
            "description", DESCRIPTION_SEPARATOR, DESCRIPTION_PARTS
        ),
        "long_model": size(split("model", " ")) > MODEL_WORDS,
    }
    shop_checks = {
        "null_shop_id": col("bikeshop_id").isNull(),
        "bad_location": _has_wrong_part_count(
            "location", LOCATION_SEPARATOR, LOCATION_PARTS
        ),
    }
    check_results = [
        _run_row_checks(orderlines, {"null_field": _any_null(orderlines.columns)}),
        _check_foreign_keys("unknown_product", orderlines, bikes, BIKE_KEY),
        _check_foreign_keys("unknown_customer", orderlines, bikeshops, SHOP_KEY),
        _check_duplicate_keys("repeated_line", orderlines, ["order_id", "order_line"]),
        _run_row_checks(bikes, bike_checks),
        _check_duplicate_keys("repeated_bike_id", bikes, ["bike_id"]),
        _run_row_checks(bikeshops, shop_checks),
        _check_duplicate_keys("repeated_shop_id", bikeshops, ["bikeshop_id"]),
    ]
    return reduce(DataFrame.union, check_results).toDF(
        "check_name", "checked_rows", "failing_rows"
    )


def with_rejection_reason(
    orderlines: DataFrame, bikes: DataFrame, bikeshops: DataFrame
) -> DataFrame:
    """Add ``reason``, the first null, join or price check an order line fails, or null if valid."""
    product_counts = bikes.groupBy("bike_id").agg(
        count("*").alias("bike_rows"), count("price").alias("prices")
    )
    shop_counts = bikeshops.groupBy("bikeshop_id").agg(count("*").alias("shop_rows"))
    reason = (
        when(_any_null(orderlines.columns), "missing_field")
        .when(col("bike_rows").isNull(), "unknown_product")
        .when(col("shop_rows").isNull(), "unknown_customer")
        .when(col("bike_rows") > 1, "ambiguous_product")
        .when(col("shop_rows") > 1, "ambiguous_customer")
        .when(col("prices") == 0, "no_price")
    )
    joined = star_join(orderlines, (product_counts, BIKE_KEY), (shop_counts, SHOP_KEY))
    return joined.select(*orderlines.columns, reason.alias("reason"))


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input errors that would cause missing values, join fan-out or bad column splits."""
    return audit(*InputTables(spark, data_dir).star)


def quarantine_orderlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order line to ``accepted`` or ``quarantined`` and return the quarantined rows."""
    tables = InputTables(spark, data_dir)
    checked_lines = with_rejection_reason(*tables.star)
    target_table = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    output_columns = {
        "accepted": tables.orderlines.columns,
        "quarantined": checked_lines.columns,
    }
    store = TableStore(spark, output_dir)
    with store.change() as transaction:
        transaction.split("screened", checked_lines, target_table, output_columns)
    quarantined = store.read("quarantined")
    return quarantined.select(
        "row_id", "order_id", "customer_id", "product_id", "reason"
    )


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda acc, name: acc | col(name).isNull(), columns, lit(False))


def _has_wrong_part_count(column: str, separator: str, parts: Sequence[str]) -> Column:
    return ~size(split(column, separator)).eqNullSafe(len(parts))


def _run_row_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    check_results = [
        struct(lit(name), count("*"), count_if(is_invalid))
        for name, is_invalid in checks.items()
    ]
    return df.agg(array(*check_results).alias("findings")).select(inline("findings"))


def _check_duplicate_keys(
    name: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    duplicate_count = when(~_any_null(key_cols), col("count") - 1)
    return _summarize_key_check(name, df.groupBy(*key_cols).count(), duplicate_count)


def _check_foreign_keys(
    name: str, lines: DataFrame, dim_df: DataFrame, join_keys: Mapping[str, str]
) -> DataFrame:
    dim_keys = (
        dim_df.select(*join_keys.values()).distinct().withColumn("is_listed", lit(True))
    )
    orphan_count = when(
        ~_any_null(list(join_keys)) & col("is_listed").isNull(), col("count")
    )
    return _summarize_key_check(
        name,
        left_join(lines.groupBy(*join_keys).count(), dim_keys, join_keys),
        orphan_count,
    )


def _summarize_key_check(
    name: str, key_counts: DataFrame, failure_count: Column
) -> DataFrame:
    return key_counts.agg(
        lit(name), total(col("count")), total(failure_count, skip_nulls=True)
    )
