"""Ingestion of the workbooks and CSV exports supplied by the divisions.

The plans read files from the ``workbooks`` and ``csv_exports`` tables or, with ``from_files``,
directly from ``data_dir``, where each kind of workbook is either a folder or a single file such as
``bikes.xlsx``. An invalid file never fails a run: it is recorded with the reason in an error table
alongside the loaded table, as is every cell that fails type conversion.
"""

import re
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, xxhash64

from spokewise.functions.dates import floor_date, month_label, parse_date, year
from spokewise.functions.names import col
from spokewise.functions.text import render_template, upper_case
from spokewise.operators.aggregates import profile
from spokewise.plans.lines import build_wide_table
from spokewise.plans.results import result
from spokewise.plans.wide import save_wide_table
from spokewise.session import concurrently
from spokewise.sources.delimited import read_csv_grid, parse_csv_grid
from spokewise.sources.files import WORKBOOK_FILES, read_files
from spokewise.sources.grid import file_columns, with_skipped_files
from spokewise.sources.guessing import (
    MIN_MATCH_RATIO,
    infer_column_types,
    load_with_inferred_layout,
)
from spokewise.sources.loading import Layout, load, extract_typed_rows
from spokewise.sources.tables import PRICE_TYPE, InputTables
from spokewise.sources.workbooks import parse_workbook_grid
from spokewise.storage.paths import SharedPath
from spokewise.storage.scratch import materialize
from spokewise.storage.store import Transaction, TableStore

# Expected headers and types for the three kinds of workbook, keyed by folder name.
WORKBOOK_LAYOUTS = {
    "orderlines": Layout(
        {
            "order.id": "bigint",
            "order.line": "bigint",
            "order.date": "timestamp_ntz",
            "customer.id": "bigint",
            "product.id": "bigint",
            "quantity": "bigint",
        },
        index="row_id",
    ),
    "bikes": Layout(
        {
            "bike.id": "bigint",
            "model": "string",
            "description": "string",
            "price": PRICE_TYPE,
        }
    ),
    "bikeshops": Layout(
        {"bikeshop.id": "bigint", "bikeshop.name": "string", "location": "string"}
    ),
}
CSV_LAYOUT = Layout(
    {
        "order_date": "string",
        "order_id": "bigint",
        "order_line": "bigint",
        "quantity": "bigint",
        "price": "double",
        "model": "string",
        "bikeshop_name": "string",
    }
)
# Template for the purchase statement sent to a customer for each order line.
STATEMENT = "Order Line: {order_id}.{order_line} sent to Customer: {customer}"
# Schema inference creates one table per workbook folder. Exceeding this suggests a wrong path.
MAX_INFERRED_TABLES = 1000


def load_workbooks(
    change: Transaction, data_dir: str, kind: str, from_files: bool = False
) -> DataFrame:
    """Load one kind of workbook into the table named ``kind`` and return its declared columns."""
    layout = replace(WORKBOOK_LAYOUTS[kind], numeric_text=True)
    grid = _read_workbook_grid(change.spark, data_dir, from_files, kind)
    return load(change, kind, grid, layout).rows.select(layout.names)


def workbooks_to_wide_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Load and join the order-line, bike and shop workbooks, and save the resulting wide table."""
    with TableStore(spark, output_dir).change() as transaction:
        load_kind = partial(
            load_workbooks, transaction, data_dir, from_files=from_files
        )
        star_tables = concurrently(
            spark, [partial(load_kind, kind) for kind in WORKBOOK_LAYOUTS]
        )
        return result(save_wide_table(transaction, build_wide_table(*star_tables)))


def ingest_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Load the order-line workbooks into one typed table with source file and row columns."""
    layout = WORKBOOK_LAYOUTS["orderlines"]
    grid = _read_workbook_grid(spark, data_dir, from_files, "orderlines")
    with TableStore(spark, output_dir).change() as transaction:
        rows = load(transaction, "orderlines", grid, layout).rows
    return rows.select("file_id", col("row_number").alias("sheet_row"), *layout.names)


def workbook_shops(
    spark: SparkSession, data_dir: str, from_files: bool = False
) -> DataFrame:
    """Read the shop workbooks, replacing dots in column names with underscores."""
    layout = WORKBOOK_LAYOUTS["bikeshops"]
    grid = _read_workbook_grid(spark, data_dir, from_files, "bikeshops")
    return extract_typed_rows(grid, layout).select("file_id", *layout.names)


def workbook_column_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Return the name and inferred type of each workbook column, to detect schema drift."""
    grid = materialize(_read_workbook_grid(spark, data_dir, from_files))
    unreadable = grid.filter("problem is not null").select(
        "file_id", "file_name", "problem"
    )
    TableStore(spark, output_dir).save("unreadable_files", unreadable)
    return infer_column_types(grid.drop("folder", "file_name")).select(
        "file_id",
        "position",
        "column_name",
        "clean_name",
        "guessed_type",
        "value_count",
    )


def ingest_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Load the exported order-line CSV files into one typed table."""
    grid = _read_export_grid(spark, data_dir, from_files)
    with TableStore(spark, output_dir).change() as transaction:
        rows = load(transaction, "exported_lines", grid, CSV_LAYOUT).rows
    return rows.select("file_id", *CSV_LAYOUT.names)


def purchase_statements(
    spark: SparkSession, data_dir: str, from_files: bool = False
) -> DataFrame:
    """Render a human-readable purchase statement for each exported order line."""
    statement = render_template(STATEMENT, customer=upper_case(col("bikeshop_name")))
    return _read_exported_lines(spark, data_dir, from_files).select(
        "bikeshop_name", "order_id", "order_line", statement.alias("purchase_statement")
    )


def parse_order_dates(
    spark: SparkSession, data_dir: str, from_files: bool = False
) -> DataFrame:
    """Return each distinct exported date string with its count, parsed date, year and month."""
    date = col("order_date")
    date_parts = {
        "year": year(date),
        "month": month_label(date),
        "year_month": floor_date(date),
    }
    return (
        _read_exported_lines(spark, data_dir, from_files)
        .groupBy(col("order_date").alias("date_text"))
        .agg(count("*").alias("records"))
        .withColumn("order_date", parse_date(col("date_text")))
        .withColumns(date_parts)
    )


def exported_line_dates(
    spark: SparkSession, data_dir: str, from_files: bool = False
) -> DataFrame:
    """Return each exported order line with its parsed date."""
    date = parse_date(col("order_date")).alias("order_date")
    return _read_exported_lines(spark, data_dir, from_files).select(
        "order_id", "order_line", date
    )


def ingest_guessed_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_files: bool = False,
    min_share: float = MIN_MATCH_RATIO,
    max_tables: int = MAX_INFERRED_TABLES,
) -> DataFrame:
    """Load each workbook folder and the CSV files using schema inference.

    Includes the ``office_workbooks`` table if it exists. An inferred type must match ``min_share``
    of a column's values; the rest are recorded as conversion errors, so a value of 1 gives none.
    The run fails before saving anything if there are more than ``max_tables`` folders.
    Returns one row per inferred column of the saved tables, with its type, counts and range.
    """
    tables = InputTables(spark, data_dir)
    workbook_grid = _read_workbook_grid(spark, data_dir, from_files)
    if not from_files and "office_workbooks" in tables:
        workbook_grid = workbook_grid.union(
            parse_workbook_grid(tables.read("office_workbooks"))
        )
    sheets = materialize(
        workbook_grid.withColumn("shelf", xxhash64("folder")), ["shelf"]
    )
    folders = sheets.select("folder", "shelf").distinct().take(max_tables + 1)
    if len(folders) > max_tables:
        raise ValueError(f"the workbooks lie in over {max_tables} folders")
    grids = {"csv": _read_export_grid(spark, data_dir, from_files)}
    for folder, folder_hash in sorted(folders):
        grids[f"xlsx_{_escape_path_segment(folder)}"] = sheets.filter(
            col("shelf") == folder_hash
        )
    with TableStore(spark, output_dir).change() as transaction:
        load_tasks = [
            partial(
                _load_and_profile,
                transaction,
                name,
                grid.drop("folder", "shelf"),
                min_share,
            )
            for name, grid in grids.items()
        ]
        return reduce(DataFrame.union, concurrently(spark, load_tasks))


def _escape_path_segment(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", lambda match: f"-{ord(match[0]):x}-", name)


def _load_and_profile(
    change: Transaction, name: str, grid: DataFrame, min_share: float
) -> DataFrame:
    provenance_cols = [*file_columns(grid), "row_number"]
    column_stats = profile(
        load_with_inferred_layout(change, name, grid, min_share).rows
    )
    reindexed = column_stats.withColumn(
        "position", col("position") - len(provenance_cols)
    )
    return reindexed.filter("position > 0").select(lit(name).alias("table_name"), "*")


def _read_workbook_grid(
    spark: SparkSession, data_dir: str, from_files: bool, kind: str | None = None
) -> DataFrame:
    if not from_files:
        files = InputTables(spark, data_dir).read("workbooks")
        return parse_workbook_grid(
            files.filter(col("folder") == kind) if kind else files
        )
    if kind in SharedPath(spark, data_dir).names():
        path_and_glob = f"{data_dir}/{kind}", WORKBOOK_FILES
    else:
        path_and_glob = data_dir, WORKBOOK_FILES.replace("*", kind or "*")
    files = read_files(spark, *path_and_glob)
    if kind and path_and_glob[0] == data_dir and not files.inputFiles():
        raise FileNotFoundError(
            f"{data_dir} has neither a folder {kind} nor {kind}.xlsx"
        )
    return with_skipped_files(parse_workbook_grid(files), *path_and_glob)


def _read_export_grid(
    spark: SparkSession, data_dir: str, from_files: bool
) -> DataFrame:
    if from_files:
        return read_csv_grid(spark, data_dir)
    return parse_csv_grid(InputTables(spark, data_dir).read("csv_exports"))


def _read_exported_lines(
    spark: SparkSession, data_dir: str, from_files: bool
) -> DataFrame:
    return extract_typed_rows(
        _read_export_grid(spark, data_dir, from_files), CSV_LAYOUT
    )
