"""Schema inference for grids. Column names and types come from a full scan, without sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_or,
    btrim,
    coalesce,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    posexplode,
    regexp_replace,
    substr,
    transform,
    translate,
    when,
    zip_with,
)

from spokewise.functions.names import col, cols
from spokewise.functions.text import lower_case
from spokewise.sources.cells import NUMERIC_TEXT, convert_cell, parse_time_text
from spokewise.sources.grid import file_columns
from spokewise.sources.loading import Layout, LoadResult, load
from spokewise.sources.xlsx import DATE, MAX_COLUMNS, NUMBER, TEXT
from spokewise.storage.scratch import materialize
from spokewise.storage.store import RESERVED_COLUMNS, Transaction

MIN_MATCH_RATIO = 0.95

# Column names used internally when loading and saving.
_RESERVED_NAMES = [
    "row_number",
    "skip_reason",
    "cell_header",
    "cell_text",
    *RESERVED_COLUMNS,
]


def infer_column_types(grid: DataFrame) -> DataFrame:
    """Return the name and inferred type of each non-empty column in each workbook.

    A column is 'text' if any cell is, else 'number' if any is, else 'date', else 'boolean'.
    """
    cell_type = when(~col("is_header"), col("kind"))
    columns = (
        _explode_cells(grid)
        .groupBy(*file_columns(grid), "position", "name")
        .agg(
            when(bool_or(cell_type == TEXT), "text")
            .when(bool_or(cell_type == NUMBER), "number")
            .when(bool_or(cell_type == DATE), "date")
            .otherwise("boolean")
            .alias("guessed_type"),
            count(cell_type).alias("value_count"),
        )
    )
    name = coalesce("name", concat(lit("..."), col("position").cast("string")))
    name_columns = {"column_name": name, "clean_name": translate(name, ".", "_")}
    return columns.withColumns(name_columns).drop("name")


def load_with_inferred_layout(
    txn: Transaction,
    name: str,
    grid: DataFrame,
    min_match_ratio: float = MIN_MATCH_RATIO,
) -> LoadResult:
    """Infer the files' layout, then load them with :func:`spokewise.sources.loading.load`."""
    normalized = materialize(normalize_headers(grid))
    return load(txn, name, normalized, infer_layout(normalized, min_match_ratio))


def normalize_headers(grid: DataFrame) -> DataFrame:
    """Normalize headers to unique, lower-case names of letters, digits and underscores.

    Duplicate and reserved names get a ``__<position>`` suffix, and blank names become
    ``column__<position>``. No other name contains a double underscore, so these cannot collide.
    """
    reserved = file_columns(grid) + _RESERVED_NAMES

    def normalize_name(header: Column, _cell: Column) -> Column:
        return btrim(regexp_replace(lower_case(header), r"(?U)[\W_]+", "_"), lit("_"))

    def deduplicate_name(name: Column, index: Column) -> Column:
        position = (index + 1).cast("string")
        has_collision = (array_position("header", name) <= index) | name.isin(reserved)
        return (
            when(name.isNull() | (name == ""), concat(lit("column__"), position))
            .when(has_collision, concat_ws("__", name, position))
            .otherwise(name)
        )

    padded = grid.withColumn("header", zip_with("header", "cells", normalize_name))
    return padded.withColumn("header", transform("header", deduplicate_name))


def infer_layout(grid: DataFrame, min_match_ratio: float = MIN_MATCH_RATIO) -> Layout:
    """Infer a layout for a grid with normalized headers, using the values from all files.

    Each column gets the narrowest type that matches the most values, provided it matches at least
    ``min_match_ratio`` of them, so a few malformed values do not force a numeric column to string.
    """
    text, cell_type = col("text"), col("kind")
    type_checks = {
        "boolean": convert_cell(text, cell_type, "boolean", lit(False)).isNotNull(),
        "bigint": (cell_type != DATE)
        & convert_cell(text, cell_type, "bigint", lit(False)).isNotNull(),
        "double": (cell_type == NUMBER)
        | ((cell_type == TEXT) & text.rlike(NUMERIC_TEXT)),
        "timestamp_ntz": (cell_type == DATE)
        | ((cell_type == TEXT) & parse_time_text(text).isNotNull()),
    }
    is_value = ~col("is_header")
    column_stats = (
        _explode_cells(grid)
        .groupBy("name")
        .agg(
            avg("position").alias("position"),
            count_if(is_value).alias("values"),
            *[
                count_if(is_value & check).alias(data_type)
                for data_type, check in type_checks.items()
            ],
        )
        .orderBy("position", "name")
        .limit(MAX_COLUMNS + 1)
        .collect()
    )
    if len(column_stats) > MAX_COLUMNS:
        raise ValueError(
            f"the files have over {MAX_COLUMNS} different headers between them"
        )

    columns = {}
    for stats in column_stats:
        best_type = max(type_checks, key=stats.asDict().get)
        meets_threshold = (
            stats[best_type] > 0
            and stats[best_type] >= min_match_ratio * stats["values"]
        )
        columns[stats["name"]] = best_type if meets_threshold else "string"
    return Layout(columns, all_required=False, numeric_text=True, time_text=True)


def _explode_cells(grid: DataFrame) -> DataFrame:
    """Return one row per non-null cell: 1-based ``position``, header ``name``, text and kind."""
    cells = grid.select("*", posexplode("cells").alias("index", "text"))
    position = col("index") + 1
    return cells.filter(col("text").isNotNull()).select(
        *cols(file_columns(grid)),
        "is_header",
        position.cast("long").alias("position"),
        get("header", "index").alias("name"),
        "text",
        coalesce(substr("kinds", position, lit(1)), lit(TEXT)).alias("kind"),
    )
