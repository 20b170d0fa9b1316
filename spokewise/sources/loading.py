"""Load a cell grid into a typed table, reporting skipped files and failed cell conversions."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    struct,
    substr,
    when,
)

from spokewise.functions.names import col, cols
from spokewise.operators.columns import normalize_names
from spokewise.sources.cells import NUMERIC_TEXT, convert_cell, parse_time_text
from spokewise.sources.grid import file_columns
from spokewise.sources.xlsx import NUMBER, TEXT
from spokewise.storage.store import Transaction


@dataclass(frozen=True)
class Layout:
    """The expected columns and parsing options for a source file.

    ``columns`` maps exact headers to types; dots become underscores in the loaded table. ``index``
    names an integer column read from column A when its header is blank. A file with a missing
    column is skipped if ``all_required``; otherwise that column is null. ``numeric_text`` parses
    text such as '3.0' as a number, and ``time_text`` accepts additional timestamp formats.
    """

    columns: Mapping[str, str]
    index: str | None = None
    all_required: bool = True
    numeric_text: bool = False
    time_text: bool = False

    @property
    def types(self) -> dict[str, str]:
        """The data type of each loaded column, starting with the index."""
        return ({self.index: "bigint"} if self.index else {}) | dict(self.columns)

    @property
    def names(self) -> list[str]:
        """The normalized column names in the loaded table."""
        return [header.replace(".", "_") for header in self.types]


class LoadResult(NamedTuple):
    """The typed rows, the skipped files with reasons, and the cells that failed conversion."""

    rows: DataFrame
    skipped_files: DataFrame
    unconverted_cells: DataFrame


def extract_typed_rows(grid: DataFrame, layout: Layout) -> DataFrame:
    """Return only the typed rows, each with its source file columns and ``row_number``."""
    valid_df = grid.filter(~col("is_header") & skip_reason(layout).isNull())
    return normalize_names(
        _with_values(valid_df, layout).select(_row_columns(grid, layout))
    )


def load(txn: Transaction, name: str, grid: DataFrame, layout: Layout) -> LoadResult:
    """Write ``name``, ``<name>_skipped_files`` and ``<name>_unconverted_cells`` in one pass."""
    is_skipped = col("skip_reason").isNotNull()
    # Keep only the header row of a skipped file, and only the data rows of a valid file.
    should_keep = (col("is_header") == is_skipped) | col("problem").isNotNull()
    filtered_df = grid.withColumn("skip_reason", skip_reason(layout)).filter(
        should_keep
    )
    conversion_errors = [
        when(
            ~is_skipped & col(f"_text_{i}").isNotNull() & col(f"_value_{i}").isNull(),
            struct(
                lit(header).alias("cell_header"), col(f"_text_{i}").alias("cell_text")
            ),
        )
        for i, header in enumerate(layout.types)
    ]
    row_and_errors = concat(array(lit(None)), array_compact(array(*conversion_errors)))
    records = row_and_errors.cast(
        "array<struct<cell_header: string, cell_text: string>>"
    )
    row_columns = _row_columns(grid, layout)
    exploded_df = normalize_names(
        _with_values(filtered_df, layout).select(
            *row_columns, "skip_reason", inline(records)
        )
    )

    rows_table = name
    skipped_table = f"{name}_skipped_files"
    errors_table = f"{name}_unconverted_cells"
    target_table = (
        when(is_skipped, skipped_table)
        .when(col("cell_header").isNull(), rows_table)
        .otherwise(errors_table)
    )
    table_columns = {
        rows_table: exploded_df.columns[: len(row_columns)],
        skipped_table: [*file_columns(grid), "skip_reason"],
        errors_table: [*file_columns(grid), "row_number", "cell_header", "cell_text"],
    }
    txn.split(name, exploded_df, target_table, table_columns)
    return LoadResult(*map(txn.read, table_columns))


def skip_reason(layout: Layout) -> Column:
    """Return the reason a grid row's file must be skipped, or null if the file is valid."""
    required = layout.columns if layout.all_required else ()
    missing_columns = [
        when(array_position("header", name) == 0, name) for name in required
    ]
    missing_text = concat_ws(", ", *missing_columns)
    return (
        when(col("problem").isNotNull(), concat(lit("unreadable: "), "problem"))
        .when(col("header").isNull(), "empty file")
        .when(missing_text != "", concat(lit("missing columns: "), missing_text))
    )


def _row_columns(grid: DataFrame, layout: Layout) -> list[Column]:
    values = [col(f"_value_{i}").alias(header) for i, header in enumerate(layout.types)]
    return [*cols(file_columns(grid)), col("row_number"), *values]


def _with_values(grid: DataFrame, layout: Layout) -> DataFrame:
    """Add the raw ``_text_<i>`` and typed ``_value_<i>`` for each column in the layout."""
    raw_columns, typed_columns = {}, {}
    for i, (header, data_type) in enumerate(layout.types.items()):
        if header == layout.index:
            position = when(get("header", 0).isNull(), 1)
        else:
            position = array_position("header", header).cast("int")
        raw_columns[f"_text_{i}"] = get("cells", position - 1)
        raw_columns[f"_kind_{i}"] = coalesce(
            substr("kinds", position, lit(1)), lit(TEXT)
        )

        text = col(f"_text_{i}")
        cell_type = col(f"_kind_{i}")
        if layout.numeric_text:
            cell_type = when(
                (cell_type == TEXT) & text.rlike(NUMERIC_TEXT), NUMBER
            ).otherwise(cell_type)
        value = convert_cell(text, cell_type, data_type, col("dates_from_1904"))
        if layout.time_text and data_type == "timestamp_ntz":
            value = coalesce(value, parse_time_text(text))
        typed_columns[f"_value_{i}"] = value
    return grid.withColumns(raw_columns).withColumns(typed_columns)
