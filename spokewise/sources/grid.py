"""A common schema for raw rows from workbooks and CSV files, called a grid.

A grid keeps the file metadata columns, drops ``content``, and adds:

- ``row_number``: the worksheet row number, or the record's position in the CSV file
- ``is_header``: true on exactly one row per file, even an empty or unreadable file
- ``header`` and ``cells``: the string values of the file's header and this row, null where blank
- ``kinds``: one type letter per cell from :mod:`spokewise.sources.xlsx`; null if all cells are text
- ``dates_from_1904``: whether the file uses the 1904 date system
- ``problem``: the error message if the file or this row could not be read

Every row includes its file's header, so mapping cells to column names needs no shuffle or join.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokewise.sources.files import list_skipped_files

GRID_SCHEMA = pa.schema(
    {
        "row_number": pa.int64(),
        "is_header": pa.bool_(),
        "header": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
        "kinds": pa.string(),
        "dates_from_1904": pa.bool_(),
        "problem": pa.string(),
    }
)


def file_columns(grid: DataFrame) -> list[str]:
    """Return the names of the grid's source file metadata columns."""
    return [name for name in grid.columns if name not in GRID_SCHEMA.names]


def with_skipped_files(grid: DataFrame, path: str, pattern: str) -> DataFrame:
    """Append a placeholder header row for each empty or hidden file under ``path``."""
    skipped_files = list_skipped_files(grid.sparkSession, path, pattern)
    header_columns = {
        "row_number": lit(1),
        "is_header": lit(True),
        "dates_from_1904": lit(False),
    }
    return grid.unionByName(
        skipped_files.withColumns(header_columns), allowMissingColumns=True
    )
