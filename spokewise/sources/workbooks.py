"""Parse Excel workbooks into a cell grid."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from spokewise.operators.sizing import repartition_if_small
from spokewise.sources.grid import GRID_SCHEMA
from spokewise.sources.xlsx import SheetRow, UnreadableWorkbookError, read_first_sheet

_ROWS_PER_BATCH = 10_000


def parse_workbook_grid(files_df: DataFrame) -> DataFrame:
    """Return the non-empty rows of each workbook's first sheet, using the first as the header.

    Text is trimmed of spaces and tabs, formulas use their cached value, and error cells are blank.
    Each workbook is parsed by a single task; XLSX limits a sheet to about a million rows.
    """
    schema = StructType(
        files_df.drop("content").schema.fields + from_arrow_schema(GRID_SCHEMA).fields
    )
    return repartition_if_small(files_df).mapInArrow(_parse_workbook_batches, schema)


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_metadata = batch.drop_columns("content")
        names = file_metadata.schema.names + GRID_SCHEMA.names
        for index, content in enumerate(batch["content"]):
            for rows in _parse_workbook_rows(content.as_py() or b"").to_batches(
                _ROWS_PER_BATCH
            ):
                row_metadata = file_metadata.take([index] * rows.num_rows)
                yield pa.record_batch(row_metadata.columns + rows.columns, names=names)


def _parse_workbook_rows(content: bytes) -> pa.Table:
    rows, uses_1904_dates, error_message = [], False, None
    try:
        rows, uses_1904_dates = read_first_sheet(content)
    except UnreadableWorkbookError as error:
        error_message = str(error)
    rows = rows or [SheetRow(1, None, "")]
    columns = {
        "row_number": [row.number for row in rows],
        "is_header": [row is rows[0] for row in rows],
        "header": [rows[0].cells] * len(rows),
        "cells": [row.cells for row in rows],
        "kinds": [row.kinds for row in rows],
        "dates_from_1904": [uses_1904_dates] * len(rows),
        "problem": [error_message] * len(rows),
    }
    return pa.table(columns, schema=GRID_SCHEMA)
