"""Order-insensitive comparison of Spark results with DuckDB results or Python rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from spokewise.sources.tables import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, in the order Spark returns them."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a 1e-9 tolerance."""
    actual_rows = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or (
            len(got) == len(want) and all(map(_values_equal, got, want))
        ), (got, want)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB result of ``sql``."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
    assert df.dtypes == list(zip(expected.columns, types)), (
        df.dtypes,
        expected.columns,
        types,
    )
    assert_rows(df, expected.fetchall())


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, int | float):
        return math.isclose(
            got, want, rel_tol=1e-9, abs_tol=1e-9 if want == 0 or got == 0 else 0
        )
    return got == want


def _sort_key(row: Sequence) -> list:
    return [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    ]
