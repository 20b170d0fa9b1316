"""Input tables, each stored as a ``<name>.parquet`` file or directory under one data directory."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions.names import col
from spokewise.operators.columns import require_columns
from spokewise.session import concurrently
from spokewise.storage.paths import SharedPath

PRICE_TYPE = "decimal(12,2)"

_BIKE_SCHEMA = {
    "bike_id": "bigint",
    "model": "string",
    "description": "string",
    "price": PRICE_TYPE,
}
_WORKBOOK_SCHEMA = {
    "file_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "content": "binary",
}
SCHEMAS = {
    "orderlines": {
        "row_id": "bigint",
        "order_id": "bigint",
        "order_line": "bigint",
        "order_date": "timestamp_ntz",
        "customer_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
    },
    "bikes": _BIKE_SCHEMA,
    "bikeshops": {
        "bikeshop_id": "bigint",
        "bikeshop_name": "string",
        "location": "string",
    },
    "bike_updates": {
        "update_id": "bigint",
        "updated_at": "timestamp_ntz",
        **_BIKE_SCHEMA,
    },
    "model_fixes": {"fix_id": "bigint", "old_model": "string", "new_model": "string"},
    "workbooks": _WORKBOOK_SCHEMA,
    "office_workbooks": _WORKBOOK_SCHEMA,
    "csv_exports": {"file_id": "bigint", "file_name": "string", "content": "string"},
}


class InputTables:
    """The tables under ``data_dir``. Each is opened and its columns validated on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.data_dir}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return (SharedPath(self.spark, self.data_dir) / f"{name}.parquet").matches_any()

    def read(self, name: str) -> DataFrame:
        """Read a table with exactly its declared columns, raising an error if any is missing."""
        return enforce_schema(self.spark.read.parquet(self.path(name)), name)

    @cached_property
    def orderlines(self) -> DataFrame:
        """Order line entries, one per row; ``row_id`` gives the order they were entered in."""
        return self.read("orderlines")

    @cached_property
    def bikes(self) -> DataFrame:
        """The product catalogue. ``bike_id`` is not guaranteed to be unique or non-null."""
        return self.read("bikes")

    @cached_property
    def bikeshops(self) -> DataFrame:
        """The customer table. ``bikeshop_id`` is not guaranteed to be unique or non-null."""
        return self.read("bikeshops")

    @property
    def star(self) -> list[DataFrame]:
        """The star schema tables (order lines, bikes and shops), opened concurrently."""
        names = ("orderlines", "bikes", "bikeshops")
        return concurrently(
            self.spark, [partial(getattr, self, name) for name in names]
        )


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate that ``df`` has the input table's columns and cast them to their declared types."""
    schema = SCHEMAS[name]
    require_columns(df, schema, name)
    if df.dtypes == list(schema.items()):
        return df
    return df.select(
        [col(column).cast(dtype).alias(column) for column, dtype in schema.items()]
    )
