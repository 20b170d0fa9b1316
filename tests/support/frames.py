"""Helpers for building small DataFrames and inspecting their query plans."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow so that Spark has an accurate size estimate."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str,
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def make_indexed_df(
    spark: SparkSession, values: Sequence, data_type: str = "long"
) -> DataFrame:
    """Create a DataFrame of (n, value), where n is a zero-based index."""
    return make_df(spark, list(enumerate(values)), f"n long, value {data_type}")


def collect_sorted(df: DataFrame, column: str, order_by: str = "n") -> list:
    """Collect the values of ``column``, sorted by the ``order_by`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.select("*", spark_partition_id().alias("task")).toPandas().task
    return partition_ids.value_counts(normalize=True).max()
