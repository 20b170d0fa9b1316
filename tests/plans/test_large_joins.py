"""Test sales job query plans when the product and shop dimensions are too large to broadcast."""

import re
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from spokewise.plans import wide
from spokewise.streaming import sales
from tests.support.frames import physical_plan

NUM_TASKS = 12


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write synthetic tables with far more order lines than bikes or shops."""
    root = tmp_path_factory.mktemp("large_joins")
    tables = {
        "orderlines": spark.range(0, 6000, 1, 2).selectExpr(
            "id AS row_id",
            "id DIV 4 AS order_id",
            "id % 4 AS order_line",
            "make_timestamp_ntz(2015, 1 + id % 11, 1, 0, 0, 0) AS order_date",
            "id % 20 AS customer_id",
            "id % 50 AS product_id",
            "1 + id % 3 AS quantity",
        ),
        "bikes": spark.range(0, 50, 1, 1).selectExpr(
            "id AS bike_id",
            "'Model' AS model",
            "'A - B - C' AS description",
            "100 + id AS price",
        ),
        "bikeshops": spark.range(0, 20, 1, 1).selectExpr(
            "id AS bikeshop_id", "'Shop' AS bikeshop_name", "'Town, ST' AS location"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def capture_query_plans(job, spark, data_dir):
    """Run a job and return the physical plans of its Parquet writes and its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        plans.append(physical_plan(job(spark, data_dir)))
    return plans


@pytest.mark.parametrize("job", [sales.stream_wide_table, wide.wrangle_orderlines])
def test_wide_table_is_written_with_zstd_compression(spark, folder, tmp_path, job):
    assert job(spark, folder, str(tmp_path)).count() == 6000
    row_groups = [
        pq.read_metadata(file).row_group(0)
        for file in tmp_path.glob("wide/**/*.parquet")
    ]
    assert {row_group.column(0).compression for row_group in row_groups} == {"ZSTD"}
