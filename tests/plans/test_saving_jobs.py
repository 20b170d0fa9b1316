"""Tests for job output after reruns, interruptions and invalid input."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokewise.plans import (
    quality,
    upkeep,
    upkeep_sql,
    wide,
    wide_sql,
)
from spokewise.plans.results import result
from spokewise.sources.tables import InputTables
from spokewise.storage.store import TableStore
from tests.support.compare import assert_matches_sql, assert_rows, rows
from tests.support.failures import stopped_at_commit
from tests.support.tables import CLEAN_TABLES, messy, write_tables


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize("job", [wide.wrangle_orderlines])
def test_missing_column_fails_before_writing_output(spark, tmp_path, output, job):
    input_dir = write_tables(tmp_path, **CLEAN_TABLES)
    shops_path = f"{input_dir}/bikeshops.parquet"
    pq.write_table(pq.read_table(shops_path).drop_columns("location"), shops_path)
    with pytest.raises(ValueError, match="bikeshops lacks required columns: location"):
        job(spark, input_dir, output)
    assert not Path(output).exists()


def test_rerun_overwrites_partitioned_wide_table(spark, data_dirs, output):
    wide.wrangle_orderlines(spark, data_dirs["messy"], output)
    rerun_df = wide.wrangle_orderlines(spark, data_dirs["tidy"], output)
    assert_matches_sql(rerun_df, wide_sql.WRANGLE_ORDERLINES, data_dirs["tidy"])

    (table_path,) = TableStore(spark, output).paths("wide")
    partitions = sorted(path.name for path in Path(table_path).glob("order_year=*"))
    dtypes = dict(spark.read.parquet(table_path).dtypes)
    assert partitions == ["order_year=2011", "order_year=2012", "order_year=2013"]
    assert (dtypes["price"], dtypes["total_price"]) == (
        "decimal(12,2)",
        "decimal(33,2)",
    )
    assert dtypes["order_date"] == "timestamp_ntz"


def test_every_record_is_accepted_or_quarantined(spark, data_dirs, output):
    for dataset in ("messy", "tidy"):
        quality.quarantine_orderlines(spark, data_dirs[dataset], output)
        store = TableStore(spark, output)
        combined_df = store.read("accepted").union(
            store.read("quarantined").drop("reason")
        )
        assert_rows(
            combined_df, rows(InputTables(spark, data_dirs[dataset]).orderlines)
        )
    assert store.read("quarantined").isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "upsert_orderlines",
        "incremental_monthly_sales",
        "upsert_catalogue",
        "refresh_wide_table",
    ],
)
def test_incremental_job_recovers_from_failures_before_and_after_commit(
    spark, data_dirs, output, name
):
    job = getattr(upkeep, name)
    input_dir = data_dirs["messy"]
    with stopped_at_commit(2):
        job(spark, input_dir, output)
    with stopped_at_commit(1, just_after=True):
        job(spark, input_dir, output)
    assert_matches_sql(
        job(spark, input_dir, output), getattr(upkeep_sql, name.upper()), input_dir
    )


def test_batch_merge_is_order_independent_and_idempotent(spark, data_dirs):
    orderlines_df = InputTables(spark, data_dirs["messy"]).orderlines
    store = TableStore(spark)
    for batch_filter in ("row_id > 2500", "row_id <= 3000", "row_id <= 3000"):
        with store.change() as txn:
            upkeep.merge_entries(txn, orderlines_df.filter(batch_filter))
    current_sql = (
        f"SELECT row_id, * EXCLUDE (row_id) FROM ({upkeep_sql.UPSERT_ORDERLINES})"
    )
    null_key_sql = "FROM orderlines WHERE order_id IS NULL OR order_line IS NULL"
    assert_matches_sql(store.read("current_lines"), current_sql, data_dirs["messy"])
    assert_matches_sql(store.read("keyless_entries"), null_key_sql, data_dirs["messy"])


def test_updated_line_is_retracted_from_original_month(spark, tmp_path, output):
    original, updated = [(n, 1, 1, datetime(2011, n, 7), 1, 1, n) for n in (1, 2)]
    for name, lines in (("first", [original]), ("second", [original, updated])):
        input_dir = write_tables(
            tmp_path / name, orderlines=lines, bikes=CLEAN_TABLES["bikes"]
        )
        monthly_df = upkeep.incremental_monthly_sales(spark, input_dir, output)
    assert_rows(monthly_df, [(datetime(2011, 2, 1).date(), 1, 24000.0)])
    assert TableStore(spark, output).notes["batches"] == [[1, 1], [2, 2]]


@pytest.mark.parametrize("name", ["upsert_catalogue", "refresh_wide_table"])
def test_late_arriving_stale_update_is_ignored(
    spark, data_dirs, tmp_path, output, name
):
    tables = messy()
    for batch_index in (0, 1):
        batch_tables = tables | {"bike_updates": tables["bike_updates"][batch_index::2]}
        input_dir = write_tables(tmp_path / str(batch_index), **batch_tables)
        merged_df = getattr(upkeep, name)(spark, input_dir, output)
    assert_matches_sql(merged_df, getattr(upkeep_sql, name.upper()), data_dirs["messy"])


def test_updates_with_null_id_are_quarantined_once(spark, data_dirs, output):
    for _ in range(2):
        upkeep.upsert_catalogue(spark, data_dirs["messy"], output)
    assert_rows(
        TableStore(spark, output).read("keyless_updates"), messy()["bike_updates"][-1:]
    )


@pytest.mark.parametrize(
    "name", ["upsert_orderlines", "incremental_monthly_sales", "refresh_wide_table"]
)
def test_rerun_ingests_new_records_regardless_of_row_id(spark, tmp_path, output, name):
    tables, job = messy(), getattr(upkeep, name)
    initial_tables = tables | {"orderlines": sorted(tables["orderlines"])[5:-5:2]}
    job(spark, write_tables(tmp_path / "early", **initial_tables), output)
    input_dir = write_tables(tmp_path / "all", **tables)
    assert_matches_sql(
        job(spark, input_dir, output), getattr(upkeep_sql, name.upper()), input_dir
    )

    before = TableStore(spark, output).tables
    job(spark, input_dir, output)
    after = TableStore(spark, output).tables
    assert all(
        after[table] == before[table] for table in before.keys() - {"latest_updates"}
    )
