"""Tests that streaming jobs match batch results after a restart and process newly arrived data."""

import hashlib
from collections import defaultdict
from functools import partial

import pytest

from spokewise.plans.ingest import WORKBOOK_LAYOUTS
from spokewise.sources.tables import InputTables
from spokewise.storage.store import TableStore
from spokewise.streaming import runner, sales, sales_sql
from spokewise.streaming.intake import stream_workbook_intake
from tests.support import plain_readers
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.failures import stopped_at_commit
from tests.support.tables import messy, write_table
from tests.support.workbooks import ORDER_HEADER, make_workbook

STREAMS = [
    "stream_wide_table",
    "stream_monthly_sales",
    "stream_order_value",
    "stream_top_customers",
    "stream_purchase_mix",
]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, data_dirs, tmp_path, name
):
    job = getattr(sales, name)
    input_dir = data_dirs["messy"]
    with stopped_at_commit(3):
        job(spark, input_dir, str(tmp_path))
    with stopped_at_commit(1, just_after=True):
        job(spark, input_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, input_dir, str(tmp_path)),
        getattr(sales_sql, name.upper()),
        input_dir,
    )
    assert TableStore(spark, str(tmp_path)).notes["last_batch"] == 2


def test_stream_processes_new_files_with_out_of_order_records(spark, tmp_path):
    tables = messy()
    input_dir = tmp_path / "input"
    output_dir = str(tmp_path / "output")
    write_table(input_dir / "bikes.parquet", "bikes", tables["bikes"])
    records = sorted(tables["orderlines"], reverse=True)
    for index, batch in enumerate((records[:200], records[200:])):
        write_table(
            input_dir / "orderlines.parquet" / f"{index}.parquet", "orderlines", batch
        )
        totals_df = sales.stream_order_value(spark, str(input_dir), output_dir)
        assert_matches_sql(totals_df, sales_sql.STREAM_ORDER_VALUE, str(input_dir))


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    tables = messy()
    input_dir = tmp_path / "input"
    output_dir = str(tmp_path / "output")
    write_table(input_dir / "bikes.parquet", "bikes", tables["bikes"])
    (input_dir / "orderlines.parquet").mkdir()
    assert sales.stream_monthly_sales(spark, str(input_dir), output_dir).isEmpty()
    write_table(
        input_dir / "orderlines.parquet" / "0.parquet",
        "orderlines",
        tables["orderlines"],
    )
    monthly_df = sales.stream_monthly_sales(spark, str(input_dir), output_dir)
    assert_matches_sql(monthly_df, sales_sql.STREAM_MONTHLY_SALES, str(input_dir))


def test_running_stream_commits_each_micro_batch(spark, tmp_path):
    rows = messy()
    tables = InputTables(spark, str(tmp_path))
    store = TableStore(spark)
    write_table(tmp_path / "bikes.parquet", "bikes", rows["bikes"])
    write_table(
        tmp_path / "orderlines.parquet" / "0.parquet",
        "orderlines",
        rows["orderlines"][:9],
    )
    write_table(tmp_path / "1.parquet", "orderlines", rows["orderlines"][9:])
    process_batch = partial(sales.update_category_months, bikes=tables.bikes)
    query = runner.start(
        runner.read_table_stream(tables, "orderlines", store),
        store,
        process_batch,
        "1 second",
    )

    def await_line_count():
        query.processAllAvailable()
        return sum(
            row["line_count"] for row in store.read(sales.CATEGORY_MONTHS).collect()
        )

    try:
        initial_count = await_line_count()
        (tmp_path / "1.parquet").rename(tmp_path / "orderlines.parquet" / "1.parquet")
        assert 9 <= initial_count < len(rows["orderlines"]) <= await_line_count()
    finally:
        query.stop()


def test_stream_cannot_resume_without_checkpoint(spark):
    store = TableStore(spark)
    with store.change() as txn:
        txn.notes["last_batch"] = 4
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        runner.start(spark.readStream.format("rate").load(), store, print)


def test_workbook_ingestion_recovers_ledger_and_lines_after_failure(
    spark, data_dir, tmp_path
):
    file_ids, outcomes = defaultdict(list), {}
    for file_id, content, sheet in plain_readers.read_sheets(data_dir, "orderlines"):
        digest = hashlib.sha256(content).hexdigest()
        file_ids[digest].append(file_id)
        if sheet is None:
            outcomes[digest] = ("unreadable", 0)
        elif WORKBOOK_LAYOUTS["orderlines"].columns.keys() <= set(
            sheet.header.values()
        ):
            outcomes[digest] = ("loaded", len(sheet.rows))
        else:
            outcomes[digest] = ("bad_header", 0)

    with stopped_at_commit(3, just_after=True):
        stream_workbook_intake(spark, data_dir, str(tmp_path))
    ledger_df = stream_workbook_intake(spark, data_dir, str(tmp_path))
    expected = [
        (key, min(ids), len(ids), *outcomes[key]) for key, ids in file_ids.items()
    ]
    assert_rows(ledger_df, expected)
    orderlines_df = TableStore(spark, str(tmp_path)).read("orderlines")
    assert orderlines_df.count() == sum(count for _, count in outcomes.values())


def test_duplicate_workbook_is_counted_but_not_reloaded(spark, tmp_path):
    landing_dir = tmp_path / "input" / "orderlines"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir(parents=True)
    for copies, name in enumerate(["monday.xlsx", "monday again.xlsx"], start=1):
        (landing_dir / name).write_bytes(
            make_workbook([ORDER_HEADER, [1, 2, 3], [4, 5, 6]])
        )
        ledger_df = stream_workbook_intake(
            spark, str(landing_dir.parent), output_dir, from_files=True
        )
        assert_rows(
            ledger_df.select("copies", "status", "row_count"), [(copies, "loaded", 2)]
        )
        assert TableStore(spark, output_dir).read("orderlines").count() == 2
