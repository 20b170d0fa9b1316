"""Streaming ingestion of order-line workbooks, deduplicated by content hash."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, sha2, when

from spokewise.functions.names import col
from spokewise.operators.joins import left_join, matching_rows, anti_join
from spokewise.plans.ingest import WORKBOOK_LAYOUTS
from spokewise.sources.files import WORKBOOK_FILES, read_file_stream
from spokewise.sources.loading import skip_reason, extract_typed_rows
from spokewise.sources.tables import InputTables
from spokewise.sources.workbooks import parse_workbook_grid
from spokewise.storage.merge import KeyedTable
from spokewise.storage.scratch import materialize
from spokewise.storage.store import Transaction, TableStore
from spokewise.streaming.runner import process_available, read_table_stream

SOURCE_FOLDER = "orderlines"
LINES_TABLE = "orderlines"
LEDGER = KeyedTable("ledger", ["content_hash"])


def take_in(change: Transaction, batch: DataFrame) -> None:
    """Append rows from workbooks with a new content hash, and record all files in the ledger."""
    layout = WORKBOOK_LAYOUTS[SOURCE_FOLDER]
    files_df = batch.select(
        "file_id", sha2("content", 256).alias("content_hash"), "content"
    )
    batch_hashes_df = materialize(
        files_df.groupBy("content_hash").agg(
            F.min("file_id").alias("first_file_id"), count("*").alias("copies")
        )
    )
    new_hashes_df = batch_hashes_df
    if LEDGER.name in change:
        existing_df = matching_rows(
            change.read(LEDGER.name), batch_hashes_df, LEDGER.key
        )
        new_hashes_df = anti_join(batch_hashes_df, existing_df, LEDGER.key)
    join_keys = {"content_hash": "content_hash", "file_id": "first_file_id"}
    grid = materialize(
        parse_workbook_grid(matching_rows(files_df, new_hashes_df, join_keys))
    )
    change.append(LINES_TABLE, extract_typed_rows(grid, layout))

    status = (
        when(col("problem").isNotNull(), "unreadable")
        .when(skip_reason(layout).isNotNull(), "bad_header")
        .otherwise("loaded")
    )
    load_results_df = (
        grid.withColumn("status", status)
        .groupBy("content_hash", "status")
        .agg(
            count_if(~col("is_header") & (col("status") == "loaded")).alias("row_count")
        )
    )
    LEDGER.merge(
        change,
        left_join(batch_hashes_df, load_results_df, LEDGER.key),
        _merge_ledger_entries,
    )


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Load each distinct order-line workbook once and return the ledger of received files."""
    store = TableStore(spark, output_dir, job="stream_workbook_intake")
    if from_files:
        files_df = read_file_stream(
            spark, f"{data_dir}/{SOURCE_FOLDER}", WORKBOOK_FILES
        )
    else:
        files_df = read_table_stream(InputTables(spark, data_dir), "workbooks", store)
        files_df = files_df.filter(col("folder") == SOURCE_FOLDER)
    process_available(files_df, store, take_in)
    return store.read(LEDGER.name)


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    """Merge entries by content hash. Only the first entry per hash has a status and row count."""
    return entries.groupBy("content_hash").agg(
        F.min("first_file_id").alias("first_file_id"),
        F.sum("copies").alias("copies"),
        F.max("status").alias("status"),
        F.max("row_count").alias("row_count"),
    )
