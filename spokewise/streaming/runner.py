"""Write a file stream to a table store with exactly-once semantics.

Records can arrive years late and must still be processed, so there is no watermark and the stored
tables hold the job's state. After a failure Spark replays the last micro-batch. Each batch ID is
committed atomically with the batch's writes, so an already committed batch is skipped.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.names import col
from spokewise.operators.sketches import approx_balanced_ranges
from spokewise.sources.tables import SCHEMAS, InputTables, enforce_schema
from spokewise.storage.scratch import scratch_scope
from spokewise.storage.store import Transaction, TableStore

ApplyBatch = Callable[[Transaction, DataFrame], None]

TARGET_BATCH_COUNT = 3
MAX_FILES_PER_BATCH = 10_000

_ARRIVALS = "arrivals"
_LAST_BATCH_KEY = "last_batch"


def start(
    stream_df: DataFrame,
    store: TableStore,
    apply_batch: ApplyBatch,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch of ``stream_df`` to the store.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped. Otherwise it stops
    after processing all available data. The checkpoint is kept inside the store, so the two are
    moved or deleted together.
    """
    checkpoint = store.root / "_checkpoint"
    if _LAST_BATCH_KEY in store.notes and not checkpoint.names():
        raise FileNotFoundError(
            f"{checkpoint.uri} is gone, so the stream cannot tell what is new"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get(_LAST_BATCH_KEY, -1):
            with scratch_scope(store.spark), store.change() as txn:
                apply_batch(txn, batch)
                txn.notes[_LAST_BATCH_KEY] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint.uri)


def process_available(
    stream_df: DataFrame, store: TableStore, apply_batch: ApplyBatch
) -> None:
    """Process all data added since the last run. Write empty tables if no batch has ever run."""
    start(stream_df, store, apply_batch).awaitTermination()
    if _LAST_BATCH_KEY not in store.notes:
        with store.change() as txn:
            apply_batch(txn, store.spark.createDataFrame([], stream_df.schema).limit(0))


def read_table_stream(tables: InputTables, name: str, store: TableStore) -> DataFrame:
    """Read an input table as a stream of several micro-batches, with its declared schema.

    A directory, even an empty one, is monitored for new files. A single-file table cannot grow or
    be streamed, so it is split once into several files in the store, which are streamed instead.
    """
    source_path = tables.path(name)
    reader = tables.spark.read
    files = (
        tables.spark.read.schema(_to_ddl_schema(SCHEMAS[name]))
        .parquet(source_path)
        .inputFiles()
    )
    source_df = (
        reader if files else reader.schema(_to_ddl_schema(SCHEMAS[name]))
    ).parquet(source_path)
    typed_df = enforce_schema(source_df, name)
    if files and files[0].endswith(f"/{name}.parquet"):
        if _ARRIVALS not in store:
            store.save(_ARRIVALS, _assign_batch_numbers(typed_df), ["delivery"])
        source_df, (source_path,) = store.read(_ARRIVALS), store.paths(_ARRIVALS)

    files_per_batch = _files_per_batch(len(source_df.inputFiles()))
    stream_reader = tables.spark.readStream.schema(
        _to_ddl_schema(dict(source_df.dtypes) | SCHEMAS[name])
    )
    return enforce_schema(
        stream_reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            source_path
        ),
        name,
    )


def _to_ddl_schema(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{column}` {data_type}" for column, data_type in columns.items())


def _files_per_batch(num_files: int) -> int:
    """Return a batch size that splits the files evenly, capped to avoid too few batches."""
    even_batch_size = math.ceil(num_files / TARGET_BATCH_COUNT)
    max_size_for_target = (num_files - 1) // (TARGET_BATCH_COUNT - 1)
    return max(1, min(even_batch_size, max_size_for_target, MAX_FILES_PER_BATCH))


def _assign_batch_numbers(df: DataFrame) -> DataFrame:
    """Add a ``delivery`` batch number from ranges of the first column, which gives arrival order."""
    order_column = df.columns[0]
    lower_bounds = [
        bound
        for bound, _ in approx_balanced_ranges(df, order_column, TARGET_BATCH_COUNT)
    ]
    batch_number = sum(
        ((col(order_column) >= bound).cast("int") for bound in lower_bounds), lit(0)
    )
    return df.withColumn("delivery", batch_number)
