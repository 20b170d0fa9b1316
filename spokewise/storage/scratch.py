"""Intermediate tables in the cluster's shared checkpoint directory.

They survive executor loss and are deleted when their scope ends or, if unscoped, at application exit.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from spokewise.storage.paths import OwnedFolder, SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], OwnedFolder] = {}
_scope_folder: ContextVar[OwnedFolder | None] = ContextVar("scope_folder", default=None)
_table_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``df`` once, write it to scratch space and return the written table.

    Use this for results that are reused or built iteratively. Unlike caching, it truncates the
    lineage and gives Spark accurate size statistics for join planning.
    """
    spark = df.sparkSession
    table_dir = _current_folder(spark).new_folder("table-")
    df.write.partitionBy(*partition_by).parquet(table_dir.uri)
    materialized_df = spark.read.schema(df.schema).parquet(table_dir.uri)
    _table_folders[materialized_df] = table_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        _table_folders.pop(df).remove()


def replace(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's result, then release the one it was computed from."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with named aggregates computed over the whole table."""
    materialized_df = materialize(df)
    return materialized_df, dict(
        zip(metrics, materialized_df.agg(*metrics.values()).first())
    )


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in scratch space."""
    return _current_folder(spark).new_folder(f"{prefix}-").uri


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch tables on exit, so long-running jobs do not accumulate them.

    Yields a function that materializes a result in the enclosing scope, so it outlives the block.
    """
    outer_context = copy_context()
    scope_dir = _current_folder(spark).new_folder("scope-")
    token = _scope_folder.set(scope_dir)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scope_folder.reset(token)
        scope_dir.remove()


def _current_folder(spark: SparkSession) -> OwnedFolder:
    if scope_dir := _scope_folder.get():
        return scope_dir
    checkpoint_dir = _checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        app_dir = SharedPath(spark, checkpoint_dir).new_folder("spokewise-")
        app_dir.remove_at_exit()
        _application_folders[key] = app_dir
    return _application_folders[key]


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
