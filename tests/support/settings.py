"""Context managers that temporarily override the Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession

from spokewise.operators import sizing


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply Spark config overrides and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs by disabling broadcasts, single-task paths and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    size_threshold_patch = mock.patch.multiple(
        sizing, REPORT_BYTES=-1, ONE_TASK_BYTES=-1, MIN_TASK_ROWS=50
    )
    with configured(spark, settings), size_threshold_patch:
        yield
