"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spokewise.session import build_session
from tests.support import tables
from tests.support.settings import as_if_large

# Test queries are tiny, so JVM startup time matters more than full JIT optimization.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        # Skip checksum files, which double the cost of each small write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Use a time zone far from UTC to expose dates that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DataFolders(dict):
    """Map dataset names to directories. Only samples such as sf0.01 require TEST_DATA_DIR."""

    def __missing__(self, size: str) -> str:
        return f"{os.environ['TEST_DATA_DIR']}/{size}"


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return directories for three sample scale factors and three small generated datasets."""
    directories = DataFolders()
    datasets = {"tidy": tables.CLEAN_TABLES, "messy": tables.messy(), "empty": {}}
    for name, rows_by_table in datasets.items():
        directories[name] = tables.write_tables(
            tmp_path_factory.mktemp(name), **rows_by_table
        )
    return directories


@pytest.fixture(params=["sf0.01", "messy"])
def data_dir(request: pytest.FixtureRequest, data_dirs: dict[str, str]) -> str:
    return data_dirs[request.param]


@pytest.fixture
def large(spark: SparkSession) -> Iterator[None]:
    """Force every operator to use its large-table code path."""
    with as_if_large(spark):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("large")
