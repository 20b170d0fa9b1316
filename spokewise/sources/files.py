"""Read directories of files as DataFrames, with file_id, folder and file_name metadata.

Files are discovered recursively using a case-insensitive glob on the file name.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    url_decode,
    xxhash64,
)

from spokewise.storage.paths import SharedPath

WORKBOOK_FILES = "*.xlsx"
CSV_FILES = "*.csv"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_files(
    spark: SparkSession, path: str, pattern: str, *, up_to_bytes: int | None = None
) -> DataFrame:
    """Return one row per file with its full ``content``, which can be up to 2 GB."""
    files = spark.read.load(path, "binaryFile", **_glob_options(pattern))
    if up_to_bytes is not None:
        files = files.filter(col("length") <= up_to_bytes)
    return files.select(*_file_metadata_columns(), "content")


def read_file_stream(
    spark: SparkSession, path: str, pattern: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream files as they arrive, with the same schema as :func:`read_files`."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, **_glob_options(pattern)
    )
    return files.select(*_file_metadata_columns(), "content")


def list_large_files(
    spark: SparkSession, path: str, pattern: str, threshold_bytes: int
) -> DataFrame:
    """List files larger than ``threshold_bytes`` without opening them."""
    files = spark.read.load(path, "binaryFile", **_glob_options(pattern))
    return files.filter(col("length") > threshold_bytes).select(
        _file_metadata_columns()
    )


def list_skipped_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """List the empty and hidden files that Spark skips, setting ``problem`` for hidden files."""
    files = spark.read.load(path, "binaryFile", **_glob_options(pattern))
    # Pass the JVM array of paths directly to avoid a Py4J round trip per element.
    listed = _build_file_metadata(spark, files._jdf.inputFiles())
    empty_files = listed.join(
        files.select(_file_metadata_columns()[0]), "file_id", "left_anti"
    )

    hidden_uris, root = [], SharedPath(spark, path)
    for depth in itertools.count():
        if not (root / ("*/" * depth + "*")).matches_any():
            break
        hidden_uris += (
            root / ("*/" * depth + f"[_.]{_case_insensitive_glob(pattern)}")
        ).matching_uris()
    problem = lit("its name starts with _ or a dot").alias("problem")
    hidden_files = _build_file_metadata(spark, hidden_uris).select("*", problem)
    return empty_files.unionByName(hidden_files, allowMissingColumns=True)


def read_lines(
    spark: SparkSession, path: str, pattern: str, threshold_bytes: int
) -> DataFrame:
    """Read files over ``threshold_bytes`` as lines of ``text``; (block, place) is the sort key."""
    lines = spark.read.text(path, lineSep="\n", **_glob_options(pattern))
    return lines.filter(col("_metadata.file_size") > threshold_bytes).select(
        _file_metadata_columns()[0],
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("text"),
    )


def _glob_options(pattern: str) -> dict[str, str]:
    return {
        "pathGlobFilter": _case_insensitive_glob(pattern),
        "recursiveFileLookup": "true",
    }


def _case_insensitive_glob(pattern: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in pattern)


def _build_file_metadata(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    uri_column = explode(lit(uris).cast("array<string>")).alias("uri")
    return (
        spark.range(1, numPartitions=1)
        .select(uri_column)
        .select(_file_metadata_columns("uri"))
    )


def _file_metadata_columns(uri: str = "_metadata.file_path") -> list[Column]:
    path = regexp_replace(uri, r"\A(\w+:)///", "$1/")
    parts = split(url_decode(replace(path, lit("+"), lit("%2B"))), "/")
    # Hash the path so the id stays stable when other files are added or removed.
    return [
        xxhash64(path).alias("file_id"),
        element_at(parts, -2).alias("folder"),
        element_at(parts, -1).alias("file_name"),
    ]
