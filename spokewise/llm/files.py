"""Read and write files on shared storage from Spark tasks using Arrow file systems.

Each task attempt writes to a unique file name and returns that name as a row. The rows that Spark
commits form the manifest, so files from failed or duplicate attempts are never read.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from spokewise.storage.paths import SharedPath

MANIFEST = "manifest.parquet"
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access, given a fully qualified path in Spark's format."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file for the current task and return its name and output stream."""
    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
    file_system, fs_path = _resolve_filesystem(folder)
    file_system.create_dir(fs_path)
    return name, file_system.open_output_stream(
        f"{fs_path}/{name}", None, buffer_size=1 << 20
    )


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified output path. Raise if the folder already contains a manifest."""
    path = SharedPath(spark, str(folder))
    if MANIFEST in path.names():
        raise FileExistsError(f"{folder} already has a {MANIFEST}")
    return path.qualified()


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest and add the fully qualified ``path`` of each ``file``."""
    folder = SharedPath(spark, str(folder)).qualified()
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    return manifest.withColumn("path", concat(lit(f"{folder}/"), "file"))


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )
