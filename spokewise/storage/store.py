"""Named Parquet tables in a job's output directory, with atomic multi-table commits.

Spark's overwrite mode deletes the old table before writing the new one, so a failure in between
loses both. Here every write goes to a new directory, and a small versioned manifest, written last,
lists each table's paths. Job progress is recorded in the same manifest, so a job can resume
without repeating committed work. A store supports only one writing job at a time.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from posixpath import basename, dirname
from typing import Any, TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokewise.functions.names import cols
from spokewise.storage.paths import OwnedFolder, SharedPath
from spokewise.storage.scratch import scratch_dir

# Zstandard compresses joined text data far better than Snappy. Keyed buckets are sized by their
# bytes on disk and rewritten often, so they use the session's codec instead.
_ZSTD_OPTIONS = {"compression": "zstd"}
_MANIFEST_DIR = "_manifests"
_TARGET_TABLE_COLUMN = "to_table"
_WRITE_ID_COLUMN = "write"
# Partition discovery reads name=value directories as columns, so tables cannot use these names.
RESERVED_COLUMNS = (_TARGET_TABLE_COLUMN, _WRITE_ID_COLUMN)


class _TableMetadata(TypedDict):
    schema: dict[str, Any]
    paths: list[str]


class _TableReader:
    """Read access to a set of tables whose paths are relative to ``root``."""

    def __init__(self, root: SharedPath, tables: dict[str, _TableMetadata]):
        self.spark = root.spark
        self.root = root
        self.tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read the table as a DataFrame."""
        return self._load(self._table(name))

    def paths(self, name: str) -> list[str]:
        """Return the table's Parquet directories, which external tools can read directly."""
        return [(self.root / path).uri for path in self._table(name)["paths"]]

    def partitions(self, name: str, column: str) -> list[str]:
        """Return the partition values listed for ``column``; empty if the table does not exist."""
        dir_names = map(basename, self.tables[name]["paths"] if name in self else [])
        return [
            dir_name.partition("=")[2]
            for dir_name in dir_names
            if dir_name.startswith(f"{column}=")
        ]

    def read_partitions(
        self, name: str, column: str, values: Collection[str]
    ) -> DataFrame:
        """Read the given partitions without listing the table's other directories."""
        paths = self._partition_paths(name, column, values)
        return self._load({"schema": self._table(name)["schema"], "paths": paths})

    def _partition_paths(
        self, name: str, column: str, values: Collection[str]
    ) -> list[str]:
        partition_dirs = {f"{column}={value}" for value in values}
        return [
            path
            for path in self._table(name)["paths"]
            if basename(path) in partition_dirs
        ]

    def _table(self, name: str) -> _TableMetadata:
        if name not in self.tables:
            raise KeyError(f"no table {name!r} is saved in {self.root.uri}")
        return self.tables[name]

    def _load(self, metadata: _TableMetadata) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        if not metadata["paths"]:
            return self.spark.createDataFrame([], schema).limit(0)
        base_path = self.root / metadata["paths"][0].partition("/")[0]
        reader = self.spark.read.schema(schema).option("basePath", base_path.uri)
        df = reader.parquet(*[(self.root / path).uri for path in metadata["paths"]])
        return df.select(cols(schema.names))

    def _children(self, path: str) -> list[str]:
        return [
            f"{path}/{name}"
            for name in (self.root / path).names()
            if name[0] not in "._"
        ]


class TableStore(_TableReader):
    """The tables committed under ``root``, or in a new scratch directory if no root is given.

    A job that records its progress here passes its name as ``job``, so no other job resumes from it.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, *, job: str | None = None
    ):
        root_dir = SharedPath(spark, root or scratch_dir(spark, "store"))
        manifest = {"version": 0, "notes": {}, "tables": {}}
        if manifest_files := [
            name
            for name in (root_dir / _MANIFEST_DIR).names()
            if name.endswith(".json")
        ]:
            manifest = json.loads(
                (root_dir / _MANIFEST_DIR / manifest_files[-1]).read_text()
            )
        super().__init__(root_dir, manifest["tables"])
        self.notes: dict[str, Any] = manifest["notes"]
        self._version: int = manifest["version"]
        self._own_folders: dict[str, OwnedFolder] = {}
        self._lock = threading.Lock()
        if job and self.notes.setdefault("job", job) != job:
            raise ValueError(
                f"{root_dir.uri} holds the progress of {self.notes['job']}, not {job}"
            )

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits its writes and ``notes`` atomically on success."""
        txn = Transaction(self.root, dict(self.tables))
        yield txn
        self._commit(txn)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table in its own transaction and return the saved table."""
        with self.change() as txn:
            return txn.replace(name, df, partition_by)

    def unused_paths(self) -> list[str]:
        """List paths orphaned by overwrites and interrupted writes, for a retention job to delete.

        A run deletes only the superseded directories that it wrote itself.
        """
        table_dirs = [name for name in self.root.names() if not name.startswith("_")]
        child_paths = [
            path for table_dir in table_dirs for path in self._children(table_dir)
        ]
        write_dirs = {
            path
            for path in child_paths
            if basename(path).startswith(f"{_WRITE_ID_COLUMN}=")
        }
        referenced = {path for table in self.tables.values() for path in table["paths"]}
        partly_referenced = {dirname(path) for path in referenced} & write_dirs
        partition_dirs = {
            path
            for write_dir in partly_referenced
            for path in self._children(write_dir)
        }
        return sorted(
            (self.root / path).uri
            for path in (write_dirs | partition_dirs) - referenced - partly_referenced
        )

    def _commit(self, txn: Transaction) -> None:
        with self._lock:
            version = self._version + 1
            notes = self.notes | txn.notes
            tables = self.tables | {name: txn.tables[name] for name in txn.changed}
            manifest = json.dumps(
                {"version": version, "notes": notes, "tables": tables}
            )
            (self.root / _MANIFEST_DIR / f"{version:012d}.json").publish_text(manifest)
            # Retain the previous version for queries that are still reading it.
            in_use = _referenced_folders(tables) | _referenced_folders(self.tables)
            self._version, self.notes, self.tables = version, notes, tables
            self._own_folders |= txn.folders
            for path in self._own_folders.keys() - in_use:
                self._own_folders.pop(path).remove()


class Transaction(_TableReader):
    """Staged writes and ``notes`` that become visible when :meth:`TableStore.change` commits.

    Reads through the transaction include its uncommitted writes.
    """

    def __init__(self, root: SharedPath, tables: dict[str, _TableMetadata]):
        super().__init__(root, tables)
        self.notes: dict[str, Any] = {}
        self.changed: set[str] = set()
        self.folders: dict[str, OwnedFolder] = {}

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written table."""
        self._point(
            name, df.schema, [self._write(name, df, partition_by, **_ZSTD_OPTIONS)]
        )
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df``, creating the table if needed. Return the new rows cast to its schema."""
        if name not in self:
            return self.replace(name, df, partition_by)
        schema = StructType.fromJson(self.tables[name]["schema"])
        path = self._write(
            name,
            df.select(cols(schema.names)).to(schema),
            partition_by,
            **_ZSTD_OPTIONS,
        )
        self._point(name, schema, [*self.tables[name]["paths"], path])
        return self._load({"schema": schema.jsonValue(), "paths": [path]})

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        values: Collection[str] | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, or all partitions if ``values`` is None.

        The partition ``column`` appears only in directory names, not in the table schema.
        """
        retained_paths = []
        if values is not None:
            replaced_paths = set(self._partition_paths(name, column, values))
            retained_paths = [
                path
                for path in self._table(name)["paths"]
                if path not in replaced_paths
            ]
        new_paths = self._children(self._write(name, df, [column]))
        self.folders |= {
            path: OwnedFolder(self.spark, (self.root / path).uri) for path in new_paths
        }
        self._point(name, df.drop(column).schema, retained_paths + new_paths)

    def split(
        self,
        label: str,
        df: DataFrame,
        target_table: Column,
        tables: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite several tables in one pass over ``df``.

        ``target_table`` gives each row's destination, and ``tables`` maps table names to columns.
        """
        new_paths = self._children(
            self._write(
                label,
                df.withColumn(_TARGET_TABLE_COLUMN, target_table),
                [_TARGET_TABLE_COLUMN],
            )
        )
        for name, columns in tables.items():
            paths = [
                path
                for path in new_paths
                if basename(path) == f"{_TARGET_TABLE_COLUMN}={name}"
            ]
            self._point(
                name, StructType([df.schema[column] for column in columns]), paths
            )

    def _point(self, name: str, schema: StructType, paths: list[str]) -> None:
        self.tables[name] = {"schema": schema.toNullable().jsonValue(), "paths": paths}
        self.changed.add(name)

    def _write(
        self, label: str, df: DataFrame, partition_by: Sequence[str], **options: str
    ) -> str:
        # The "w" prefix stops Spark from inferring a numeric type for the random write ID.
        write_dir = (self.root / label).new_folder(f"{_WRITE_ID_COLUMN}=w")
        df.write.options(**options).partitionBy(*partition_by).parquet(write_dir.uri)
        path = f"{label}/{basename(write_dir.uri)}"
        self.folders[path] = write_dir
        return path


def _referenced_folders(tables: Mapping[str, _TableMetadata]) -> set[str]:
    """Return the paths referenced by the tables, plus their parent ``label/write`` directories."""
    paths = {path for table in tables.values() for path in table["paths"]}
    return paths | {"/".join(path.split("/")[:2]) for path in paths}
