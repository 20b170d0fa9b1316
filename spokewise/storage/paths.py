"""Path utilities for the cluster's file system, backed by the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or directory accessible to every executor."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the path with its scheme and host, so it resolves identically on every node."""
        file_system, path = self._open()
        return file_system.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self._open()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def matches_any(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        file_system, path = self._open()
        return bool(file_system.globStatus(path))

    def matching_uris(self) -> list[str]:
        """Expand this path as a glob pattern and return the percent-encoded URIs."""
        file_system, path = self._open()
        return [
            status.getPath().toUri().toString()
            for status in file_system.globStatus(path) or []
        ]

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        file_system, path = self._open()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically write ``text`` to this file, which must not already exist."""
        file_system, path = self._open()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.uri} was written by another job")

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Return a unique subdirectory path without creating it."""
        return OwnedFolder(self.spark, (self / f"{prefix}{uuid.uuid4().hex}").uri)

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(SharedPath):
    """A directory created by the current run. A run may delete only directories it owns."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        file_system, path = self._open()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        file_system, path = self._open()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
