"""Directory listing and small metadata file I/O on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A file system path, accessed using a Spark session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._file_system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            item.getPath().getName()
            for item in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden entry, sorted by name."""
        statuses = self._file_system.listStatus(self._location)
        sizes = sorted((item.getPath().getName(), item.getLen()) for item in statuses)
        return {name: size for name, size in sizes if not name.startswith((".", "_"))}

    def made(self) -> Folder:
        """Create this folder if it does not exist and return it."""
        self._file_system.mkdirs(self._location)
        return self

    def rename_to(self, target: Folder) -> None:
        """Rename this path to `target`, which must not already exist."""
        self._file_system.mkdirs(target._location.getParent())
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise FileExistsError(f"another run has already written {target.path}")

    def temporary_child(self, name: str) -> Folder:
        """Create a subfolder that is deleted on application exit. It must not already exist."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        self._file_system.deleteOnExit(child.made()._location)
        return child

    @contextmanager
    def workspace(self) -> Iterator[Folder]:
        """Yield a uniquely named temporary subfolder and delete it when the context exits."""
        child = self.temporary_child(uuid.uuid4().hex)
        try:
            yield child
        finally:
            self._file_system.delete(child._location, True)
            self._file_system.cancelDeleteOnExit(child._location)

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open((self / name)._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        self.create_file(name, json.dumps(content).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._location)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename_to(self / name)

    @cached_property
    def _location(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
