"""Directory listings, atomic writes and JSON metadata on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class ScratchFolder(NamedTuple):
    """A temporary directory for intermediate results, with a callback to delete it early."""

    path: str
    remove: Callable[[], None]


class Folder:
    """A directory that may not exist yet. Its entries are created atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._java = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._entry(""))

    def is_same_as(self, path: str) -> bool:
        """Return whether ``path`` and this directory have the same fully qualified path."""
        other = self._hadoop_path(path)
        qualified = other.getFileSystem(self._system.getConf()).makeQualified(other)
        return self._system.makeQualified(self._entry("")).equals(qualified)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._system.exists(self._entry(name))

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with ``prefix``, with the prefix removed."""
        if not self.exists():
            return []
        # Fetch the listing as a single string to avoid several Py4J calls per entry.
        statuses = self._system.listStatus(self._entry(""))
        paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            getattr(self._java, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        basenames = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(
            name.removeprefix(prefix) for name in basenames if name.startswith(prefix)
        )

    def modified_millis(self, name: str) -> int:
        """Return an entry's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._entry(name)).getModificationTime()

    @contextmanager
    def creating(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path that is renamed to ``name`` on success.

        Spark ignores names that start with an underscore, so readers never see a partial write.
        """
        staging_name = f"_attempt-{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        if self.holds(name) or not self._system.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise OSError(
                f"could not create {self.path}/{name}; is another job writing there?"
            )

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Like ``creating``, but replace any existing entry once the new one is fully written.

        The previous entry is moved to ``_replaced`` as a backup.
        """
        backup = f"_replaced/{name}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4()}"
        try:
            with self.creating(name) as path:
                yield path
                if self.holds(name):
                    self._system.mkdirs(self._entry("_replaced"))
                    self._system.rename(self._entry(name), self._entry(backup))
        finally:
            if not self.holds(name) and self.holds(backup):
                self._system.rename(self._entry(backup), self._entry(name))

    def new_scratch(self) -> ScratchFolder:
        """Create a scratch directory that is deleted on application exit unless removed earlier."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._system.mkdirs(self._entry(name))
        self._system.deleteOnExit(self._entry(name))

        def remove() -> None:
            self._system.delete(self._entry(name), True)
            self._system.cancelDeleteOnExit(self._entry(name))

        return ScratchFolder(f"{self.path}/{name}", remove)

    def new_scratch_path(self) -> str:
        """Return a unique scratch path that is deleted on application exit."""
        return f"{self.new_scratch().path}/rows"

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield the path of a temporary directory that is deleted when the context exits."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._system.mkdirs(self._entry(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(self._entry(name), True)

    def write_note(self, name: str, metadata: dict[str, Any]) -> None:
        """Atomically create a small JSON metadata file."""
        with self.creating(name) as path:
            stream = self._system.create(self._hadoop_path(path), False)
            try:
                stream.write(json.dumps(metadata, default=str).encode())
            finally:
                stream.close()

    def read_note(self, name: str) -> dict[str, Any]:
        """Read a small JSON metadata file."""
        stream = self._system.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")
