"""Folder operations on any file system supported by the cluster's Hadoop configuration."""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper that resolves paths relative to a base folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        hadoop = spark._jvm.org.apache.hadoop
        self._hadoop_path = hadoop.fs.Path
        self._pattern = hadoop.fs.GlobFilter
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._jvm = spark._jvm
        self._published: set[str] = set()
        self._retired: deque[tuple[float, str]] = deque()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the default file system if the path has no scheme."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or folder exists."""
        return self._files.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the base path is a file rather than a folder."""
        return self._files.isFile(self._at(""))

    def children(self, name: str = "", prefix: str = "") -> list[str]:
        """List a subfolder's entries starting with ``prefix``, unordered; empty if it is absent."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._at(name), self._pattern(f"{prefix}*"))
        if not len(statuses):
            return []
        # Fetch all paths as one string, since a JVM call per entry costs more than the listing.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{joined_paths[1:-1]}".split(f",{paths[0].getParent().toString()}/")[
            1:
        ]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small file, unless it already exists."""
        with self.staging() as staging_dir:
            with closing(
                self._files.create(self._at(f"{staging_dir}/{name}"))
            ) as stream:
                stream.write(text.encode())
            self.publish(staging_dir, name)

    def make(self, name: str) -> None:
        """Create an empty subfolder."""
        self._files.mkdirs(self._at(name))

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique staging folder name that readers ignore, and delete the folder on exit."""
        name = f"_staging-{uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._at(name), True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The destination must not already exist."""
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {name} to {self.path}/{new_name}")

    def publish(self, staging_dir: str, name: str) -> None:
        """Commit ``name`` by renaming it out of a staging folder, unless it already exists.

        A new parent folder is moved in the same rename, so readers never see it empty.
        """
        path_to_move = name.partition("/")[0]
        if self.exists(path_to_move):
            if self.exists(name):
                return
            path_to_move = name
        self.rename(f"{staging_dir}/{path_to_move}", path_to_move)
        self._published.add(name)

    def retire(self, name: str) -> None:
        """Mark a subfolder for deletion, but only if this instance published it."""
        if name in self._published:
            self._published.remove(name)
            self._retired.append((time.monotonic(), name))

    def sweep(self, keep_seconds: float) -> None:
        """Delete the subfolders that were marked for deletion at least ``keep_seconds`` ago."""
        while self._retired and time.monotonic() - self._retired[0][0] >= keep_seconds:
            self._files.delete(self._at(self._retired.popleft()[1]), True)
