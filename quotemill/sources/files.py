"""File operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any path that Spark can read.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def children(self, folder: str) -> list[str]:
        """Return the entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the paths matching the glob ``pattern``, relative to ``folder``."""
        escaped_folder = re.sub(r"[][{}*?]", r"\\\g<0>", folder)
        matches = (
            self._system.globStatus(self._path(f"{escaped_folder}/{pattern}")) or ()
        )
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        ]

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if ``path`` already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a new staging folder hidden from readers of ``parent``, and delete it on success.

        If the block raises, the folder is kept because recovery may need its contents.
        """
        staging_path = f"{parent}/_staging/{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(staging_path))
        yield staging_path
        self._system.delete(self._path(staging_path), True)
