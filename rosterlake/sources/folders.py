"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already published to the target path."""


class Folder:
    """A file system path with the metadata operations needed for staged writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0])

    @property
    def pattern(self) -> str:
        """The path with glob characters such as `[` escaped, so Spark reads it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def modified_at(self) -> datetime:
        """Return the modification time as a naive UTC datetime."""
        millis = self._fs.getFileStatus(self._hadoop_path).getModificationTime()
        return datetime(1970, 1, 1) + timedelta(milliseconds=millis)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def glob(self, pattern: str) -> list[Folder]:
        """Return the subfolders that match a glob pattern, sorted by path."""
        glob_path = Folder(self.spark, f"{self.pattern}/{pattern}")
        matches = self._fs.globStatus(glob_path._hadoop_path) or []
        paths = sorted(match.getPath().toString() for match in matches)
        return [Folder(self.spark, path) for path in paths]

    def publish_as(self, target: Folder) -> None:
        """Rename this folder so that all of its files appear at `target` atomically."""
        self._fs.mkdirs(target._hadoop_path.getParent())
        renamed = not target.exists() and self._fs.rename(
            self._hadoop_path, target._hadoop_path
        )
        # If the target is created after the existence check, Hadoop moves the folder *into* it.
        if not renamed or (target / self.name).exists():
            raise ConcurrentWriteError(f"could not publish {target.path}")

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new staging subfolder, hidden from readers and deleted unless published."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._fs.delete(staging_dir._hadoop_path, True)

    @contextmanager
    def until_done(self) -> Iterator[Folder]:
        """Yield a new subfolder that is deleted on success and retained on failure."""
        pending_dir = self / f"pending-{uuid.uuid4().hex}"
        yield pending_dir
        self._fs.delete(pending_dir._hadoop_path, True)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
