"""A minimal Hadoop FileSystem wrapper for the sinks, usable on any storage configured in Spark."""

from __future__ import annotations

import time
import uuid
from datetime import timedelta

from pyspark.sql import SparkSession

# Embedded in every name this run generates. The run may only delete paths containing this ID.
_RUN_ID = uuid.uuid4().hex[:20]


class Folder:
    """A folder on HDFS, an object store or the local disk. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def location(self, name: str = "") -> str:
        return f"{self.path}/{name}" if name else self.path

    def _at(self, name: str):
        return self._hadoop_path(self.location(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._at(""))

    def file_size(self) -> int:
        return self._fs.getFileStatus(self._at("")).getLen()

    def create(self, name: str = "") -> None:
        """Create the folder, or the named subfolder, if it does not exist."""
        if not (self.exists(name) or self._fs.mkdirs(self._at(name))):
            raise OSError(f"could not create {self.location(name)}")

    def names(self, pattern: str, min_age: timedelta | None = None) -> list[str]:
        """List relative paths matching a glob pattern, excluding any modified within `min_age`."""
        statuses = self._fs.globStatus(self._at(pattern)) or []
        if min_age:
            cutoff_ms = 1000 * (time.time() - min_age.total_seconds())
            statuses = [
                status
                for status in statuses
                if status.getModificationTime() <= cutoff_ms
            ]
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def new_name(self, prefix: str = "") -> str:
        """Generate a unique file or folder name containing this run's ID."""
        return f"{prefix}{_RUN_ID}{uuid.uuid4().hex[-14:]}"

    def made(self, name: str) -> bool:
        """Return whether the path is, or is under, one generated by `new_name` in this run."""
        return _RUN_ID in name

    def discard(self, name: str) -> None:
        """Recursively delete a path from this run's `new_name`. Refuse to delete any other path."""
        if not self.made(name):
            raise ValueError(f"{self.location(name)} was not written by this run")
        self._fs.delete(self._at(name), True)

    def publish(self, staging_name: str, name: str) -> bool:
        """Rename staged output to `name`. If `name` exists, delete the output and return False.

        Rename is not atomic on every file system, so concurrent writers to the same name must
        write identical contents.
        """
        if not self.exists(name):
            self._fs.mkdirs(self._at(name).getParent())
            if self._fs.rename(self._at(staging_name), self._at(name)):
                return True
            if not self.exists(name):
                raise OSError(f"could not create {self.location(name)}")
        self.discard(staging_name)
        return False

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small file, staging it to hide partial writes. Return False if it exists."""
        staging_name = self.new_name("_draft-")
        stream = self._fs.create(self._at(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.publish(staging_name, name)
