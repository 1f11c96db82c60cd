"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import copy

from pyspark.sql import SparkSession

from raincheck.errors import MissingInput


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Return the input path or glob pattern, raising ``MissingInput`` if it matches nothing."""
    location = Location(spark, path)
    if not location.has_matches():
        raise MissingInput(f"input not found: {path}")
    return location.path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A local, HDFS or object-store path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._path = self._new_path(child.path)
        return child

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in any process."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def has_matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches any file or directory."""
        return bool(self._files.globStatus(self._path))

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate in the JVM, since fetching a long listing entry by entry over Py4J takes seconds.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes().decode()

    def publish_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self.path}")

    def publish_folder(self, write: Callable[[str], None]) -> None:
        """Call ``write`` on a staging directory hidden from Spark readers, then rename it to this path."""
        staging_dir = Location(
            self.spark, f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
        )
        write(staging_dir.path)
        if not self._files.rename(staging_dir._path, self._path):
            raise OSError(f"could not create {self.path}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Location"]:
        """Create a uniquely named subdirectory and delete it when the ``with`` block exits."""
        child = self._new_child(prefix)
        try:
            yield child
        finally:
            child._files.delete(child._path, True)

    def child_until_exit(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        child._files.deleteOnExit(child._path)
        return child

    def _new_child(self, prefix: str) -> "Location":
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child._files.mkdirs(child._path)
        return child
