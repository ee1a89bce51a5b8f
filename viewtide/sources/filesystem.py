"""File and folder operations built on the Hadoop API, so they work on every file system that Spark supports."""

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_GLOB_METACHAR_PATTERN = r"[*?\[\]{}\\]"


def is_glob_pattern(path: str) -> bool:
    """Return whether Spark's readers interpret ``path`` as a glob pattern."""
    return bool(re.search(_GLOB_METACHAR_PATTERN, path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(_GLOB_METACHAR_PATTERN, r"\\\g<0>", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith(("_", "."))


def make_staging_path(folder: str) -> str:
    """Return a unique hidden path inside ``folder`` for staging output before ``publish``."""
    return f"{folder}/_staged-{uuid.uuid4().hex}"


class ManagedFolder(NamedTuple):
    """A folder created and owned by the current run. Only these folders can be deleted through this module."""

    path: str
    remove: Callable[[], object]


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, configured from the Spark session."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(self._conf)

    def setting(self, name: str) -> str | None:
        """Return the value of a Hadoop setting."""
        return self._conf.get(name)

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def has_match(self, pattern: str) -> bool:
        """Return whether a literal path or glob pattern matches any existing path."""
        return bool(self._files.globStatus(self._path(pattern)))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = (
            path.rpartition("/")[2]
            for path in self._paths(self._files.listStatus(self._path(folder)))
        )
        return sorted(name for name in entries if not is_hidden(name))

    def matches(self, folder: str, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern. Both the pattern and the results are relative to ``folder``."""
        statuses = self._files.globStatus(
            self._path(f"{escape_glob(folder)}/{pattern}")
        )
        return [
            "/".join(path.split("/")[-1 - pattern.count("/") :])
            for path in self._paths(statuses)
        ]

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def make_own_folder(self, parent: str, prefix: str = "") -> ManagedFolder:
        """Create a uniquely named folder in ``parent``."""
        folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self.make_folder(folder)
        return ManagedFolder(
            folder, lambda: self._files.delete(self._path(folder), True)
        )

    def make_temporary_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create a uniquely named folder in ``parent`` that is deleted on application exit at the latest."""
        folder = self.make_own_folder(parent, prefix)
        self._files.deleteOnExit(self._path(folder.path))
        return folder

    def read_text(self, path: str) -> str | None:
        """Return the content of a file, or None if it does not exist."""
        if (
            stream := self._unless_gone(
                path, lambda: self._files.open(self._path(path))
            )
        ) is None:
            return None
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file via a staging path, so it becomes visible only when complete."""
        staging_path = make_staging_path(path.rpartition("/")[0])
        stream = self._files.create(self._path(staging_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(staging_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file. This is a no-op if the file has already been moved."""
        self.make_folder(target.rpartition("/")[0])
        moved = self._unless_gone(
            source, lambda: self._files.rename(self._path(source), self._path(target))
        )
        if not moved and self.exists(source) and not self.exists(target):
            raise OSError(f"Could not move {source} to {target}")

    def publish(self, staging_path: str, target: str) -> bool:
        """Rename a completed staging folder to ``target``. Return False if ``target`` already exists."""
        if self.exists(target):
            return False
        if not self._files.rename(
            self._path(staging_path), self._path(target)
        ) and not self.exists(target):
            raise OSError(f"Could not rename {staging_path} to {target}")
        # If a concurrent writer created the target first, Hadoop either rejects the rename or nests our folder in it.
        return not self.exists(staging_path) and not self.exists(
            f"{target}/{staging_path.rsplit('/', 1)[-1]}"
        )

    def _paths(self, statuses: JavaObject) -> list[str]:
        """Return the paths of a listing, fetched from the JVM in a single transfer."""
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
            if paths
            else ""
        )
        return joined.split("\0") if joined else []

    def _unless_gone(
        self, path: str, action: Callable[[], JavaObject]
    ) -> JavaObject | None:
        """Return the result of ``action``, or None if ``path`` does not exist or is removed concurrently."""
        try:
            return action() if self.exists(path) else None
        except Py4JJavaError:
            if self.exists(path):
                raise
            return None
