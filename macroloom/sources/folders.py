"""Folder operations and versioned publishing on any file system that Spark can write to."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

_DRAFT_MARK = "_COMMITTING"
_COMMIT_MARK = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"(?P<number>\d{10})-(?P<kind>[a-z]+)-[0-9a-f]{8}")


class Folder:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list if the folder is missing."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob, keyed by name."""
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in self._entries(pattern)
        }

    def _entries(self, pattern: str) -> list:
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return list(self._files.listStatus(self._location, glob_filter))

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"can't move {self.path} to {target.path}")

    def n_bytes(self) -> int:
        return self._files.getContentSummary(self._location).getLength()

    def absolute(self) -> str:
        """Return the fully qualified URI, which resolves identically in every process."""
        return self._files.makeQualified(self._location).toString()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


@dataclass
class Version:
    """A numbered, immutable version stored in its own subfolder.

    The writer may set ``note`` to store a short text with the commit, or ``withdrawn`` to discard
    the version.
    """

    folder: Folder
    number: int
    kind: str
    withdrawn: bool = False

    @cached_property
    def note(self) -> str:
        return self.folder.read_text(_COMMIT_MARK)


class VersionedFolder:
    """A folder that is updated by adding new versions instead of overwriting files.

    A version becomes visible only once its commit marker is written. An interrupted run therefore
    leaves the previous version current, and files are never deleted while being read.
    There is no locking: a single writer is assumed, and it aborts if it detects a conflict.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version in reversed(self._listed()):
            if (version.folder / _COMMIT_MARK).exists():
                yield version

    def current_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return next((version.number for version in self.newest_first()), 0)

    def current(self) -> Folder:
        """Return the folder of the latest committed version."""
        for version in self.newest_first():
            return version.folder
        raise FileNotFoundError(f"nothing has been published in {self.folder.path}")

    @contextmanager
    def publish(self, kind: str = "edition") -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        next_number = max((version.number for version in self._listed()), default=0) + 1
        version_folder = self.folder / f"{next_number:010d}-{kind}-{uuid4().hex[:8]}"
        version = Version(version_folder, next_number, kind)
        version.note = ""
        yield version
        if version.withdrawn:
            version_folder._files.delete(version_folder._location, True)
            return
        latest = next(self.newest_first(), None)
        if latest and latest.number >= next_number:
            raise OSError(
                f"another writer has published in {self.folder.path} meanwhile"
            )
        # Write and then rename, so that the commit marker appears atomically.
        version_folder.write_text(_DRAFT_MARK, version.note)
        (version_folder / _DRAFT_MARK).move_to(version_folder / _COMMIT_MARK)

    def _listed(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self.folder.names("[0-9]*-*-*"))
        )
        return [
            Version(self.folder / m.string, int(m["number"]), m["kind"])
            for m in matches
        ]


def resolve_current_version(folder: Folder) -> Folder:
    """Return the latest committed version's folder, or ``folder`` itself if there is none."""
    return next(
        (version.folder for version in VersionedFolder(folder).newest_first()), folder
    )
