"""Path utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or the local disk, with a ``pathlib``-style interface."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self._location.getName()

    @property
    def parent(self) -> Folder:
        return Folder(
            self.spark, self._fs.makeQualified(self._location).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def is_file(self) -> bool:
        return self._fs.isFile(self._location)

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._location).getModificationTime()

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(
                f"{self.path} exists already and will not be overwritten"
            )

    def mkdir(self) -> None:
        self._fs.mkdirs(self._location)

    def rename(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not exist."""
        target.require_absent()
        if not self._fs.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def glob(self, pattern: str) -> list[Folder]:
        statuses = self._statuses(pattern)
        return [Folder(self.spark, status.getPath().toString()) for status in statuses]

    def names(self, pattern: str) -> list[str]:
        """Return the names matching ``pattern``, using a third as many JVM calls as ``glob``."""
        return [status.getPath().getName() for status in self._statuses(pattern)]

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file matching ``pattern``."""
        return [status.getLen() for status in self._statuses(pattern)]

    def holds(self, pattern: str) -> bool:
        """Return whether any path matches ``pattern``."""
        return bool(self._statuses(pattern))

    def write_text(self, name: str, text: str) -> None:
        """Create the small file ``name`` in this folder; it must not exist yet."""
        stream = self._fs.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of the small file ``name`` in this folder."""
        stream = self._fs.open((self / name)._location)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _statuses(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._location.suffix(f"/{pattern}")) or []


class StagingFolder(Folder):
    """A new, hidden folder for staging output that is published atomically.

    Staging folders are the only folders this package deletes, so it can never delete one created
    by an earlier run or another process.
    """

    def __init__(self, target: Folder):
        super().__init__(
            target.spark, f"{target.parent.path}/_drafts/{uuid.uuid4().hex}"
        )

    def publish(self, target: Folder) -> None:
        """Commit the staged output by renaming it to ``target``, which must not exist."""
        self.rename(target)

    def change_suffix(self, old: str, new: str) -> None:
        """Change the extension of the staged files, since Spark chooses it when writing."""
        for file in self.glob(f"*{old}"):
            file.rename(self / (file.name.removesuffix(old) + new))

    def discard(self) -> None:
        self._fs.delete(self._location, True)


class Bookmark:
    """A small tuple of non-negative integers that a job persists between runs.

    The values are encoded in the name of an empty marker folder, so a rename updates them
    atomically and leaves no stale markers.
    """

    def __init__(self, parent: Folder, name: str):
        self.name = name
        self._holder = parent / f"_{name}"

    def read(self) -> tuple[int, ...]:
        """Return the last written values, or an empty tuple if there are none."""
        return tuple(
            int(part)
            for marker in self._holder.glob("*")
            for part in marker.name.split("-")
        )

    def write(self, *values: int) -> None:
        target = self._holder / "-".join(map(str, values))
        markers = self._holder.glob("*")
        if not markers:
            target.mkdir()
        elif not target.exists():
            markers[0].rename(target)


@contextmanager
def creating(target: Folder) -> Iterator[StagingFolder]:
    """Yield a staging folder to write to, and publish it as ``target`` if the block succeeds."""
    target.require_absent()
    staging = StagingFolder(target)
    try:
        yield staging
        staging.publish(target)
    finally:
        staging.discard()
