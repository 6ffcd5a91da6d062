"""File and directory operations via the Hadoop FileSystem API, for any storage Spark writes to."""

import os
import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Write options that skip the _SUCCESS marker, for output read only after its writer commits it.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class TemporaryFolder:
    """A newly created directory that is deleted on exit when used as a context manager."""

    path: str
    remove: Callable[[], object]

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


class Files:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths as one string to avoid a JVM round trip per entry.
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def temporary_folder(self, parent: str) -> TemporaryFolder:
        """Create a temporary directory in ``parent``. Only these directories can be deleted."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        return TemporaryFolder(
            temp_dir, lambda: self._system.delete(self._path(temp_dir), True)
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def ensure_moved(self, source: str, target: str) -> None:
        """Move idempotently, tolerating the same rename by a concurrent or earlier caller."""
        try:
            self.move(source, target)
        except (OSError, Py4JJavaError):
            if not self.exists(target):
                raise

    def agree_on(self, path: str, content: str) -> str:
        """Atomically create a small file if absent and return its contents (first writer wins)."""
        if not self.exists(path):
            with self.temporary_folder(path.rpartition("/")[0]) as temp_dir:
                self.create(f"{temp_dir}/offer", content)
                temp_file = self._path(f"{temp_dir}/offer")
                target = self._path(path)
                if self._system.getScheme() != "file":
                    self._system.rename(temp_file, target)
                else:
                    # A local rename would overwrite an existing target, so use a hard link.
                    with suppress(FileExistsError):
                        os.link(temp_file.toUri().getPath(), target.toUri().getPath())
        return self.read(path)

    def create(self, path: str, content: str | bytes) -> None:
        """Create a small file. Fails if the path already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def read(self, path: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()
