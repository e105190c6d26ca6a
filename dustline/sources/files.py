"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the folder's entries in sorted order, excluding the hidden ones that Spark also ignores."""
        if not self.exists():
            return []
        return [
            name
            for name in self._relative(self._fs.listStatus(self._path))
            if not name.startswith(("_", "."))
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under the folder that match a glob pattern such as ``*/*``."""
        return self._relative(self._fs.globStatus((self / pattern)._path))

    def _relative(self, statuses) -> list[str]:
        if not statuses:
            return []
        # A table may have thousands of batches, so fetch their paths from the JVM as a single string: {a,b,c}.
        apache = self.spark._jvm.org.apache
        listing = (
            ","
            + apache.commons.lang3.ArrayUtils.toString(
                apache.hadoop.fs.FileUtil.stat2Paths(statuses)
            )[1:-1]
        )
        return sorted(listing.split(f",{self._fs.makeQualified(self._path)}/")[1:])

    def read_bytes(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches any file or folder."""
        return bool(self._fs.globStatus(self._path))

    def make_folder(self) -> "Location":
        self._fs.mkdirs(self._path)
        return self

    def make_temporary_child(self, name: str) -> "Location":
        """Create a subfolder that is deleted when the application exits. It must not already exist."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        child.make_folder()
        self._fs.deleteOnExit(child._path)
        return child

    def remove_if_temporary(self) -> None:
        """Delete this folder now if it was created by ``make_temporary_child``; otherwise do nothing."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    def rename_to(self, target: "Location") -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def add_once(
        self, name: str, write_fn: Callable[["Location"], object]
    ) -> "Location":
        """Call ``write_fn`` on a hidden staging path, then commit by renaming it. No-op if ``name`` already exists."""
        target = self / name
        if not target.exists():
            staging = self / f"_draft-{uuid.uuid4().hex}"
            write_fn(staging)
            staging.rename_to(target)
        return target

    def add_file(self, name: str, content: bytes = b"") -> None:
        """Write a small file to the folder, unless one with that name already exists."""

        def write_content(staging: Location) -> None:
            with closing(self._fs.create(staging._path, False)) as stream:
                stream.write(content)

        self.add_once(name, write_content)
