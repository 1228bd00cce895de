"""Basic file operations on any Hadoop-compatible file system."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on local disk, HDFS or an object store."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def stamp(self) -> tuple[int, int]:
        """Return the modification time and size, for use in change detection."""
        status = self._files.getFileStatus(self._path)
        return status.getModificationTime(), status.getLen()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None if none match."""
        matches = self._files.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        """Create this folder and its parents."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, content: str | bytes) -> None:
        """Atomically create a file in this folder by writing a temporary file and renaming it."""
        temp_file = self / f"_{uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")


@dataclass(frozen=True)
class TemporaryFolder(Location):
    """A temporary folder that this application owns and can safely delete."""

    @classmethod
    def within(cls, parent: Location, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
        folder = cls(parent.spark, (parent / f"{prefix}-{uuid4().hex}").uri)
        folder.make_folder()
        folder._files.deleteOnExit(folder._path)
        return folder

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
