"""Small-file I/O and directory listings on any file system that Spark supports."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


class Folder:
    """A directory on local disk, HDFS or an object store. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._system = self._new_path(self.path).getFileSystem(self._configuration)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _resolve(self, name: str):
        return self._new_path(self / name)

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the scheme, as it appears in Spark's file listings."""
        return self._system.makeQualified(self._resolve("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._resolve(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether the path is a file."""
        return self._system.getFileStatus(self._resolve(name)).isFile()

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted, non-hidden names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._resolve(subdir))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._resolve(name)).getLength()

    def modified(self, name: str = "") -> int:
        """Return the modification time of a file or directory, in epoch milliseconds."""
        return self._system.getFileStatus(self._resolve(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing file."""
        stream = self._system.create(self._resolve(name), True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        target_path = self._resolve(name)
        self._system.mkdirs(target_path.getParent())
        if self.exists(name) or not self._system.rename(
            self._resolve(temp_name), target_path
        ):
            raise FileExistsError(f"{self / name} was written by another run")

    def remove(self, name: str = "", with_contents: bool = True) -> None:
        """Delete a directory created by this run."""
        self._system.delete(self._resolve(name), with_contents)

    def copy_from(self, source: "Folder", source_name: str, name: str) -> None:
        """Copy a file into this directory, overwriting any existing file."""
        source_path = source._resolve(source_name)
        target_path = self._resolve(name)
        self._hadoop.FileUtil.copy(
            source._system,
            source_path,
            self._system,
            target_path,
            False,
            True,
            self._configuration,
        )
