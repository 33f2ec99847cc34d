"""File utilities built on the Hadoop FileSystem API, using Spark's configuration."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on shared cluster storage, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The Arrow-compatible URI that Python tasks use to access this path."""
        return re.sub("^s3[an]:", "s3:", self._path.toUri().toASCIIString())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._file_system.getFileStatus(self._path).isFile()

    def child_names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_if_there(self, target: "SharedPath") -> None:
        """Move this path to `target` if it exists; a concurrent job may have already moved it."""
        if self.exists():
            self._file_system.mkdirs(target._path.getParent())
            if not self._file_system.rename(self._path, target._path) and self.exists():
                raise OSError(f"could not move {self} to {target}")

    def create_once(self, file_name: str, text: str) -> bool:
        """Create this directory with a single file and return whether this call was first.

        Commits by renaming a temporary directory: a file rename may overwrite its target, but a
        directory rename never replaces a non-empty directory.
        """
        if self.exists():
            return False
        temp_dir = SharedPath(self._spark, f"{self}.{uuid4().hex}.draft")
        stream = self._file_system.create((temp_dir / file_name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._file_system.rename(temp_dir._path, self._path)
        return (self / file_name).read_text() == text


class ManagedDirectory(SharedPath):
    """A uniquely named directory created on construction. The library deletes no other kind."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        self.make_folder()

    def delete(self) -> None:
        self._file_system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
