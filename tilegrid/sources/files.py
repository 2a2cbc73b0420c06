"""Basic file operations on any Hadoop-compatible file system available to the session."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder, resolved the way Spark's readers and writers resolve a path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return [
            match.getPath().toString().removeprefix(f"{self.uri}/") for match in matches
        ]

    def create_folder(self, name: str) -> None:
        self._fs.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it.

        Raises:
            FileExistsError: If the path already exists.
        """
        temp_name = f".{name}.{uuid4().hex}"
        with closing(self._fs.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or subfolder, raising ``FileExistsError`` if the destination exists."""
        if self.exists(dst) or not self._fs.rename(self._child(src), self._child(dst)):
            raise FileExistsError(f"{self.uri}/{dst} was created by another writer")

    def _child(self, name: str):
        return self._new_path(self._path, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent`` that is deleted when the application exits.

    These are the only folders that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/tilegrid-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
