"""A minimal wrapper around the Hadoop FileSystem API, for any file system Spark can access."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def contains(self, name: str) -> bool:
        """Return whether a file or subdirectory called `name` exists."""
        return self._fs.exists(self._path_class(self._path, name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises `FileExistsError` if it already exists."""
        temp_path = self._path_class(self._path, f"{uuid.uuid4().hex}.draft")
        target_path = self._path_class(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def create_temporary(self) -> Callable[[], None]:
        """Create the directory, which must not exist, and delete it when the application exits.

        Returns a cleanup callback that deletes it immediately.
        """
        if self._fs.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

        def cleanup() -> None:
            self._fs.delete(self._path, True)
            self._fs.cancelDeleteOnExit(self._path)

        return cleanup
