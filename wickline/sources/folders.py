"""Directory operations on any Hadoop-compatible file system available to the session."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A path wrapper exposing the Hadoop FileSystem operations that tables need."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._handle)

    def names(self, prefix: str) -> list[str]:
        """Return entry names starting with ``prefix``, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._handle)
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return [name for name in names if name.startswith(prefix)]

    def create(self) -> None:
        self._file_system.mkdirs(self._handle)

    def rename(self, target: Folder) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise OSError(f"Cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        self._file_system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._handle)
