"""File system helpers built on the Hadoop FileSystem API and Spark's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def move_to(self, path: str) -> None:
        """Rename the file or directory within the same file system. The target must not exist."""
        target = SharedPath(self._spark, path)
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"{target.uri} was written by someone else.")

    def child_names(self) -> list[str]:
        """Return the sorted entry names of the directory, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a temporary file and rename it, so readers never see a partial write. The target must not exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self.uri} was written by someone else.")


class ScratchFolder(SharedPath):
    """A new, uniquely named directory for intermediate results. No other kind of path is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/stockwright-scratch-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._system.delete(self._path, True)

    def discard_at_exit(self) -> None:
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
