"""File system operations that Spark's DataFrame API does not provide."""

import posixpath
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def canonical(self) -> str:
        """Return the fully qualified path: absolute, with a scheme and no trailing slash."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._hadoop_path).getLen()

    def children(self) -> list[str]:
        """Return sorted entry names, or ``[]`` for a missing directory. Other errors propagate."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = posixpath.join(
            posixpath.dirname(self.path), f".{uuid.uuid4().hex}.draft"
        )
        temp_hadoop_path = HadoopPath(self._spark, temp_path)._hadoop_path
        stream = self._files.create(temp_hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_hadoop_path, self._hadoop_path):
            raise FileExistsError(self.path)


class ManagedDirectory(HadoopPath):
    """A new, randomly named directory. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/reviewmill-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)


def get_worker_filesystem(canonical_path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for Python workers, which cannot use the Hadoop API.

    Arrow supports mounted directories, HDFS, S3, Google Cloud Storage and Azure.
    """
    if canonical_path.startswith(("file:", "/")):
        # Hadoop leaves local paths unescaped, so they must not be parsed as URIs.
        return fs.LocalFileSystem(), "/" + canonical_path.removeprefix("file:").lstrip(
            "/"
        )
    return fs.FileSystem.from_uri(canonical_path.replace("s3a://", "s3://", 1))
