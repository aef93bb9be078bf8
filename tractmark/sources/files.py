"""File listing and marker file utilities for any file system that Spark can access."""

from collections.abc import Callable
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or the local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._text.rstrip('/')}/{name}")

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "SharedPath":
        """The path of a percent-encoded address, such as Spark's ``_metadata.file_path``."""
        return cls(spark, unquote(uri))

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def signature(self) -> str:
        """Return a fingerprint that changes when this file, or any file in this folder, is written or deleted."""
        status = self._fs.getFileStatus(self._path)
        if status.isFile():
            return f"{self}:{status.getLen()}:{status.getModificationTime()}"
        files = self.spark.read.load(
            self._text, format="binaryFile", recursiveFileLookup=True
        )
        return f"{self}:{files.selectExpr('bit_xor(xxhash64(path, length, modificationTime))').first()[0]}"

    def read_bytes(self, tail_bytes: int | None = None) -> bytes:
        """Read the whole file, or only its last ``tail_bytes`` bytes."""
        stream = self._fs.open(self._path)
        try:
            if tail_bytes is not None:
                stream.seek(
                    max(self._fs.getFileStatus(self._path).getLen() - tail_bytes, 0)
                )
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically, so that readers never see a partial write."""
        temp_path = SharedPath(self.spark, f"{self}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def move_to(self, target: "SharedPath") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not create {target}")

    def create_temporary_folder(self) -> Callable[[], object]:
        """Create this folder, which must not exist yet, and mark it for deletion when Spark exits.

        Returns a cleanup function that deletes it earlier.
        """
        if self.exists():
            raise FileExistsError(self._text)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
        return lambda: self._fs.delete(self._path, True)
