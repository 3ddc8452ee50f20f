"""Basic file operations on any file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession

# By default a file stream silently skips files over a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_WRITE_BUFFER_BYTES = 1024 * 1024


class Location:
    """A file or folder on a Hadoop-compatible file system: local disk, HDFS or an object store."""

    def __init__(
        self, spark: SparkSession, path: str, parent: "Location | None" = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        if parent:
            self._path = parent._path.suffix(self.path.removeprefix(parent.path))
            self._fs = parent._fs
        else:
            self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
            self._fs = self._path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}", self)

    def qualified_path(self) -> str:
        """Return the fully qualified path, which resolves to the same location for every reader."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes (recursive for a folder), or 0 if the path does not exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def names(self) -> list[str]:
        """List the names of this folder's direct children; empty if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file. It has no content, so readers never see a partial write."""
        self.write_text("")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes | memoryview) -> None:
        stream = self._fs.create(self._path, True)
        try:
            for offset in range(0, len(content), _WRITE_BUFFER_BYTES):
                stream.write(bytearray(content[offset : offset + _WRITE_BUFFER_BYTES]))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedFolder(Location):
    """A uniquely named folder created by this process. The library deletes no other paths."""

    def __init__(self, parent: Location, label: str):
        super().__init__(
            parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}", parent
        )
        self.make_folder()

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)
