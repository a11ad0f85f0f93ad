"""Basic file operations for jobs, on any file system that Spark supports."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for non-Spark readers."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at a relative path."""
        return self._fs.exists(self._at(name))

    def text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def names(self) -> list[str]:
        """Return the sorted names of the files and folders directly inside this folder."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._fs.getContentSummary(self._root).getLength()

    def mark(self, name: str) -> None:
        """Create an empty marker file. Fails if it exists, so only one writer can claim a name."""
        self._fs.create(self._at(name), False).close()

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def publish(self, name: str, text: str) -> None:
        """Write a small file via a temporary file and rename, so it appears only once complete."""
        temp_path = self._at(f"{name}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._fs.rename(temp_path, self._at(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def _at(self, name: str):
        return self._hadoop_path(self._root, name)


class ScratchFolder(Folder):
    """A temporary folder, created with a unique name and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder immediately instead of on exit."""
        self._fs.cancelDeleteOnExit(self._root)
        self._fs.delete(self._root, True)
