"""Directory listing and small metadata file I/O using the Hadoop FileSystem API."""

import re
import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    name: str
    modified_ms: int


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._hadoop("fs.Path")
        root = self._new_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._new_path(self.child(name)))

    def is_plain_file(self) -> bool:
        return self._fs.isFile(self._new_path(self.path))

    def entries(self) -> list[FileEntry]:
        """List files and subfolders, skipping names that Spark treats as hidden."""
        entries = []
        for status in self._fs.listStatus(self._new_path(self.path)):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                entries.append(FileEntry(name, status.getModificationTime()))
        return entries

    def size(self) -> int:
        """Return the total size of the folder's contents in bytes."""
        return self._fs.getContentSummary(self._new_path(self.path)).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._new_path(self.child(name)))) as stream:
            return stream.readAllBytes().decode()

    def create_file(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(
            self._fs.create(self._new_path(self.child(name)), False)
        ) as stream:
            stream.write(content)

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the target exists. The rename is atomic on HDFS."""
        source, target = (
            self._new_path(self.child(file_name)) for file_name in (name, new_name)
        )
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise FileExistsError(self.child(new_name))


class ScratchFolder(Folder):
    """A newly created temporary folder with a random name; the only kind that supports removal."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/staging-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._new_path(self.path))

    def remove(self) -> None:
        self._fs.delete(self._new_path(self.path), True)
