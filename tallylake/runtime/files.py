"""Utilities for directories and small text files on any file system accessible to Spark."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the directory and its parents if they are missing."""
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching ``pattern``, which may span several directory levels."""
        depth = pattern.count("/") + 1
        statuses = (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def file_sizes(self, *prefixes: str) -> dict[str, int]:
        """Recursively list file sizes in bytes under ``prefixes``, each of which must be empty or end with a slash.

        Names starting with ``_`` or ``.`` are skipped, as in Spark.
        """
        sizes = {}
        folders = [(prefix, self._child(prefix or ".")) for prefix in prefixes]
        for prefix, folder in folders:
            for status in self._fs.listStatus(folder):
                if (name := status.getPath().getName()).startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    folders.append((f"{prefix}{name}/", status.getPath()))
                else:
                    sizes[prefix + name] = status.getLen()
        return sizes

    def move(self, name: str, target: str) -> None:
        """Move a file or directory to ``target``, an unused path in an existing directory on the same file system."""
        if not self._fs.rename(self._child(name), self._hadoop_path(target)):
            raise OSError(f"{self.path}/{name} could not be moved to {target}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        target = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class ManagedFolder(Folder):
    """A uniquely named directory under ``parent``. This is the only kind of directory the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._fs.delete(self._root, True)
