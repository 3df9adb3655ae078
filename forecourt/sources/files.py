"""File operations through the Hadoop FileSystem API, so that local, HDFS and object store paths behave alike."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. Its `path` is absolute, and methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")
        self._temporary: list[str] = []

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._at(pattern)) or []

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        return (
            self.exists(name) and self._fs.getFileStatus(self._at(name)).isDirectory()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a glob, sorted by path."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def stamp(self, name: str) -> str:
        """Return a metadata fingerprint that changes when a file or folder is rewritten or appended to."""
        path = self._at(name)
        summary = self._fs.getContentSummary(path)
        return f"{summary.getFileCount()}:{summary.getLength()}:{self._fs.getFileStatus(path).getModificationTime()}"

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._at(name)
        temp_path = self._new_path(target_path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        self._temporary.append(name)
        return f"{self.path}/{name}"

    def release_temporary(self) -> None:
        """Immediately delete the temporary subfolders created by this instance."""
        while self._temporary:
            temp_path = self._at(self._temporary.pop())
            self._fs.delete(temp_path, True)
            self._fs.cancelDeleteOnExit(temp_path)
