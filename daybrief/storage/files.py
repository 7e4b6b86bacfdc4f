"""Basic file operations for any file system that Spark supports."""

import os
from hashlib import sha256
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Directories created by this process. ``remove_if_own`` never deletes anything outside them.
_own_folders: set[str] = set()


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def stamp(self) -> str:
        """Return a short fingerprint of this file's URI, size and modification time."""
        status = self._files.getFileStatus(self._path)
        return sha256(
            f"{self.uri()} {status.getLen()} {status.getModificationTime()}".encode()
        ).hexdigest()[:24]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_empty_folder(self) -> bool:
        return (
            self._files.isDirectory(self._path)
            and len(self._files.listStatus(self._path)) == 0
        )

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create this file atomically. It must not already exist.

        Exactly one concurrent writer succeeds on HDFS and on disks with hard links; object stores lack this guarantee.
        """
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._link_to(temp_path):
            self._files.delete(temp_path, False)
        elif self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def rename(self, name: str) -> None:
        """Rename this file within its directory. The target must not already exist."""
        target = self._path.getParent().suffix(f"/{name}")
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise FileExistsError(target.toString())

    def claim(self) -> None:
        """Register this directory as owned by this process before creating it. It must not already exist."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        _own_folders.add(self.uri())

    def remove_if_own(self) -> bool:
        """Delete this directory if this process owns it or its parent. Return whether it was deleted."""
        is_owned = not _own_folders.isdisjoint(
            (self.uri(), self.uri().rpartition("/")[0])
        )
        return is_owned and self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Schedule this path for deletion on application exit. Use only for this process's own temporary data."""
        self._files.deleteOnExit(self._path)

    def _link_to(self, temp_path: JavaObject) -> bool:
        """Try to create this path as a hard link to ``temp_path``. Unlike a local rename, this never overwrites."""
        if not self.uri().startswith("file:"):
            return False
        try:
            os.link(
                *(
                    self._files.makeQualified(path).toUri().getPath()
                    for path in (temp_path, self._path)
                )
            )
        except OSError:
            return False
        return True
