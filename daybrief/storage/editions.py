"""Versioned output for plain files that external tools read and jobs may need to rewrite."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from daybrief.storage.files import Location

_PREFIX = "edition-"
_COMPLETION_MARKER = "_COMPLETE"


class VersionedDirectory:
    """A directory of numbered versions. The latest complete version is current; older versions are never modified."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield the path of the next version and mark it complete if the block exits without an error."""
        path = self._path(max(self._numbers(), default=0) + 1)
        yield path
        Location(self.spark, f"{path}/{_COMPLETION_MARKER}").publish(b"")

    def latest(self) -> str:
        for path in map(self._path, sorted(self._numbers(), reverse=True)):
            if Location(self.spark, f"{path}/{_COMPLETION_MARKER}").exists():
                return path
        raise FileNotFoundError(f"{self.folder} holds no complete edition")

    def _numbers(self) -> list[int]:
        names = Location(self.spark, self.folder).names()
        return [
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        ]

    def _path(self, version: int) -> str:
        return f"{self.folder}/{_PREFIX}{version:05d}"
