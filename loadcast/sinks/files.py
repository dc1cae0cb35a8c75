"""Small JSON files and directory listings on the cluster's file system (HDFS, object store or local)."""

import json
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop file system, with the few operations that DataFrame readers and writers don't offer."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def read_json(self) -> Any:
        stream = self._file_system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, document: Any) -> None:
        """Atomically write a new JSON file. Raises ``FileExistsError`` instead of overwriting an existing file."""
        if self.exists():
            raise FileExistsError(self.uri)
        temp_path = self._path.suffix(".draft")
        stream = self._file_system.create(temp_path, True)
        try:
            stream.write(json.dumps(document, indent=2, default=str).encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._path):
            raise OSError(f"could not create {self.uri}")


class ManagedFolder(SharedPath):
    """A new, uniquely named directory under ``parent``. This is the only path type that supports deletion."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{unique_name()}")

    def discard(self) -> None:
        self._file_system.delete(self._path, True)


class Journal:
    """An append-only log stored as a directory of numbered JSON files."""

    def __init__(self, directory: SharedPath):
        self._folder = directory

    def __len__(self) -> int:
        stems = (name.removesuffix(".json") for name in self._folder.names())
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def append(self, document: Any) -> None:
        self._entry(len(self) + 1).create_json(document)

    def last(self) -> Any | None:
        return (
            self._entry(sequence_number).read_json()
            if (sequence_number := len(self))
            else None
        )

    def after(self, offset: int) -> list[Any]:
        """Return the journal entries in order, skipping the first ``offset`` entries."""
        return [
            self._entry(index + 1).read_json() for index in range(offset, len(self))
        ]

    def _entry(self, sequence_number: int) -> SharedPath:
        return self._folder / f"{sequence_number:08d}.json"


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
