"""Small-file operations on any Hadoop-compatible file system configured in Spark."""

import json
import re
import string
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class SharedPath:
    """A path on a file system shared across the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the qualified path as a percent-encoded URI."""
        return quote(
            self._fs.makeQualified(self._path).toUri().toString(),
            safe=string.punctuation,
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file, raising ``FileExistsError`` rather than overwriting ``target``."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.qualified())


class ManagedFolder(SharedPath):
    """A scratch folder with a generated unique name. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


class Journal:
    """An append-only log with one JSON file per entry, numbered from 1. Entries are atomic and immutable."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._last_seen = 0

    def __len__(self) -> int:
        """Count entries by exponential search from the last known entry, avoiding a slow directory listing."""
        last, step = self._last_seen, 1
        while step:
            if self._entry(last + step).exists():
                last, step = last + step, step * 2
            else:
                step //= 2
        self._last_seen = last
        return last

    def read(self, number: int) -> dict:
        return json.loads(self._entry(number).read_text())

    def write(self, number: int, entry: dict) -> None:
        """Add an entry. Raises ``FileExistsError`` if another writer has already committed ``number``."""
        staging_file = SharedPath(
            self._spark, f"{self._folder}_drafts/{uuid4().hex}.json"
        )
        staging_file.create(json.dumps(entry))
        staging_file.move_to(self._entry(number))

    def _entry(self, number: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{number:010d}.json")
