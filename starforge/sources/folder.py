"""File operations missing from the DataFrame API, for any file system that Spark can write to."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's file system. An instance can only remove subfolders that it allocated."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme that Spark resolves it to."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches a glob pattern, or None."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names_in(self, subfolder: str) -> list[str]:
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subfolder))
        )

    def empty_files(self) -> Iterator[str]:
        """Yield the URIs of zero-byte files that Spark would list here, without holding the listing in memory."""
        pending = [
            match.getPath()
            for match in self._files.globStatus(self._hadoop_path(self.path)) or []
        ]
        while pending:
            entries = self._files.listStatusIterator(pending.pop())
            while entries.hasNext():
                entry = entries.next()
                if (
                    entry.getLen()
                    and entry.isFile()
                    or entry.getPath().getName().startswith(("_", "."))
                ):
                    continue
                if entry.isFile():
                    yield entry.getPath().toUri().toString()
                elif "=" in entry.getPath().getName():
                    pending.append(entry.getPath())

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it. Never overwrites a file."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def new_subfolder(self, prefix: str) -> str:
        """Allocate and return a unique subfolder name."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    @property
    def own_subfolders(self) -> frozenset[str]:
        return frozenset(self._own)

    def remove(self, name: str) -> None:
        """Remove a subfolder allocated by `new_subfolder`. Raises KeyError for any other name."""
        self._own.remove(name)
        self._files.delete(self._at(name), True)
