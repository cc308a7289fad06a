"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from collections.abc import Iterable, Iterator
from contextlib import closing
from posixpath import join
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def _child(self, name: str):
        return self._path(join(self.location, name))

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        matches = self._system.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in matches)

    def leading_bytes(self, num_bytes: int) -> bytes | None:
        """Return the first bytes of a Spark-visible file at or under this location, or None."""
        matches = self._system.globStatus(self._path(self.location)) or []
        path = next(self._data_files(matches), None)
        if path is None:
            return None
        with closing(self._system.open(path)) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def _data_files(self, statuses: Iterable) -> Iterator:
        for status in statuses:
            if status.isFile():
                yield status.getPath()
            else:
                yield from self._data_files(
                    child
                    for child in self._system.listStatus(status.getPath())
                    if not child.getPath().getName().startswith(("_", "."))
                )

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically, so that readers never see a partial write."""
        temp_name = f".{uuid4().hex}.draft"
        with closing(self._system.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.has(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(join(self.location, new_name))

    def write_hint(self, name: str, text: str) -> None:
        """Overwrite a hint file in place. Not atomic, so readers must treat it as optional."""
        with closing(self._system.create(self._child(name), True)) as stream:
            stream.write(text.encode())

    def read_hint(self, name: str) -> str:
        """Read a hint file, returning an empty string if it is missing or being written."""
        try:
            return self.read_text(name) if self.has(name) else ""
        except Py4JJavaError:
            return ""


class TemporaryFolder(Folder):
    """A randomly named directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, join(parent, f"rooftally-{uuid4().hex}"))
        self._created = self._path(self.location)
        self._system.mkdirs(self._created)
        self._system.deleteOnExit(self._created)

    def remove(self) -> None:
        self._system.delete(self._created, True)
        self._system.cancelDeleteOnExit(self._created)
