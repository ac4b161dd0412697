"""Directory operations on any storage Spark can write to: local disk, HDFS or an object store."""

from functools import cached_property
from itertools import islice

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop FileSystem. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def find(self, pattern: str, limit: int | None = None) -> list[str]:
        """Return sorted relative paths matching a glob. ``limit`` keeps an arbitrary subset."""
        matches = islice(self._files.globStatus(self._child(pattern)) or [], limit)
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def make(self, child: str) -> None:
        self._files.mkdirs(self._child(child))

    def move(self, child: str, new_name: str) -> None:
        if not self._files.rename(self._child(child), self._child(new_name)):
            raise OSError(f"could not move {child} to {new_name} in {self.path}")

    def delete(self, child: str) -> None:
        self._files.delete(self._child(child), True)

    def size_of(self, child: str) -> int:
        """Return the total size in bytes of a child path, including everything under it."""
        return self._files.getContentSummary(self._child(child)).getLength()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path

    @cached_property
    def _files(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
