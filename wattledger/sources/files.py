"""Hadoop file system operations that the DataFrame API does not provide."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri
        self._path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matching(self, pattern: str = "*") -> Iterator[str]:
        """Yield paths matching a glob pattern, relative to this directory, or nothing if it does not exist."""
        depth = pattern.count("/") + 1
        for file_status in self._system.globStatus((self / pattern)._path) or ():
            yield "/".join(file_status.getPath().toString().split("/")[-depth:])

    def rename(self, target: "Location") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class OwnedFolder(Location):
    """A directory created and owned by the current run. Only that run may delete it."""

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark, uri)
        if self.exists():
            raise FileExistsError(uri)
        self._system.mkdirs(self._path)

    def discard(self, first: str) -> None:
        """Delete the entry named ``first``, then delete the directory recursively."""
        self._system.delete((self / first)._path, False)
        self._system.delete(self._path, True)
