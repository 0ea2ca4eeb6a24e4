"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import hashlib

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system, with entries addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_type(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for tasks that access the directory without Hadoop."""
        return self._files.makeQualified(self._entry("")).toUri().toASCIIString()

    def encloses(self, other: "Folder") -> bool:
        """Return whether `other` is this directory or one of its descendants."""
        return f"{other.uri()}/".startswith(f"{self.uri().rstrip('/')}/")

    def version(self, uri: str) -> str:
        """Return a hash of a file's URI (as listed by Spark), size and modification time, to detect rewrites."""
        status = self._files.getFileStatus(self._path_type(self._jvm.java.net.URI(uri)))
        return hashlib.sha256(
            f"{uri} {status.getLen()} {status.getModificationTime()}".encode()
        ).hexdigest()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._entry(name))

    def names(self, name: str = "", depth: int = 1) -> list[str]:
        """List the sorted relative paths `depth` levels below this directory or its subdirectory `name`.

        Returns an empty list if the directory does not exist.
        """
        if not self.exists(name):
            return []
        paths = self._entry(name)
        for _ in range(depth):
            paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
                self._files.listStatus(paths)
            )
        return sorted("/".join(path.toString().split("/")[-depth:]) for path in paths)

    def create(self) -> None:
        self._files.mkdirs(self._entry(""))

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._entry(name)).close()

    def move(self, name: str, new_name: str) -> None:
        self._files.mkdirs(self._entry(new_name).getParent())
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries that the caller created in the current run."""
        self._files.delete(self._entry(name), True)
