"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class HadoopDirectory:
    """Hadoop FileSystem operations that the DataFrame API doesn't expose. Names are relative to ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI, for readers with a different working directory."""
        return self._files.makeQualified(self._at(name)).toString()

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))

    def exists(self, name: str = ".") -> bool:
        return self._files.exists(self._at(name))

    def children(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        ]

    def stamps(self, name: str) -> dict[str, tuple[int, int]]:
        """Return the size and modification time of each entry in a subdirectory, keyed by name."""
        statuses = self._files.listStatus(self._at(name)) if self.exists(name) else []
        return {
            status.getPath().getName(): (status.getLen(), status.getModificationTime())
            for status in statuses
        }

    def size(self, name: str = ".") -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file if it doesn't already exist."""
        self._files.createNewFile(self._at(name))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return stream.readAllBytes().decode()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination already exists."""
        destination = self._at(new_name)
        if self._files.exists(destination):
            raise FileExistsError(self.path(new_name))
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._at(name), destination):
            raise OSError(
                f"Could not rename {self.path(name)} to {self.path(new_name)}"
            )

    def delete(self, name: str) -> None:
        self._files.delete(self._at(name), True)
