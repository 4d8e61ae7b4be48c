"""Hadoop FileSystem helpers for listing and renaming directories and for reading and writing small marker files."""

from __future__ import annotations

from copy import copy

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to Spark. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def name(self) -> str:
        return self._file_system.makeQualified(self._at()).getName()

    def parent(self) -> Folder:
        return Folder(
            self._spark,
            self._file_system.makeQualified(self._at()).getParent().toString(),
        )

    def child(self, name: str) -> Folder:
        """Return a handle to the named file or subdirectory."""
        child = copy(self)
        child.path = f"{self.path}/{name}".rstrip("/")
        return child

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._at(name))

    def names(self, child: str = "") -> list[str]:
        """Return the sorted entry names in this directory or in `child`, or an empty list if it does not exist."""
        if not self.has(child):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._at(child))
        )

    def data_files(self, child: str = "") -> dict[str, int]:
        """Return the size in bytes of each Parquet file in this directory or in `child`, keyed by relative path."""
        statuses = (
            self._file_system.listStatus(self._at(child)) if self.has(child) else []
        )
        sizes = {
            f"{child}/{status.getPath().getName()}".lstrip("/"): status.getLen()
            for status in statuses
        }
        return {path: size for path, size in sizes.items() if path.endswith(".parquet")}

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file, failing if it already exists."""
        stream = self._file_system.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename this path to `target`, which must not exist."""
        self._file_system.mkdirs(target._at().getParent())
        if target.has("") or not self._file_system.rename(self._at(), target._at()):
            raise FileExistsError(f"{self.path} could not be moved to {target.path}")

    def merge_into(self, target: Folder) -> None:
        """Recursively move entries that are missing from `target` into it, as whole directories where possible."""
        if not target.has(""):
            self.move_to(target)
        elif self._file_system.isDirectory(self._at()):
            for name in self.names():
                self.child(name).merge_into(target.child(name))

    def _at(self, child: str = ""):
        return self._hadoop_path(f"{self.path}/{child}")
