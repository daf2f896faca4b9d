"""Hadoop FileSystem operations that Spark's readers and writers do not expose."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on any Hadoop-compatible file system, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        if not location:
            raise ValueError("a location is required")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, skipping hidden ones as Spark does."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def starts_with(self, prefix: bytes) -> bool:
        """Return whether the file starts with `prefix`, without reading the whole file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(len(prefix))) == prefix
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file. Raises if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: HadoopPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories created by the current run."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
