"""Folder operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

# Writer options that enable or disable the _SUCCESS marker, overriding the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
NO_SUCCESS_MARKER_OPTIONS = dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")

# Hex ids make up most of the data. Zstd halves their size, while Spark's default codec does not compress them.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class Folder:
    """A path on HDFS, an object store or the local disk, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> "Folder":
        """Return this folder fully qualified, with its scheme and absolute path."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names_after(self, prefix: str) -> list[str]:
        """List the entry names that start with ``prefix``, with the prefix removed."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def write_text(self, text: str) -> None:
        """Write a short string to a new file at this path."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def required(self) -> "Folder":
        """Return this folder, or raise if it does not exist. Spark reads some missing paths as empty."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        return self

    def create(self) -> None:
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {self.path}")

    def create_until_exit(self) -> None:
        """Create the folder and register it for deletion on application exit. It must not already exist."""
        self._create_new()
        self._file_system.deleteOnExit(self._hadoop_path)

    @contextmanager
    def temporary(self) -> Iterator["Folder"]:
        """Create the folder and delete it when the block exits. It must not already exist."""
        self._create_new()
        try:
            yield self
        finally:
            self._file_system.delete(self._hadoop_path, True)

    def mark_complete(self) -> None:
        self._file_system.createNewFile((self / "_SUCCESS")._hadoop_path)

    def is_complete(self) -> bool:
        return (self / "_SUCCESS").exists()

    def version(self, number: int) -> "Folder":
        return self / f"v{number:06d}"

    def versions(self) -> list["Folder"]:
        """List the version subfolders, oldest first, including incomplete writes."""
        return [self.version(number) for number in self._version_numbers()]

    def next_version(self) -> "Folder":
        """Return the next version subfolder not used by any earlier write, complete or incomplete."""
        return self.version(max(self._version_numbers(), default=0) + 1)

    def newest_complete_version(self) -> "Folder | None":
        return next(
            (version for version in reversed(self.versions()) if version.is_complete()),
            None,
        )

    def _create_new(self) -> None:
        if self.exists():
            raise FileExistsError(self.path)
        self.create()

    def _version_numbers(self) -> list[int]:
        return sorted(
            int(number) for number in self.names_after("v") if number.isdecimal()
        )
