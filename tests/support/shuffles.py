"""Helpers for measuring shuffle write size in the local Spark session."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def shuffling_at_most(spark: SparkSession, max_bytes: float) -> Iterator[None]:
    """Fail if the total size of the shuffle files written inside the block exceeds ``max_bytes``."""
    existing_files = _list_shuffle_files(spark)
    bytes_written = 0
    yield
    for path in _list_shuffle_files(spark) - existing_files:
        with suppress(FileNotFoundError):
            bytes_written += path.stat().st_size
    assert bytes_written <= max_bytes


def get_input_size_bytes(df: DataFrame) -> int:
    return sum(
        Path(path.removeprefix("file:")).stat().st_size for path in df.inputFiles()
    )


def _list_shuffle_files(spark: SparkSession) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }
