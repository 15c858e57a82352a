"""Scratch storage for intermediate results that must survive executor loss.

Everything is written to a per-application folder under ``spark.checkpoint.dir``, which is deleted when
the application exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from learnlake.runtime.folders import (
    COMPRESSION_OPTIONS,
    NO_SUCCESS_MARKER_OPTIONS,
    Folder,
)

_application_folders: dict[tuple[str, str], str] = {}
_application_folders_lock = threading.Lock()
_scope: ContextVar[Folder | None] = ContextVar("scratch scope", default=None)


def get_shared_directory(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the system temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique path in shared scratch space."""
    return (
        _scope.get() or _get_application_folder(spark)
    ) / f"{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block on exit. No DataFrame may read that data afterwards."""
    with new_scratch_folder(spark, "scope").temporary() as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    Writing to Parquet truncates lineage like a checkpoint, but also allows column pruning and gives
    Spark an accurate size when it decides whether a join side is small enough to broadcast.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, label).path
    df.write.options(**COMPRESSION_OPTIONS, **NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> Folder:
    shared_dir = get_shared_directory(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _application_folders_lock:
        if cache_key not in _application_folders:
            folder = Folder(spark, shared_dir) / f"learnlake-{uuid.uuid4().hex}"
            folder.create_until_exit()
            _application_folders[cache_key] = folder.path
    return Folder(spark, _application_folders[cache_key])
