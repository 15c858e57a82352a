"""Versioned partition directories for one table, in Hive-style layout.

Overwriting a partition in place loses data if the job fails mid-write, so changed partitions are written under the
next version and become visible once that directory has its success marker. Nothing is ever deleted.
"""

import random
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit

from learnlake.operators.frames import create_literal_df, union_all
from learnlake.runtime.folders import (
    COMPRESSION_OPTIONS,
    NO_SUCCESS_MARKER_OPTIONS,
    Folder,
)

VERSION, PART = "storage_version", "storage_part"

# The partition that points to data outside the warehouse, until one of its rows changes.
LINKED = "linked"

# Limit the row group size: a task buffers one row group in memory for every partition it writes to.
_WRITE_OPTIONS = {
    **COMPRESSION_OPTIONS,
    **NO_SUCCESS_MARKER_OPTIONS,
    "parquet.block.size": 16 << 20,
}


@dataclass(frozen=True)
class PartitionStore:
    """Manages the ``storage_version=<number>/storage_part=<name>`` directories under ``root``."""

    root: Folder

    def start(self, linked_path: str | None = None) -> None:
        self._version(0).mark_complete()
        if linked_path is not None:
            self._link_file.write_text(linked_path)
        self.root.mark_complete()

    def folder(self, part: str, version: int) -> Folder:
        return self._version(version) / f"{PART}={part}"

    def finished(self) -> list[tuple[str, int]]:
        """Return all committed (partition, version) pairs, oldest first."""
        versions = self._versions()
        if 0 not in versions:
            raise ValueError(
                f"{self.root.path} is not partitioned; link or import it into a new warehouse"
            )
        committed = (
            version for version in versions if self._version(version).is_complete()
        )
        return [
            (part, version)
            for version in committed
            for part in self._version(version).names_after(f"{PART}=")
        ]

    def live(self) -> dict[str, int]:
        """Return the latest committed version of each partition."""
        return dict(self.finished())

    def linked_path(self) -> str | None:
        return self._link_file.read_text() if self._link_file.exists() else None

    def scan(self, schema: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the given partitions (all by default), including ``storage_part``."""
        spark = self.root.spark
        read_schema = f"{schema}, {PART} string"
        selected_versions = {
            part: version
            for part, version in self.live().items()
            if parts is None or part in parts
        }
        scans = []
        if selected_versions.get(LINKED) == 0:
            del selected_versions[LINKED]
            scans.append(
                spark.read.schema(schema)
                .parquet(self.linked_path())
                .withColumn(PART, lit(LINKED))
            )
        if selected_versions:
            reader = spark.read.schema(read_schema).option("basePath", self.root.path)
            scans.append(
                reader.parquet(
                    *(
                        self.folder(*partition).path
                        for partition in selected_versions.items()
                    )
                ).drop(VERSION)
            )
        return union_all(scans) if scans else create_literal_df(spark, [], read_schema)

    def append(self, df: DataFrame) -> None:
        """Append rows to the partitions given by ``storage_part``. New partitions start at version 0."""
        version_literals = [
            lit(value)
            for partition in self.live().items()
            if partition[1]
            for value in partition
        ]
        version = (
            coalesce(create_map(*version_literals)[col(PART)], lit(0))
            if version_literals
            else lit(0)
        )
        # Without a unique attempt id, appends would share a staging directory and commit files left by a killed job.
        staging_options = {
            "mapreduce.job.application.attempt.id": random.SystemRandom().randrange(
                1, 2**31
            )
        }
        writer = df.withColumn(VERSION, version).write.options(
            **staging_options, **_WRITE_OPTIONS
        )
        writer.partitionBy(VERSION, PART).mode("append").parquet(self.root.path)

    def rewrite(self, parts: Collection[str], df: DataFrame) -> None:
        """Atomically overwrite ``parts``, and any other partitions present in ``df``, with the rows of ``df``."""
        version = self._versions()[-1] + 1
        df.write.options(**_WRITE_OPTIONS).partitionBy(PART).parquet(
            self._version(version).path
        )
        for empty_part in set(parts) - set(
            self._version(version).names_after(f"{PART}=")
        ):
            self.folder(empty_part, version).create()
        self._version(version).mark_complete()

    @property
    def _link_file(self) -> Folder:
        return self.folder(LINKED, 0) / "_location"

    def _version(self, version: int) -> Folder:
        return self.root / f"{VERSION}={version}"

    def _versions(self) -> list[int]:
        return sorted(map(int, self.root.names_after(f"{VERSION}=")))
