"""Storage-agnostic table reader interface for transformations and checks."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from learnlake.tables.table import RawTable, Table


class TableReader(Protocol):
    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Return all rows of a table."""

    def admitted(self, table: RawTable) -> DataFrame:
        """Return the Bronze rows eligible for Silver, for callers that do not need the parsed payload."""

    def usable(self, table: Table) -> DataFrame:
        """Return the rows valid for the next layer: eligible Bronze rows with ``payload``, or trusted Silver rows."""
