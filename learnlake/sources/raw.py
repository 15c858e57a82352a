"""Read raw tables from a data directory with one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from learnlake.functions.strict_json import parse_json_strict
from learnlake.runtime.session import configure_session
from learnlake.tables import RawTable, Table


def get_raw_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a raw table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(table.schema)
        .parquet(get_raw_path(data_dir, table.name))
    )


def with_payload(df: DataFrame, table: RawTable) -> DataFrame:
    """Parse ``raw_payload`` into a ``payload`` column, which is null if and only if parsing fails."""
    return df.withColumn(
        "payload", parse_json_strict("raw_payload", f"struct<{table.payload_schema}>")
    )
