"""Temporary warehouses in scratch storage, for running a job against a directory of raw tables."""

import atexit
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from learnlake.plans.derived import FEATURE_HISTORIES, DerivedTables
from learnlake.runtime.scratch import new_scratch_folder, scratch_scope
from learnlake.sources.raw import get_raw_path
from learnlake.sources.warehouse import Warehouse
from learnlake.tables import RawTable, Table


def create_sandbox(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = ()
) -> Warehouse:
    """Create a warehouse containing only ``tables``, linking raw tables in place and deriving the rest."""
    warehouse = Warehouse(
        spark,
        new_scratch_folder(spark, "warehouse").path,
        f"sandbox_{uuid.uuid4().hex[:12]}_",
    )
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        atexit.register(drop_namespaces, warehouse)
    for table in tables:
        if isinstance(table, RawTable):
            warehouse.link(table, get_raw_path(data_dir, table.name))
    write_derived_tables(
        warehouse,
        data_dir,
        [table for table in tables if not isinstance(table, RawTable)],
    )
    return warehouse


def write_derived_tables(
    warehouse: Warehouse, data_dir: str, tables: Sequence[Table]
) -> None:
    """Populate ``tables`` from the raw data as an initial load would, without running the upstream jobs."""
    with scratch_scope(warehouse.spark):
        reader = DerivedTables(
            warehouse.spark,
            data_dir,
            reuse=FEATURE_HISTORIES,
            keep=tables,
            warehouse=warehouse,
        )
        reader.read_all(*tables)


def drop_namespaces(warehouse: Warehouse) -> None:
    """Drop a sandbox's namespaces from a persistent catalog, if the Spark session is still active."""
    if SparkSession.getActiveSession() is None:
        return
    for row in warehouse.spark.sql(
        f"SHOW NAMESPACES LIKE '{warehouse.namespace_prefix}*'"
    ).collect():
        warehouse.spark.sql(f"DROP NAMESPACE {row.namespace} CASCADE")
