"""Warehouse provisioning."""

from pyspark.sql import DataFrame

from learnlake.jobs.summary import summarize
from learnlake.runtime.concurrency import map_concurrently
from learnlake.sources.warehouse import Warehouse
from learnlake.tables import CORE_TABLES, Table


def provision(warehouse: Warehouse) -> DataFrame:
    """Create any missing namespaces and typed tables, and return a summary of the core tables that exist afterwards.

    Existing tables are never dropped, truncated or altered.
    """

    def provision_layer(layer: str) -> list[Table]:
        layer_tables = [table for table in CORE_TABLES if table.layer == layer]
        for table in layer_tables:
            warehouse.create(table)
        existing_names = warehouse.table_names(layer)
        return [table for table in layer_tables if table.name in existing_names]

    layers = dict.fromkeys(table.layer for table in CORE_TABLES)
    tables_per_layer = map_concurrently(warehouse.spark, provision_layer, layers)
    return summarize(
        warehouse, [table for tables in tables_per_layer for table in tables]
    )
