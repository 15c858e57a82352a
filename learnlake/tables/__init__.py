"""Table definitions: layer, name, grain and schema."""

from learnlake.tables import bronze, gold, live, quality, silver
from learnlake.tables.reader import TableReader
from learnlake.tables.table import RawTable, Table

# The tables that every warehouse is provisioned with.
CORE_TABLES = (*bronze.TABLES, *silver.TABLES, *gold.TABLES, *quality.TABLES)

__all__ = [
    "CORE_TABLES",
    "RawTable",
    "Table",
    "TableReader",
    "bronze",
    "gold",
    "live",
    "quality",
    "silver",
]
