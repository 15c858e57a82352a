"""Column expressions shared by all layers, using only built-in Spark functions."""

from pyspark.sql import Column

ColumnOrName = Column | str
