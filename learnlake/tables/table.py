"""Table definitions."""

from dataclasses import KW_ONLY, dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """A warehouse table's layer, name, primary key and flat ``name type, ...`` schema.

    Attributes:
        partitioned_by: The timestamp, date or surrogate key column used to range-partition a growing table.
        run_stamps: Audit columns that identify the run that wrote a row. Changes to them never trigger a rewrite.
        bookkeeping: Metadata columns that are kept up to date. Changes to them alone are not reported as updates.
    """

    layer: str
    name: str
    key: tuple[str, ...]
    schema: str
    _: KW_ONLY
    partitioned_by: str | None = None
    run_stamps: tuple[str, ...] = ()
    bookkeeping: tuple[str, ...] = ()

    @property
    def qualified_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def types(self) -> dict[str, str]:
        return dict(column_def.split() for column_def in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def columns_except(self, *excluded: str) -> list[str]:
        return [column for column in self.types if column not in excluded]

    def without(self, *excluded: str) -> "Table":
        """Return a copy of this definition without the given columns, to describe an earlier schema version."""
        column_defs = (
            f"{column} {data_type}"
            for column, data_type in self.types.items()
            if column not in excluded
        )
        return replace(self, schema=", ".join(column_defs))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, in schema order, and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({column} AS {data_type}) AS {column}"
                for column, data_type in self.types.items()
            )
        )


@dataclass(frozen=True)
class RawTable(Table):
    """A Bronze table of envelope columns and a JSON payload. Key uniqueness is expected but not enforced.

    Attributes:
        own_time: The event time column, as opposed to ingestion time.
        payload_schema: The payload fields that are parsed or type-checked. Additional fields are ignored.
    """

    own_time: str
    payload_schema: str
