"""Partitioned Parquet tables in the Spark catalog, with crash-safe writes.

Parquet tables support neither ``MERGE`` nor ``DELETE``. Inserts only append files. Any other change writes a new
version of each affected partition and then points the catalog at it (copy-on-write). Files are never deleted, so
existing readers are unaffected; ``superseded_folders`` lists what a retention policy can clean up.

Each table must have one writer at a time.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from learnlake.functions.sql import sql_text
from learnlake.operators import merge
from learnlake.operators.bloom import bloom_anti_join, bloom_semi_join
from learnlake.operators.joins import semi_join, anti_join_values
from learnlake.runtime.folders import Folder
from learnlake.runtime.scratch import materialize, scratch_scope
from learnlake.runtime.session import configure_session
from learnlake.sources.partitions import LINKED, PART, VERSION, PartitionStore
from learnlake.tables import Table

PERIOD_FORMATS = {"month": "yyyy-MM", "day": "yyyy-MM-dd", "hour": "yyyy-MM-dd-HH"}

# Number of consecutive surrogate keys per partition, for tables partitioned by key range instead of time.
_KEYS_PER_PARTITION = 10_000


class Warehouse:
    """Manages the tables under a root location, with one namespace per layer.

    Args:
        location: Root directory, which must be accessible to every executor.
        namespace_prefix: Distinguishes warehouses that share a catalog, as in ``staging_gold.dim_topic``.
        period: Time partition granularity for new rows. Reads do not depend on it, so it can be made finer as
            the data grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace_prefix: str = "",
        period: str = "month",
    ) -> None:
        self.spark = configure_session(spark)
        self.root = Folder(spark, str(location)).qualified()
        self.namespace_prefix = namespace_prefix
        self._period_format = PERIOD_FORMATS[period]
        self._checked_layers: set[str] = set()
        self._scans: dict[str, DataFrame] = {}

    def name(self, table: Table) -> str:
        """Return the table's qualified Spark SQL name."""
        return self.namespace_prefix + table.qualified_name

    def report_folder(self, name: str) -> str:
        """Return the output path for the named report."""
        return (self.root / "reports" / name).path

    def create(self, table: Table) -> None:
        """Create the table and its namespace if they do not exist."""
        if not self.exists(table):
            self._start(table)

    def recreate(self, table: Table) -> None:
        """Recreate the table empty, with its declared schema. Existing files are superseded, not deleted."""
        if (
            self.exists(table)
            and self.spark.catalog.getTable(self.name(table)).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"dropping the managed table {self.name(table)} would remove its files"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self._start(table)

    def link(self, table: Table, path: str) -> None:
        """Create a table with the Parquet data at ``path`` as its initial, read-only partition.

        Linked rows are copied into the warehouse only when one of them changes. Spark SQL requires partitions to
        be directories, so a single linked file is visible only through ``read``; use that for testing only.
        """
        if not self.exists(table):
            self._publish(
                table,
                self._start(
                    table, Folder(self.spark, path).required().qualified().path
                ),
            )

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, re-registering it if found only in storage (e.g. a new local session)."""
        self._use_namespace(table.layer)
        if self.spark.catalog.tableExists(self.name(table)):
            return True
        if self._home(table).newest_complete_version() is None:
            return False
        partitions = self.partitions(table)
        self._register(table, partitions, self._schema_of_files(table, partitions))
        self._publish(table, partitions)
        return True

    def table_names(self, layer: str) -> list[str]:
        """Return the names of a layer's catalog tables, excluding temporary views."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {self.namespace_prefix}{layer}"
        ).collect()
        return [row.tableName for row in tables if not row.isTemporary]

    def partitions(self, table: Table) -> PartitionStore:
        root = self._home(table).newest_complete_version()
        if root is None:
            raise LookupError(
                f"table {self.name(table)} is not stored in this warehouse"
            )
        return PartitionStore(root)

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot as of this instance's first read or latest write. Later changes do not affect it."""
        if self.name(table) not in self._scans:
            if not self.exists(table):
                raise LookupError(f"table {self.name(table)} does not exist")
            self._scans[self.name(table)] = self._scan(table).drop(PART)
        return self._scans[self.name(table)]

    def read_or_create(self, table: Table) -> DataFrame:
        self.create(table)
        return self.read(table)

    def missing_columns(self, table: Table) -> list[str]:
        """The declared columns that the stored table lacks; all of them if it does not exist."""
        return (
            table.columns_except(*self.read(table).columns)
            if self.exists(table)
            else table.columns
        )

    def add_missing_columns(self, table: Table) -> None:
        """Add any missing declared columns without rewriting files. Existing rows read them as null."""
        if missing := self.missing_columns(table):
            columns_ddl = ", ".join(
                f"{column} {table.types[column]}" for column in missing
            )
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD COLUMNS ({columns_ddl})"
            )
            self._scans.pop(self.name(table), None)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table in a single operation. ``df`` may be derived from the table itself."""
        self.create(table)
        partitions = self.partitions(table)
        partitions.rewrite(
            partitions.live(), self._in_bulk(table, self._placed(table, df))
        )
        self._publish(table, partitions)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without deduplicating."""
        self.create(table)
        partitions = self.partitions(table)
        output_df = self._placed(table, df)
        partitions.append(
            _rebalance_by_partition(table, output_df)
            if partitions.live()
            else self._in_bulk(table, output_df)
        )
        self._publish(table, partitions)

    def insert_new(self, table: Table, df: DataFrame) -> None:
        """Insert rows whose key is not yet in any partition. Idempotent, even after an interrupted call.

        Existing keys are first filtered to those in the incoming batch. The batch is materialized so Spark knows
        when it is small enough to broadcast, in which case the lookup needs a key scan but no shuffle.
        """
        self.create(table)
        target_df = self._scan(table).drop(PART)
        if target_df.isEmpty():
            self.append(table, df)
            return
        with scratch_scope(self.spark):
            source_df = materialize(df.select(*target_df.columns), "incoming")
            matched_df = target_df.join(source_df, list(table.key), "left_semi")
            self.append(table, merge.find_new_rows(matched_df, source_df, table.key))

    def upsert(
        self, table: Table, df: DataFrame, update: Sequence[str] | None = None
    ) -> None:
        """Update the ``update`` columns (all by default) of rows matched by key and insert unmatched rows."""
        self.create(table)
        self._merge(
            table,
            df,
            lambda target_df, source_df: merge.upsert_rows(
                target_df, source_df, table.key, update
            ),
        )

    def update(self, table: Table, df: DataFrame, update: Sequence[str]) -> None:
        """Update the ``update`` columns of rows matched by key and ignore unmatched rows."""
        self.create(table)
        self._merge(
            table,
            df,
            lambda target_df, source_df: merge.update_rows(
                target_df, source_df, table.key, update
            ),
        )

    def delete(self, table: Table, predicate: Column) -> None:
        """Delete the rows for which the predicate is true."""
        empty_df = self.read(table).limit(0)
        self._rewrite(
            table,
            self._scan(table).filter(predicate),
            lambda df: merge.delete_rows(df, predicate),
            empty_df,
        )

    def exchange(
        self, table: Table, deletes_df: DataFrame, inserts_df: DataFrame
    ) -> None:
        """Delete rows matching ``deletes_df`` on its columns and insert ``inserts_df`` in a single operation."""
        self.create(table)
        with scratch_scope(self.spark):
            deletes_df, inserts_df = materialize(deletes_df, "outgoing"), materialize(
                inserts_df, "incoming"
            )
            matched_df = semi_join(self._scan(table), deletes_df)
            self._rewrite(
                table,
                matched_df,
                lambda target_df: anti_join_values(target_df, deletes_df),
                inserts_df,
            )

    def refresh(
        self,
        table: Table,
        df: DataFrame,
        within: DataFrame | None = None,
        recompute: bool = False,
    ) -> Counter[str] | None:
        """Sync the table to ``df`` (one row per key) by inserting, updating and deleting the rows that differ.

        ``within`` limits the sync to existing rows that match it on its columns.
        With ``recompute``, ``df`` is evaluated up to twice instead of materialized, so it must be deterministic.
        Returns row counts by change type (see ``merge.compute_changes``), or None for an initial full load.
        """
        self.create(table)
        if not self.partitions(table).live():
            self.replace(table, df)
            return None
        with scratch_scope(self.spark):
            source_df = self._placed(table, df).drop(PART)
            source_df = source_df if recompute else materialize(source_df, "wanted")
            target_df = (
                self._scan(table)
                if within is None
                else bloom_semi_join(self._scan(table), within)
            )
            target_df, source_df = merge.prune_unchanged_rows(
                target_df, source_df, table.key, table.run_stamps
            )
            changes_df = merge.compute_changes(
                target_df, source_df, table.key, table.run_stamps, table.bookkeeping
            )
            changes_df = materialize(changes_df, "changes")
            if counts := Counter(
                dict(changes_df.groupBy(merge.CHANGE_TYPE_COLUMN).count().collect())
            ):
                change_type = changes_df[merge.CHANGE_TYPE_COLUMN]
                deletes_df = changes_df.filter(change_type != merge.INSERTED)
                inserts_df = changes_df.filter(change_type != merge.DELETED)
                self._rewrite(
                    table,
                    deletes_df,
                    lambda existing_df: bloom_anti_join(
                        existing_df, deletes_df.select(*table.key)
                    ),
                    inserts_df,
                )
            else:
                self._publish(table, self.partitions(table))
            return counts

    def superseded_folders(self, table: Table) -> list[str]:
        """Return the paths of old table and partition versions that new readers will not use."""
        if not self.exists(table):
            return []
        partitions = self.partitions(table)
        self._publish(table, partitions)
        table_versions = self._home(table).versions()
        live_versions = partitions.live()
        superseded = (
            partitions.folder(part, version)
            for part, version in partitions.finished()
            if version < live_versions[part]
        )
        return [
            folder.path
            for folder in (
                *table_versions[: table_versions.index(partitions.root)],
                *superseded,
            )
        ]

    def _merge(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        target_df = self._scan(table).drop(PART)
        if table.partitioned_by is None:
            self.replace(table, merge_fn(target_df, df))
            return
        with scratch_scope(self.spark):
            source_df = materialize(df, "incoming")
            matched_df = materialize(
                target_df.join(source_df, list(table.key), "left_semi"), "affected"
            )
            self.exchange(
                table, matched_df.select(*table.key), merge_fn(matched_df, source_df)
            )

    def _rewrite(
        self,
        table: Table,
        deletes_df: DataFrame,
        apply_deletes: Callable[[DataFrame], DataFrame],
        inserts_df: DataFrame,
    ) -> None:
        """Rewrite the partitions affected by deletes or inserts. Only partition names are collected to the driver."""
        partitions = self.partitions(table)
        output_df = self._placed(table, inserts_df)
        affected_parts = {
            row[PART]
            for row in deletes_df.select(PART)
            .union(output_df.select(PART))
            .distinct()
            .collect()
        }
        if LINKED in affected_parts:
            self.replace(table, apply_deletes(self._scan(table)).unionByName(output_df))
            return
        if affected_parts:
            partitions.rewrite(
                affected_parts,
                self._in_bulk(
                    table,
                    apply_deletes(self._scan(table, affected_parts)).unionByName(
                        output_df
                    ),
                ),
            )
        self._publish(table, partitions)

    def _home(self, table: Table) -> Folder:
        return self.root / table.layer / table.name

    def _stored_types(self, table: Table) -> dict[str, str]:
        return {
            name: dtype
            for name, dtype in self.spark.table(self.name(table)).dtypes
            if name not in (VERSION, PART)
        }

    def _scan(self, table: Table, parts: set[str] | None = None) -> DataFrame:
        return self.partitions(table).scan(
            ", ".join(map(" ".join, self._stored_types(table).items())), parts
        )

    def _placed(self, table: Table, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the stored schema and add the partition column."""
        partition_column = table.partitioned_by
        if partition_column is None:
            partition_expr = "'all'"
        elif table.types[partition_column] == "bigint":
            partition_expr = f"string({partition_column} div {_KEYS_PER_PARTITION})"
        else:
            partition_expr = f"date_format({partition_column}, '{self._period_format}')"
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self._stored_types(table).items()
        )
        return df.selectExpr(
            *cast_exprs, f"coalesce({partition_expr}, 'none') AS {PART}"
        )

    def _in_bulk(self, table: Table, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` for a full-partition write. Monthly partitions are few enough to skip the shuffle."""
        is_time_partitioned = (
            table.partitioned_by is not None
            and table.types[table.partitioned_by] != "bigint"
        )
        return (
            df
            if is_time_partitioned and self._period_format == PERIOD_FORMATS["month"]
            else _rebalance_by_partition(table, df)
        )

    def _schema_of_files(self, table: Table, partitions: PartitionStore) -> str:
        """Infer an unregistered table's schema from its own files, falling back to the declared schema."""
        paths = [
            partitions.folder(*partition).path
            for partition in partitions.live().items()
        ]
        options = {"recursiveFileLookup": True, "mergeSchema": True}
        if (
            not paths
            or not self.spark.read.schema(table.schema)
            .parquet(*paths, **options)
            .inputFiles()
        ):
            return table.schema
        return ", ".join(
            map(" ".join, self.spark.read.parquet(*paths, **options).dtypes)
        )

    def _start(self, table: Table, linked_path: str | None = None) -> PartitionStore:
        partitions = PartitionStore(self._home(table).next_version())
        partitions.start(linked_path)
        self._register(table, partitions, table.schema)
        return partitions

    def _register(self, table: Table, partitions: PartitionStore, schema: str) -> None:
        self._scans.pop(self.name(table), None)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schema}, {VERSION} int, {PART} string) USING parquet "
            f"PARTITIONED BY ({VERSION}, {PART}) LOCATION {sql_text(partitions.root.path)}"
        )

    def _publish(self, table: Table, partitions: PartitionStore) -> None:
        """Sync the catalog with the live partition versions, including any that an interrupted write left out."""

        def format_partition_spec(partition: tuple[str, int]) -> str:
            return f"PARTITION ({VERSION} = {partition[1]}, {PART} = {sql_text(partition[0])})"

        def format_spec_with_location(partition: tuple[str, int]) -> str:
            is_linked = partition == (LINKED, 0)
            return format_partition_spec(partition) + (
                f" LOCATION {sql_text(partitions.linked_path())}" if is_linked else ""
            )

        name = self.name(table)
        live = set(partitions.live().items())
        self._scans.pop(name, None)
        specs = (
            row.partition.split("/")
            for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        )
        registered = {
            (part.partition("=")[2], int(version.partition("=")[2]))
            for version, part in specs
        }
        if live - registered:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(format_spec_with_location, live - registered))}"
            )
        if registered - live:
            self.spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(format_partition_spec, registered - live))}"
            )
        if registered & live:
            self.spark.catalog.refreshTable(name)

    def _use_namespace(self, layer: str) -> None:
        """Create the layer's namespace if needed. Raise ``ValueError`` if it belongs to another warehouse."""
        if layer in self._checked_layers:
            return
        namespace = self.namespace_prefix + layer
        folder = self.root / layer
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {sql_text(folder.path)}"
        )
        actual_location = unquote(self.spark.catalog.getDatabase(namespace).locationUri)
        if Folder(self.spark, actual_location).qualified() != folder:
            raise ValueError(
                f"namespace {namespace} is in use at {actual_location}; choose another namespace prefix"
            )
        self._checked_layers.add(layer)


def _rebalance_by_partition(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by partition so that tasks do not each write to every partition. Spark splits skewed partitions."""
    return df if table.partitioned_by is None else df.hint("rebalance", PART)
