"""Read and rebuild warehouse tables in dependency order, filtering rows against the stored quarantine tables."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from learnlake.operators.bloom import bloom_semi_join
from learnlake.operators.dedupe import deduplicate_by_key
from learnlake.operators.joins import semi_join
from learnlake.plans.lineage import derive_table
from learnlake.quality.quarantine import get_quarantined_records, exclude_quarantined
from learnlake.runtime.concurrency import map_concurrently, thread_safe_cache
from learnlake.runtime.scratch import materialize, scratch_scope
from learnlake.settings import Settings
from learnlake.sources.raw import with_payload
from learnlake.sources.warehouse import Warehouse
from learnlake.tables import RawTable, Table, bronze, gold, quality, silver

# Bronze tables that feed multiple Silver tables, mapped to the columns that none of those Silver tables reads.
_PARSED_ONCE = {bronze.LEARNING_EVENTS: (), bronze.LEARNING_FEEDBACK: ("raw_payload",)}

# Wide tables that need little shuffling to derive from stored rows. Computing them twice is cheaper than materializing.
_RECOMPUTED = {
    silver.LEARNING_EVENTS,
    silver.AI_EXTRACTED_INSIGHTS,
    silver.VALIDATED_LEARNING_INSIGHTS,
    silver.LEARNER_CONCEPT_EVIDENCE,
}


class StoredTables:
    """Reader for warehouse tables. Results are cached, so create a new instance after a quarantine table changes."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.usable = thread_safe_cache(self._usable)
        self._held_in_layer = thread_safe_cache(self._held)

    def read(self, table: Table) -> DataFrame:
        return self.warehouse.read(table)

    def admitted(self, table: RawTable) -> DataFrame:
        return self.not_held(self.read(table), table)

    def not_held(self, df: DataFrame, table: Table) -> DataFrame:
        """Return the rows of ``df`` whose record in ``table`` has no open quarantine entry."""
        return exclude_quarantined(df, table, self._held_in_layer(table.layer))

    def _usable(self, table: Table) -> DataFrame:
        if not isinstance(table, RawTable):
            return self.not_held(self.read(table), table)
        # Released or unaudited records can reintroduce null and duplicate keys.
        parsed_df = with_payload(
            deduplicate_by_key(self.admitted(table), table.key), table
        )
        return (
            materialize(parsed_df.drop(*_PARSED_ONCE[table]), table.name)
            if table in _PARSED_ONCE
            else parsed_df
        )

    def _held(self, layer: str) -> DataFrame:
        """Materialize quarantined IDs without the large row copies, so Spark can decide whether to broadcast them."""
        return materialize(
            get_quarantined_records(self.read(quality.QUARANTINE_BY_LAYER[layer])),
            "held_records",
        )


class _RebuiltTables(StoredTables):
    """Reader that rebuilds each of ``stale_tables`` on first read, so sources are rebuilt before their dependents."""

    def __init__(
        self,
        warehouse: Warehouse,
        stale_tables: Sequence[Table],
        settings: Settings,
        learners: DataFrame | None,
    ) -> None:
        super().__init__(warehouse)
        self._stale = stale_tables
        self._settings = settings
        self._learners = learners
        self._owners = thread_safe_cache(self._listed_owners)
        self.rebuild = thread_safe_cache(self._rebuild)

    def read(self, table: Table) -> DataFrame:
        if table in self._stale:
            self.rebuild(table)
        df = super().read(table)
        join_key = next(
            (column for column in ("user_key", "user_id") if column in table.columns),
            None,
        )
        return (
            df
            if self._learners is None or join_key is None
            else bloom_semi_join(df, self._owners(join_key))
        )

    def _listed_owners(self, join_key: str) -> DataFrame:
        if join_key in self._learners.columns:
            return self._learners
        selected_learners_df = semi_join(
            self.warehouse.read(gold.DIM_LEARNER).filter("is_current"), self._learners
        )
        return materialize(selected_learners_df.select(join_key), "learner_ids")

    def _rebuild(self, table: Table) -> Counter[str] | None:
        preserve_surrogate_keys = table in gold.DIMENSIONS and self.warehouse.exists(
            table
        )
        options = (
            {"stored": self.warehouse.read(table)} if preserve_surrogate_keys else {}
        )
        df = derive_table(table, self, self._settings, **options)
        return self.warehouse.refresh(
            table, df, within=self._learners, recompute=table in _RECOMPUTED
        )


def rebuild(
    warehouse: Warehouse,
    tables: Sequence[Table],
    settings: Settings,
    learners: DataFrame | None = None,
) -> dict[Table, Counter[str] | None]:
    """Refresh ``tables`` from their stored inputs, running independent tables concurrently, and return change counts.

    Each table is recomputed from its full inputs, so late-arriving records and catalog changes apply across all
    history. Only changed rows are inserted, updated or deleted. Dimension rows are never deleted.
    If ``learners`` provides ``user_key`` values, facts and aggregates are derived and compared for those learners only.
    """
    with scratch_scope(warehouse.spark):
        reader = _RebuiltTables(warehouse, tables, settings, learners)
        change_counts = map_concurrently(warehouse.spark, reader.rebuild, tables)
    return dict(zip(tables, change_counts, strict=True))
