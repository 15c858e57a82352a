"""Derive tables directly from a directory of raw tables, for ad hoc queries.

Only the query's dependencies are computed, and quality rules are applied as filters instead of through a
persisted quarantine. The results match what the jobs would write to an empty warehouse.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from learnlake.plans.lineage import derive_table, read_inputs
from learnlake.quality.audit import filter_valid_rows
from learnlake.quality.bronze_rules import bronze_checklist
from learnlake.quality.silver_rules import silver_checklist
from learnlake.runtime.concurrency import map_concurrently, thread_safe_cache
from learnlake.runtime.scratch import materialize
from learnlake.settings import Settings
from learnlake.sources.raw import read_raw
from learnlake.sources.warehouse import Warehouse
from learnlake.tables import RawTable, Table, gold, silver

# Tables that are read more than once when building features.
FEATURE_HISTORIES = (
    gold.FACT_PRACTICE_ATTEMPT,
    gold.FACT_LEARNING_FEEDBACK,
    gold.FACT_AI_INSIGHT_VALIDATION,
    gold.AGG_ILLUSION_OF_LEARNING,
)

# Tables that require parsing or shuffles and usually have multiple consumers. Of the excluded Silver
# tables, two have a single consumer and the validations are a cheap lookup on the insights.
_ALWAYS_REUSED = {*silver.TABLES, gold.DIM_LEARNER, gold.DIM_TOPIC} - {
    silver.LEARNING_EVENTS,
    silver.LEARNER_CONCEPT_EVIDENCE,
    silver.VALIDATED_LEARNING_INSIGHTS,
}

# Copied payloads and hashed IDs that account for most of their table's size and are not used downstream.
_LARGE_COLUMNS = {
    silver.AI_EXTRACTED_INSIGHTS: ("ai_attributes",),
    gold.FACT_LEARNING_INTERACTION: ("interaction_key",),
    gold.FACT_PRACTICE_ATTEMPT: ("attempt_key", "attempt_id"),
    gold.FACT_LEARNING_FEEDBACK: ("feedback_key",),
    gold.FACT_AI_INSIGHT_VALIDATION: ("validation_key", "validation_id", "insight_id"),
    gold.FACT_LEARNER_CONCEPT_STATE: ("concept_state_key",),
}


class DerivedTables:
    """Derives tables on demand from the raw tables in ``data_dir``.

    Tables that are not materialized remain lazy plans, so Spark can prune whatever their consumers do not use.

    Args:
        reuse: Tables that will be read more than once. They are materialized on first use, without
            their large columns.
        reuse_with_keys: Like ``reuse``, but key columns are retained even if they are large.
        keep: Tables to materialize with all their columns.
        warehouse: Where to store the ``keep`` tables, instead of in scratch space.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings | None = None,
        *,
        reuse: Iterable[Table] = (),
        reuse_with_keys: Iterable[Table] = (),
        keep: Iterable[Table] = (),
        warehouse: Warehouse | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings or Settings()
        self._data_dir = data_dir
        self._keyed = set(reuse_with_keys)
        self._reused = {*_ALWAYS_REUSED, *reuse, *self._keyed}
        self._kept = set(keep)
        self._warehouse = warehouse
        self.read = thread_safe_cache(self._read)
        self.usable = thread_safe_cache(self._usable)

    def plan(self, table: Table) -> DataFrame:
        """Return a table with all its columns, without materializing it. Use this for final results."""
        if isinstance(table, RawTable):
            return read_raw(self.spark, self._data_dir, table)
        return derive_table(table, self, self.settings)

    def inputs(self, table: Table) -> list[DataFrame]:
        """Return a table's upstream DataFrames, for computing other results from the same inputs."""
        return read_inputs(table, self, self.settings)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Derive multiple tables concurrently."""
        return map_concurrently(self.spark, self.read, tables)

    def admitted(self, table: RawTable) -> DataFrame:
        return self.usable(table).drop("payload")

    def _read(self, table: Table) -> DataFrame:
        df = self.plan(table)
        if table in self._kept:
            return self._keep(table, df)
        if table in self._reused:
            unused_cols = set(_LARGE_COLUMNS.get(table, ())) - set(
                table.key if table in self._keyed else ()
            )
            return materialize(df.drop(*unused_cols), table.name)
        return df

    def _keep(self, table: Table, df: DataFrame) -> DataFrame:
        if self._warehouse is None:
            return materialize(df, table.name)
        self._warehouse.replace(table, df)
        return self._warehouse.read(table)

    def _usable(self, table: Table) -> DataFrame:
        if isinstance(table, RawTable):
            return filter_valid_rows(self.read(table), bronze_checklist(table), self)
        # Payloads copied from validated Bronze rows are never blank, so the rules can skip them.
        table_to_validate = table.without(*_LARGE_COLUMNS.get(table, ()))
        return filter_valid_rows(
            self.read(table),
            silver_checklist(table_to_validate, self.settings.event_types),
            self,
        )
