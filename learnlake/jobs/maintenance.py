"""Maintenance operations on individual warehouse tables, outside the regular pipeline run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit

from learnlake.gold.dimensions import learner_dimension
from learnlake.operators.dedupe import get_first_per_key
from learnlake.operators.merge import find_new_rows
from learnlake.operators.numbering import assign_dense_keys, assign_surrogate_keys
from learnlake.operators.timeline import add_validity_periods
from learnlake.quality.quarantine import OPEN, RELEASED, get_quarantined_records
from learnlake.runtime.scratch import materialize
from learnlake.silver.activity import classify_attempt_changes, grade_attempts
from learnlake.sources.warehouse import Warehouse
from learnlake.tables import Table, bronze, gold, silver
from learnlake.vocabulary import STREAM_SOURCE

_HISTORY_COLUMNS = gold.DIM_LEARNER.columns_except(
    *gold.DIM_LEARNER_WITHOUT_HISTORY.columns
)


def purge_test_events(warehouse: Warehouse) -> None:
    """Delete test traffic from Bronze: events ingested from the stream without a known type."""
    warehouse.delete(bronze.LEARNING_EVENTS, col("source_system") == STREAM_SOURCE)


def release_quarantined(
    warehouse: Warehouse, quarantine: Table, condition: Column
) -> DataFrame:
    """Release the open quarantine entries that match ``condition``. They stay released when the rows are re-audited.

    A record leaves quarantine only when it has no open entries. Returns quarantined counts per table, before and after.
    """
    entries_before = warehouse.read(quarantine)
    to_release = entries_before.filter(condition & (col("quarantine_status") == OPEN))
    warehouse.update(
        quarantine,
        to_release.withColumn("quarantine_status", lit(RELEASED)),
        ["quarantine_status"],
    )

    def count_quarantined_by_table(entries: DataFrame, count_column: str) -> DataFrame:
        return (
            get_quarantined_records(entries)
            .groupBy("source_table")
            .agg(count("*").alias(count_column))
        )

    counts_after = count_quarantined_by_table(warehouse.read(quarantine), "held_after")
    return (
        count_quarantined_by_table(entries_before, "held_before")
        .join(counts_after, "source_table", "left")
        .fillna(0)
    )


def update_question_catalog(warehouse: Warehouse, questions: DataFrame) -> DataFrame:
    """Upsert the latest version of each of the cleaned ``questions``, preserving existing ``created_at`` values.

    Returns the catalog, with a ``merge_action`` column indicating whether each row was kept, updated or inserted.
    """
    table = silver.QUESTION_CATALOG
    latest_questions = table.conform(
        get_first_per_key(questions, table.key, [desc("question_version")])
    )
    existing_keys = warehouse.read_or_create(table).selectExpr(
        *table.key, "true AS was_known"
    )
    warehouse.upsert(table, latest_questions, update=table.columns_except("created_at"))
    incoming_keys = latest_questions.selectExpr(*table.key, "true AS was_sent")
    action_expr = "CASE WHEN was_sent IS NULL THEN 'kept' WHEN was_known THEN 'updated' ELSE 'inserted' END AS merge_action"
    flagged_catalog = (
        warehouse.read(table)
        .join(existing_keys, list(table.key), "left")
        .join(incoming_keys, list(table.key), "left")
    )
    return flagged_catalog.selectExpr(*table.columns, action_expr)


def regrade_attempts(
    warehouse: Warehouse, events: DataFrame, questions: DataFrame
) -> DataFrame:
    """Refresh the stored attempts from all accepted ``events``, and return how each one changed.

    A late-arriving event renumbers subsequent attempts, which changes their ids, so the superseded rows are deleted.
    """
    previous_attempts = warehouse.read_or_create(silver.PRACTICE_ATTEMPTS)
    warehouse.refresh(silver.PRACTICE_ATTEMPTS, grade_attempts(events, questions))
    return classify_attempt_changes(
        previous_attempts, warehouse.read(silver.PRACTICE_ATTEMPTS)
    )


def load_learner_versions(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Upsert cleaned profile versions into the learner dimension, and return it."""
    existing = warehouse.read_or_create(gold.DIM_LEARNER)
    warehouse.refresh(gold.DIM_LEARNER, learner_dimension(profiles, existing))
    return warehouse.read(gold.DIM_LEARNER)


def rebuild_current_learners(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Overwrite the learner dimension with the current profiles and new surrogate keys, and return it.

    Facts and model histories still reference the old keys afterwards, so use this only to rebuild a warehouse.
    """
    current_profiles = profiles.filter("is_current").selectExpr(
        "*",
        "true AS is_active",
        "profile_updated_at AS valid_from",
        "CAST(NULL AS timestamp) AS valid_to",
    )
    warehouse.replace(
        gold.DIM_LEARNER, assign_dense_keys(current_profiles, ["user_id"], "user_key")
    )
    return warehouse.read(gold.DIM_LEARNER)


def migrate_learner_history(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Migrate a learner dimension with only current rows to SCD Type 2, preserving its surrogate keys.

    Returns the dimension, with a ``migration_action`` column indicating whether each row was updated or appended.
    """
    table = gold.DIM_LEARNER
    periods = add_validity_periods(
        profiles, ["user_id"], "profile_updated_at"
    ).withColumn("is_active", lit(True))
    versions = materialize(periods, "profile_versions")
    warehouse.add_missing_columns(table)
    existing = warehouse.read(table)
    warehouse.update(table, versions, _HISTORY_COLUMNS)
    new_versions = assign_surrogate_keys(
        find_new_rows(existing, versions, table.key), existing, table.key, "user_key"
    )
    # Insert atomically: a retry after a partial append would leave gaps in the surrogate keys.
    warehouse.upsert(table, table.conform(new_versions))
    existing_keys = existing.selectExpr("user_key", "'updated' AS migration_action")
    return (
        warehouse.read(table)
        .join(existing_keys, "user_key", "left")
        .fillna({"migration_action": "appended"})
    )
