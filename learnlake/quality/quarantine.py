"""Quarantine entries: audit copies of failing rows, used to exclude those rows from the next layer.

Source tables are never modified. An entry blocks its record while its status is ``OPEN``; any other
status releases it.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from learnlake.functions.identifiers import hash_id, record_id
from learnlake.operators.bloom import bloom_anti_join
from learnlake.operators.dedupe import split_duplicate_candidates
from learnlake.tables import Table, quality, silver

OPEN, RELEASED = "OPEN", "RELEASED"


def get_record_key(table: Table) -> tuple[str, ...]:
    """Return the key columns that identify a table's rows in the quarantine."""
    return (
        ("validation_id",) if table == silver.VALIDATED_LEARNING_INSIGHTS else table.key
    )


def build_quarantine_entries(
    failures_df: DataFrame, detected_at: datetime
) -> DataFrame:
    """Build one open entry per distinct row and failed rule, with an ID that is deterministic across runs."""
    entries_df = failures_df.withColumns(
        {
            "quarantine_id": hash_id(
                "source_table", "record_id", "rule_name", "fingerprint"
            ),
            "detected_at": lit(detected_at),
            "quarantine_status": lit(OPEN),
        }
    ).withColumnsRenamed({"rule_name": "failed_rule", "reason": "failure_reason"})
    candidates_df, unique_df = split_duplicate_candidates(
        quality.BRONZE_QUARANTINE.conform(entries_df), ["quarantine_id"]
    )
    return unique_df.unionByName(candidates_df.dropDuplicates(["quarantine_id"]))


def get_quarantined_records(quarantine_df: DataFrame) -> DataFrame:
    """Return the source table and ID of each record with an open entry, regardless of severity."""
    return (
        quarantine_df.filter(f"quarantine_status = '{OPEN}'")
        .select("source_table", "record_id")
        .distinct()
    )


def exclude_quarantined(
    df: DataFrame, table: Table, quarantined_df: DataFrame
) -> DataFrame:
    """Filter out rows whose record ID is listed for ``table`` in ``quarantined_df``."""
    record_ids_df = quarantined_df.filter(
        f"source_table = '{table.qualified_name}'"
    ).select("record_id")
    return bloom_anti_join(
        df.withColumn("record_id", record_id(get_record_key(table))), record_ids_df
    ).drop("record_id")
