"""Quality: rule results and quarantined copies of failing rows for the Bronze and Silver layers."""

from learnlake.tables.table import Table

_RESULTS_SCHEMA = """
    check_id string, check_time timestamp, source_table string, rule_name string, severity string,
    total_rows bigint, failed_rows bigint, status string, action_taken string, details string"""

_QUARANTINE_SCHEMA = """
    quarantine_id string, detected_at timestamp, source_table string, record_id string, failed_rule string,
    severity string, failure_reason string, raw_record string, raw_payload string,
    quarantine_status string"""

BRONZE_RESULTS = Table(
    "quality", "bronze_quality_results", ("check_id",), _RESULTS_SCHEMA
)
BRONZE_QUARANTINE = Table(
    "quality",
    "bronze_quarantine",
    ("quarantine_id",),
    _QUARANTINE_SCHEMA,
    partitioned_by="detected_at",
)
SILVER_RESULTS = Table(
    "quality", "silver_quality_results", ("check_id",), _RESULTS_SCHEMA
)
SILVER_QUARANTINE = Table(
    "quality",
    "silver_quarantine",
    ("quarantine_id",),
    _QUARANTINE_SCHEMA,
    partitioned_by="detected_at",
)

TABLES = (BRONZE_RESULTS, BRONZE_QUARANTINE, SILVER_RESULTS, SILVER_QUARANTINE)

QUARANTINE_BY_LAYER = {"bronze": BRONZE_QUARANTINE, "silver": SILVER_QUARANTINE}
