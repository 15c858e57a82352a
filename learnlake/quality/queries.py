"""Data quality queries over a directory of raw tables and the layers derived from it."""

from pyspark.sql import DataFrame, SparkSession

from learnlake.functions.identifiers import record_id
from learnlake.operators.dedupe import deduplicate_by_key
from learnlake.operators.frames import alias_columns, union_all
from learnlake.plans.derived import DerivedTables
from learnlake.quality import profiling
from learnlake.quality.audit import count_failures, find_failures
from learnlake.quality.bronze_rules import CONTENT_RULES, build_envelope_rules
from learnlake.quality.rules import RuleSuite
from learnlake.quality.silver_rules import HIERARCHY_RULES, build_table_rules
from learnlake.runtime.concurrency import map_concurrently
from learnlake.silver.feedback import TABLE_BY_STAGE
from learnlake.sources.raw import read_raw
from learnlake.tables import RawTable, Table, bronze, gold, silver
from learnlake.tables.reader import TableReader


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and blank counts for every raw column, and value counts for categorical columns."""
    return union_all(
        profiling.profile_columns(read_raw(spark, data_dir, table), table)
        for table in bronze.TABLES
    )


def repeated_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys and report whether their rows conflict."""
    return union_all(
        profiling.find_duplicate_keys(read_raw(spark, data_dir, table), table)
        for table in bronze.TABLES
    )


def orphan_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references in raw activity to learners, question versions and practices that do not exist."""
    related_tables = (
        bronze.LEARNER_PROFILES,
        bronze.QUESTION_BANK,
        bronze.LEARNING_EVENTS,
        bronze.LEARNING_FEEDBACK,
    )
    return profiling.find_orphan_keys(
        *(read_raw(spark, data_dir, table) for table in related_tables)
    )


def deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one complete raw row per event ID, chosen independently of row order, with its occurrence count."""
    table = bronze.LEARNING_EVENTS
    return deduplicate_by_key(
        read_raw(spark, data_dir, table), table.key, count_as="copies"
    )


def bronze_envelope_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with null columns, malformed payloads, duplicate keys or out-of-order timestamps."""
    suites = [RuleSuite(table, build_envelope_rules(table)) for table in bronze.TABLES]
    return count_failures(suites, DerivedTables(spark, data_dir))


def bronze_content_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with invalid answer keys, options, ratings, stages, event types or source systems."""
    suites = [RuleSuite(table, rules) for table, rules in CONTENT_RULES.items()]
    return count_failures(suites, DerivedTables(spark, data_dir))


def bronze_admitted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw records that pass all rules and are eligible for Silver."""
    reader = DerivedTables(spark, data_dir)

    def get_valid_records(table: RawTable) -> DataFrame:
        id_columns = alias_columns(
            source_table=f"'{table.qualified_name}'", record_id=record_id(table.key)
        )
        return reader.admitted(table).select(
            *id_columns, *alias_columns(record_time=table.own_time), "ingestion_time"
        )

    return union_all(map_concurrently(spark, get_valid_records, bronze.TABLES))


def silver_catalog_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles, questions and passages with incomplete, inconsistent or duplicate content."""
    return _run_silver_checks(
        spark,
        data_dir,
        silver.LEARNER_PROFILES,
        silver.QUESTION_BANK,
        silver.REFERENCE_MATERIALS,
    )


def silver_activity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and attempts with invalid values, orphaned foreign keys or incorrect grades."""
    return _run_silver_checks(
        spark, data_dir, silver.LEARNING_EVENTS, silver.PRACTICE_ATTEMPTS
    )


def silver_feedback_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feedback forms and topic ratings that are incomplete, out of range or missing their parent check-in."""
    return _run_silver_checks(
        spark, data_dir, *TABLE_BY_STAGE.values(), silver.LEARNER_CHECK_IN_TOPICS
    )


def silver_insight_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count insights and validations that are incomplete, out of range, duplicated or orphaned."""
    return _run_silver_checks(
        spark,
        data_dir,
        silver.AI_EXTRACTED_INSIGHTS,
        silver.VALIDATED_LEARNING_INSIGHTS,
    )


def silver_taxonomy_evidence_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes that violate the hierarchy, and evidence rows that are incomplete, out of range or orphaned."""
    return _run_silver_checks(
        spark, data_dir, silver.CONTENT_TAXONOMY, silver.LEARNER_CONCEPT_EVIDENCE
    )


def taxonomy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the taxonomy nodes that violate hierarchy rules, for review by a content editor."""
    return find_hierarchy_violations(DerivedTables(spark, data_dir))


def find_hierarchy_violations(reader: TableReader) -> DataFrame:
    """Return one row per node and violated hierarchy rule, for a derived or stored taxonomy."""
    failures_df = find_failures(
        [RuleSuite(silver.CONTENT_TAXONOMY, HIERARCHY_RULES)], reader
    )
    detail_columns = ("taxonomy_level", "domain", "topic", "concept_name")
    fields = ", ".join(map(repr, detail_columns))
    return failures_df.selectExpr(
        "record_id AS taxonomy_id",
        "rule_name",
        f"json_tuple(raw_record, {fields}) AS ({', '.join(detail_columns)})",
    )


def _run_silver_checks(spark: SparkSession, data_dir: str, *tables: Table) -> DataFrame:
    reader = DerivedTables(
        spark,
        data_dir,
        keep={silver.AI_EXTRACTED_INSIGHTS, silver.LEARNING_EVENTS} & set(tables),
    )
    return count_failures(
        [RuleSuite(table, build_table_rules(table)) for table in tables], reader
    )
