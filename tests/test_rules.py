"""Test that every data quality rule passes on clean tables and fails on synthetic invalid records."""

import json
from datetime import date

import pytest

from learnlake.plans.derived import DerivedTables
from learnlake.quality.audit import count_failures, find_failures
from learnlake.quality.bronze_rules import bronze_checklist
from learnlake.quality.quarantine import (
    get_quarantined_records,
    build_quarantine_entries,
    exclude_quarantined,
)
from learnlake.quality.rules import NotEmptyRule
from learnlake.quality.silver_rules import silver_checklist
from learnlake.tables import bronze, gold, silver
from tests.support.classroom import CLEAN_DATASET
from tests.support.frames import make_df, records_of, collect_sorted_tuples
from tests.support.records import (
    copy_with_overrides,
    time_at,
    make_profile,
    write_tables,
)

LONG_AGO = time_at(days=-999)
PROFILE, QUESTION, PASSAGE, EVENT, FORM = (
    CLEAN_DATASET[table][0] for table in bronze.TABLES
)

BRONZE_FAILURE_CASES = {
    bronze.QUESTION_BANK: {
        "invalid_question_version": copy_with_overrides(QUESTION, question_version=0),
        "invalid_correct_option": copy_with_overrides(
            QUESTION, {"correct_option_letter": "b"}
        ),
        "missing_question_text": copy_with_overrides(QUESTION, {"question_text": "  "}),
        "missing_all_four_options": copy_with_overrides(
            QUESTION, {"option_c_text": None}
        ),
        "question_difficulty_outside_1_5": copy_with_overrides(
            QUESTION, {"difficulty_level": None}
        ),
    },
    bronze.REFERENCE_MATERIALS: {
        "empty_content_text": copy_with_overrides(PASSAGE, {"content_text": ""}),
        "empty_title": copy_with_overrides(PASSAGE, {"title": None}),
    },
    bronze.LEARNING_EVENTS: {
        "invalid_event_type": copy_with_overrides(EVENT, event_type="login"),
        "source_system_mismatch_by_event_type": copy_with_overrides(
            EVENT, source_system="practice_app"
        ),
    },
    bronze.LEARNING_FEEDBACK: {
        "invalid_feedback_stage": copy_with_overrides(
            FORM, feedback_stage="Before_Practice"
        ),
        "missing_practice_id_before_after": copy_with_overrides(FORM, practice_id=None),
        "unexpected_practice_id_general_check_in": copy_with_overrides(
            FORM, feedback_stage="general_check_in"
        ),
        "confidence_before_score_out_of_range": copy_with_overrides(
            FORM, {"confidence_before_score": 0}
        ),
        "confidence_after_score_out_of_range": copy_with_overrides(
            FORM, {"confidence_after_score": 11}
        ),
        "expected_difficulty_score_out_of_range": copy_with_overrides(
            FORM, {"expected_difficulty_score": -1}
        ),
        "perceived_difficulty_score_out_of_range": copy_with_overrides(
            FORM, {"perceived_difficulty_score": 11}
        ),
        "overall_confidence_score_out_of_range": copy_with_overrides(
            FORM, {"overall_confidence_score": 0}
        ),
        "overall_motivation_score_out_of_range": copy_with_overrides(
            FORM, {"overall_motivation_score": 0}
        ),
        "overall_stress_score_out_of_range": copy_with_overrides(
            FORM, {"overall_stress_score": 99}
        ),
    },
}

# Column overrides for a table's first row, keyed by the rule they should violate.
_FEEDBACK_FAILURE_CASES = {
    "missing_required_fields": {"user_id": ""},
    "ingestion_before_feedback_time": {"ingestion_time": LONG_AGO},
    "negative_delay_minutes": {"delay_minutes": -1},
}
SILVER_FAILURE_CASES = {
    silver.LEARNER_PROFILES: {
        "missing_required_fields": {"registration_date": None},
        "registration_after_profile_update": {"registration_date": date(2031, 1, 1)},
        "ingestion_before_profile_update": {"ingestion_time": LONG_AGO},
        "invalid_current_profile_count_per_user": {
            "user_id": "stale",
            "is_current": False,
        },
    },
    silver.QUESTION_BANK: {
        "missing_required_fields": {"option_b_text": " "},
        "invalid_question_version": {"question_version": 0},
        "invalid_correct_option": {
            "question_id": "other",
            "correct_option_letter": "E",
        },
        "invalid_difficulty_level": {"difficulty_level": 6},
        "invalid_validation_status": {"validation_status": None},
        "duplicate_content_hash": {"question_id": "copy"},
    },
    silver.REFERENCE_MATERIALS: {
        "missing_required_fields": {"source_type": ""},
        "invalid_reliability_level": {"reliability_level": "rumour"},
        "ingestion_before_import_time": {"ingestion_time": LONG_AGO},
        "duplicate_content_hash": {"reference_id": "copy"},
    },
    silver.LEARNING_EVENTS: {
        "missing_required_fields": {"session_id": " "},
        "invalid_event_type": {"event_type": "practice_submitted"},
        "invalid_event_date": {"event_date": date(2031, 1, 1)},
        "invalid_event_hour": {"event_hour": 23},
        "payload_not_valid": {"payload_valid": False},
        "processing_not_processed": {"processing_status": "failed"},
        "ingestion_before_event_time": {"ingestion_time": LONG_AGO},
        "source_system_mismatch_by_event_type": {"source_system": "practice_app"},
    },
    silver.PRACTICE_ATTEMPTS: {
        "missing_required_fields": {"practice_id": None},
        "invalid_selected_option": {"selected_option_letter": "a"},
        "invalid_score": {"score": 0.5},
        "negative_hints_used": {"hints_used": None},
        "negative_attempt_duration": {"attempt_duration_seconds": -1},
        "invalid_attempt_number": {"attempt_number": 0},
        "missing_or_wrong_event_fk": {"event_id": "t1"},
        "missing_question_fk": {"question_version": None},
        "incorrect_is_correct_or_score": {"is_correct": True, "score": 0.0},
    },
    silver.PRE_PRACTICE_FEEDBACK: {
        **_FEEDBACK_FAILURE_CASES,
        "score_out_of_range_1_10": {"expected_difficulty_score": 11},
    },
    silver.POST_PRACTICE_FEEDBACK: {
        **_FEEDBACK_FAILURE_CASES,
        "score_out_of_range_1_10": {"confidence_after_score": None},
    },
    silver.LEARNER_CHECK_IN: {
        **_FEEDBACK_FAILURE_CASES,
        "score_out_of_range_1_10": {"overall_stress_score": 0},
    },
    silver.LEARNER_CHECK_IN_TOPICS: {
        "missing_required_fields": {"still_confused": None},
        "score_out_of_range_1_10": {"topic_confidence_score": 0},
        "missing_or_mismatched_check_in_parent": {"session_id": None},
    },
    silver.AI_EXTRACTED_INSIGHTS: {
        "missing_required_fields": {"processing_model": None},
        "invalid_extraction_confidence": {"extraction_confidence": 1.1},
        "invalid_validation_status": {"validation_status": "approved"},
        "missing_or_wrong_source_event_fk": {"event_id": "p1"},
        "duplicate_event_id_dynamic_concept_name": {"insight_id": "copy"},
    },
    silver.VALIDATED_LEARNING_INSIGHTS: {
        "missing_required_fields": {"validation_time": None},
        "invalid_semantic_match_score": {"semantic_match_score": -0.1},
        "invalid_reliability_score": {"reliability_score": None},
        "null_contradiction_flag": {"contradiction_flag": None},
        "invalid_validation_status": {"validation_status": "pending"},
        "missing_insight_fk": {"insight_id": "unknown"},
        "missing_reference_fk": {"reference_id": "unknown"},
    },
    silver.CONTENT_TAXONOMY: {
        "missing_required_fields": {"normalized_domain": None},
        "duplicate_taxonomy_hash": {"taxonomy_id": "copy"},
        "invalid_taxonomy_level": {"taxonomy_id": "other", "taxonomy_level": "chapter"},
        "invalid_validation_status": {"validation_status": "validated"},
        "missing_parent": {"parent_taxonomy_id": "unknown"},
        "invalid_parent_level": {
            "taxonomy_id": "loose",
            "taxonomy_level": "concept",
            "parent_taxonomy_id": None,
        },
    },
    silver.LEARNER_CONCEPT_EVIDENCE: {
        "missing_required_fields": {"processing_time": None},
        "invalid_evidence_type": {"evidence_type": "hearsay"},
        "missing_taxonomy_fk": {"taxonomy_id": "unknown"},
        "missing_required_fields_by_evidence_type": {
            "evidence_type": "check_in",
            "still_confused": None,
        },
        "invalid_numeric_ranges": {"attempt_number": 0},
    },
}


class InMemoryTables:
    """Table reader backed by in-memory lists of records, with no quarantine filtering."""

    def __init__(self, spark, records):
        self.spark, self._records = spark, records

    def read(self, table):
        return make_df(self.spark, table, self._records.get(table, []))

    admitted = usable = read


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    """Return the source and derived records for the clean dataset, keyed by table."""
    tables = (*silver.TABLES, *gold.DERIVED_TABLES)
    derived = DerivedTables(
        spark,
        write_tables(tmp_path_factory.mktemp("clean"), CLEAN_DATASET),
        keep=tables,
    )
    return CLEAN_DATASET | dict(
        zip(tables, map(records_of, derived.read_all(*tables)), strict=True)
    )


def test_checklists_have_expected_rule_counts():
    assert sum(len(bronze_checklist(table).rules) for table in bronze.TABLES) == 68
    assert sum(len(silver_checklist(table).rules) for table in silver.TABLES) == 95


@pytest.mark.parametrize("table", bronze.TABLES, ids=lambda table: table.name)
def test_every_bronze_rule_detects_invalid_records(spark, table):
    valid_record = CLEAN_DATASET[table][0]
    checklist = bronze_checklist(table)
    failure_cases = {
        **BRONZE_FAILURE_CASES.get(table, {}),
        **{
            f"null_{column}": valid_record | {column: None}
            for column in table.columns_except("raw_payload", "practice_id")
        },
        "empty_raw_payload": valid_record | {"raw_payload": " "},
        "invalid_json_raw_payload": valid_record
        | {"raw_payload": valid_record["raw_payload"][:-1]},
        f"invalid_timestamp_order_ingestion_vs_{table.own_time}": valid_record
        | {"ingestion_time": LONG_AGO},
        checklist.set_rules[0].name: valid_record,
    }
    key_column = table.key[0]
    records = [
        record | {key_column: record[key_column] and rule_name}
        for rule_name, record in failure_cases.items()
    ]
    failures = records_of(
        find_failures(
            [checklist],
            InMemoryTables(spark, {table: [valid_record, *records, records[-1]]}),
        )
    )
    detected = {
        (
            json.loads(failure["raw_record"])[key_column] or f"null_{key_column}",
            failure["rule_name"],
        )
        for failure in failures
    }

    assert detected >= {(rule.name, rule.name) for rule in checklist.rules}
    assert {
        case_name for case_name, rule_name in detected if case_name != rule_name
    } <= {"empty_raw_payload", "invalid_json_raw_payload"}


@pytest.mark.parametrize("table", silver.TABLES, ids=lambda table: table.name)
def test_every_silver_rule_detects_invalid_records(spark, clean, table):
    checklist = silver_checklist(table)
    failure_cases = SILVER_FAILURE_CASES[table] | {
        f"duplicate_{'_'.join(table.key)}": {}
    }
    records = clean[table] + [
        clean[table][0] | overrides for overrides in failure_cases.values()
    ]
    failures = records_of(
        find_failures([checklist], InMemoryTables(spark, clean | {table: records}))
    )

    def matches_overrides(failure: dict, overrides: dict) -> bool:
        raw_record = json.loads(failure["raw_record"])
        return all(
            str(raw_record[column]).startswith(str(value)[:10])
            for column, value in overrides.items()
        )

    assert set(failure_cases) == {
        rule.name for rule in checklist.rules if not isinstance(rule, NotEmptyRule)
    }
    assert {
        failure["rule_name"]
        for failure in failures
        if matches_overrides(failure, failure_cases[failure["rule_name"]])
    } == set(failure_cases)


def test_clean_tables_pass_all_rules(spark, clean):
    checklists = [
        *map(bronze_checklist, bronze.TABLES),
        *map(silver_checklist, silver.TABLES),
    ]
    assert (
        collect_sorted_tuples(
            count_failures(checklists, InMemoryTables(spark, clean)), "failed_rows"
        )
        == [(0,)] * 163
    )


def test_quarantine_deduplicates_only_identical_rows_and_excludes_only_open_entries(
    spark,
):
    table = bronze.LEARNER_PROFILES
    duplicate = make_profile("twin")
    later_duplicate = duplicate | {
        "ingestion_time": duplicate["ingestion_time"].replace(microsecond=1)
    }
    tables = InMemoryTables(
        spark, {table: [make_profile("ada"), duplicate, duplicate, later_duplicate]}
    )
    entries_df = build_quarantine_entries(
        find_failures([bronze_checklist(table)], tables), time_at()
    )

    assert (
        collect_sorted_tuples(entries_df, "record_id", "quarantine_status")
        == [("twin||2025-02-01 09:00:00", "OPEN")] * 2
    )
    assert collect_sorted_tuples(
        exclude_quarantined(
            tables.read(table), table, get_quarantined_records(entries_df)
        ),
        "user_id",
    ) == [("ada",)]
    assert (
        exclude_quarantined(
            tables.read(table),
            table,
            get_quarantined_records(entries_df.replace("OPEN", "RELEASED")),
        ).count()
        == 4
    )


def build_gold_dataframes(spark, records):
    return {
        table: make_df(spark, table, records.get(table, []))
        for table in gold.DERIVED_TABLES
    }
