"""The 95 data quality rules that Silver rows must pass before Gold uses them.

Foreign keys are checked against unfiltered tables, so a row's failure does not cascade to the rows that reference it.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from learnlake.functions.sql import (
    any_null,
    any_of,
    is_blank,
    is_in,
    any_out_of_range,
    is_not_true,
)
from learnlake.operators.frames import alias_columns
from learnlake.operators.joins import anti_join_values
from learnlake.operators.merge import find_new_rows
from learnlake.quality.rules import (
    RuleSuite,
    NotEmptyRule,
    ViolationFinder,
    RowRule,
    Rule,
    SetRule,
    make_duplicate_finder,
    make_orphan_finder,
)
from learnlake.silver.activity import grade_answers
from learnlake.silver.evidence import EVIDENCE_KINDS
from learnlake.silver.feedback import FREE_TEXT_COLUMNS, TABLE_BY_STAGE
from learnlake.tables import Table, TableReader, bronze, silver
from learnlake.vocabulary import (
    EVENT_SOURCES,
    OPTION_LETTERS,
    PRACTICE_EVENT,
    TAXONOMY_LEVELS,
    TUTORING_EVENT,
)

# Allowed values for the status and reliability columns.
REVIEW_STATUSES = ("pending", "approved", "rejected", "flagged")
INSIGHT_STATUSES = ("pending", "validated", "flagged", "rejected")
VALIDATION_STATUSES = ("validated", "weak_match", "no_reference", "contradiction")
RELIABILITY_LEVELS = ("official", "approved", "external")

# Allowed parent levels for each taxonomy level. A domain has no parent.
PARENT_LEVELS = {
    "topic": ("domain",),
    "subtopic": ("topic",),
    "concept": ("topic", "subtopic"),
}


def silver_checklist(
    table: Table, event_types: Sequence[str] = (TUTORING_EVENT,)
) -> RuleSuite:
    """Build a table's rule suite: the common non-empty and unique-key rules plus its table-specific rules."""
    common_rules = [
        NotEmptyRule("empty_table_warning", "The table has no rows.", warning=True),
        SetRule(
            f"duplicate_{'_'.join(table.key)}",
            "Another row has the same key.",
            make_duplicate_finder(*table.key),
            safeguard=True,
        ),
    ]
    return RuleSuite(table, [*common_rules, *build_table_rules(table, event_types)])


def build_table_rules(
    table: Table, event_types: Sequence[str] = (TUTORING_EVENT,)
) -> list[Rule]:
    """Build a table's content and foreign key rules. ``event_types`` lists the event types allowed in Silver."""
    if table.name == silver.LEARNING_EVENTS.name:
        return _build_event_rules(table, event_types)
    return _RULE_BUILDERS_BY_TABLE[table.name](table)


def _build_profile_rules(table: Table) -> list[Rule]:
    return [
        _require_fields(
            table,
            ["user_id", "registration_date", "profile_updated_at", "ingestion_time"],
        ),
        RowRule(
            "registration_after_profile_update",
            "The learner registered after this version's date.",
            "registration_date > to_date(profile_updated_at)",
        ),
        _require_ingested_after(
            "ingestion_before_profile_update", "profile_updated_at"
        ),
        SetRule(
            "invalid_current_profile_count_per_user",
            "The learner does not have exactly one current version.",
            _find_current_version_violations,
            safeguard=True,
        ),
    ]


def _build_question_rules(table: Table) -> list[Rule]:
    option_columns = [f"option_{letter.lower()}_text" for letter in OPTION_LETTERS]
    content_columns = [
        "question_text",
        *option_columns,
        "correct_option_letter",
        "difficulty_level",
        "validation_status",
    ]
    return [
        _require_fields(table, [*table.key, *content_columns, "content_hash"]),
        _require_in_range("invalid_question_version", "question_version", 1),
        _require_allowed_values(
            "invalid_correct_option", "correct_option_letter", OPTION_LETTERS
        ),
        _require_in_range("invalid_difficulty_level", "difficulty_level", 1, 5),
        _require_allowed_values(
            "invalid_validation_status", "validation_status", REVIEW_STATUSES
        ),
        _UNIQUE_CONTENT_RULE,
    ]


def _build_reference_rules(table: Table) -> list[Rule]:
    content_columns = ["source_type", "title", "content_text", "content_hash"]
    return [
        _require_fields(
            table, [*table.key, *content_columns, "import_time", "ingestion_time"]
        ),
        _require_allowed_values(
            "invalid_reliability_level", "reliability_level", RELIABILITY_LEVELS
        ),
        _require_ingested_after("ingestion_before_import_time", "import_time"),
        _UNIQUE_CONTENT_RULE,
    ]


def _build_event_rules(table: Table, event_types: Sequence[str]) -> list[Rule]:
    sources = [
        source
        for event_type, source in EVENT_SOURCES.items()
        if event_type in event_types
    ]
    return [
        _require_fields(table, table.columns),
        _require_allowed_values("invalid_event_type", "event_type", event_types),
        RowRule(
            "invalid_event_date",
            "The date is not that of the event.",
            "event_date != to_date(event_time)",
        ),
        RowRule(
            "invalid_event_hour",
            "The hour is not that of the event.",
            "event_hour != hour(event_time)",
        ),
        RowRule(
            "payload_not_valid",
            "The payload could not be read.",
            is_not_true("payload_valid"),
        ),
        _require_allowed_values(
            "processing_not_processed", "processing_status", ["processed"]
        ),
        _require_ingested_after("ingestion_before_event_time", "event_time"),
        _require_allowed_values(
            "source_system_mismatch_by_event_type",
            "source_system",
            sources,
            warning=True,
        ),
    ]


def _build_attempt_rules(table: Table) -> list[Rule]:
    return [
        _require_fields(table, table.columns_except("session_id")),
        _require_allowed_values(
            "invalid_selected_option", "selected_option_letter", OPTION_LETTERS
        ),
        RowRule(
            "invalid_score", "score must be 0 or 1.", is_not_true("score IN (0, 1)")
        ),
        _require_in_range("negative_hints_used", "hints_used", 0),
        _require_in_range("negative_attempt_duration", "attempt_duration_seconds", 0),
        _require_in_range("invalid_attempt_number", "attempt_number", 1),
        _require_foreign_key(
            "missing_or_wrong_event_fk",
            "admitted practice event",
            _find_orphan_attempt_events,
        ),
        _require_foreign_key(
            "missing_question_fk",
            "question version",
            make_orphan_finder(silver.QUESTION_BANK),
        ),
        SetRule(
            "incorrect_is_correct_or_score",
            "The grade contradicts the answer key.",
            _find_grade_mismatches,
            safeguard=True,
        ),
    ]


def _build_rating_rules(table: Table) -> list[Rule]:
    rating_columns = [column for column in table.columns if column.endswith("_score")]
    return [
        _require_fields(table, table.columns_except("session_id", *FREE_TEXT_COLUMNS)),
        RowRule(
            "score_out_of_range_1_10",
            "Every rating must be from 1 to 10.",
            any_of(
                is_not_true(f"{column} BETWEEN 1 AND 10") for column in rating_columns
            ),
        ),
    ]


def _build_feedback_rules(table: Table) -> list[Rule]:
    return [
        *_build_rating_rules(table),
        _require_ingested_after("ingestion_before_feedback_time", "feedback_time"),
        _require_in_range("negative_delay_minutes", "delay_minutes", 0),
    ]


def _build_topic_rating_rules(table: Table) -> list[Rule]:
    fk_rule = _require_foreign_key(
        "missing_or_mismatched_check_in_parent",
        "check-in of the same learner and session",
        _find_orphan_ratings,
    )
    return [*_build_rating_rules(table), fk_rule]


def _build_insight_rules(table: Table) -> list[Rule]:
    return [
        _require_fields(table, table.columns_except("session_id")),
        _require_in_range(
            "invalid_extraction_confidence", "extraction_confidence", 0, 1
        ),
        _require_allowed_values(
            "invalid_validation_status", "validation_status", INSIGHT_STATUSES
        ),
        _require_foreign_key(
            "missing_or_wrong_source_event_fk",
            "tutoring event",
            _find_orphan_insight_events,
        ),
        SetRule(
            "duplicate_event_id_dynamic_concept_name",
            "The event names this concept more than once.",
            make_duplicate_finder("event_id", "dynamic_concept_name"),
        ),
    ]


def _build_validation_rules(table: Table) -> list[Rule]:
    insight_columns = (
        "user_id",
        "session_id",
        "dynamic_concept_name",
        "event_id",
        "extraction_confidence",
    )
    return [
        _require_fields(table, table.columns_except(*insight_columns)),
        _require_in_range("invalid_semantic_match_score", "semantic_match_score", 0, 1),
        _require_in_range("invalid_reliability_score", "reliability_score", 0, 1),
        RowRule(
            "null_contradiction_flag",
            "contradiction_flag is missing.",
            "contradiction_flag IS NULL",
        ),
        _require_allowed_values(
            "invalid_validation_status", "validation_status", VALIDATION_STATUSES
        ),
        _require_foreign_key(
            "missing_insight_fk",
            "insight",
            make_orphan_finder(silver.AI_EXTRACTED_INSIGHTS),
        ),
        _require_foreign_key(
            "missing_reference_fk",
            "passage of course material",
            make_orphan_finder(silver.REFERENCE_MATERIALS),
        ),
    ]


def _build_taxonomy_rules(table: Table) -> list[Rule]:
    optional_name_columns = [
        prefix + name
        for prefix in ("", "normalized_")
        for name in ("topic", "subtopic", "concept_name")
    ]
    required_columns = table.columns_except(
        "parent_taxonomy_id", *optional_name_columns
    )
    return [
        _require_fields(
            table, required_columns, may_be_blank=["domain", "normalized_domain"]
        ),
        SetRule(
            "duplicate_taxonomy_hash",
            "Another node has the same hash.",
            make_duplicate_finder("taxonomy_hash"),
            safeguard=True,
        ),
        _require_allowed_values(
            "invalid_taxonomy_level", "taxonomy_level", TAXONOMY_LEVELS
        ),
        _require_allowed_values(
            "invalid_validation_status", "validation_status", REVIEW_STATUSES
        ),
        *HIERARCHY_RULES,
    ]


def _build_evidence_rules(table: Table) -> list[Rule]:
    common_columns = [
        "evidence_id",
        "user_id",
        "taxonomy_id",
        "evidence_type",
        "evidence_time",
    ]
    score_columns = (
        "score",
        "extraction_confidence",
        "semantic_match_score",
        "reliability_score",
    )
    rating_columns = (
        "confidence_score",
        "perceived_understanding_score",
        "perceived_difficulty_score",
    )
    count_bounds = {
        "hints_used": (0, None),
        "attempt_duration_seconds": (0, None),
        "attempt_number": (1, None),
    }
    return [
        _require_fields(table, [*common_columns, "source_table", "processing_time"]),
        _require_allowed_values(
            "invalid_evidence_type",
            "evidence_type",
            [kind.name for kind in EVIDENCE_KINDS],
        ),
        _require_foreign_key(
            "missing_taxonomy_fk",
            "node of the content tree",
            make_orphan_finder(silver.CONTENT_TAXONOMY),
        ),
        RowRule(
            "missing_required_fields_by_evidence_type",
            "An id or measure that this kind of evidence carries is missing.",
            any_of(
                f"evidence_type = '{kind.name}' AND ({any_null(kind.carries)})"
                for kind in EVIDENCE_KINDS
            ),
        ),
        RowRule(
            "invalid_numeric_ranges",
            "A measure lies outside its scale.",
            any_out_of_range(
                dict.fromkeys(score_columns, (0, 1))
                | dict.fromkeys(rating_columns, (1, 10))
                | count_bounds
            ),
        ),
    ]


def _require_fields(
    table: Table, columns: Iterable[str], may_be_blank: Sequence[str] = ()
) -> RowRule:
    non_blank_columns = {
        column
        for column, dtype in table.types.items()
        if dtype == "string" and column not in may_be_blank
    }
    missing_conditions = (
        is_blank(column) if column in non_blank_columns else f"{column} IS NULL"
        for column in columns
    )
    return RowRule(
        "missing_required_fields",
        "A required column is missing or blank.",
        any_of(missing_conditions),
    )


def _require_allowed_values(
    name: str, column: str, values: Sequence[str], warning: bool = False
) -> RowRule:
    reason = f"{column} must be one of: {', '.join(values)}."
    return RowRule(name, reason, is_not_true(is_in(column, values)), warning=warning)


def _require_in_range(
    name: str, column: str, low: int, high: int | None = None
) -> RowRule:
    if high is None:
        return RowRule(
            name, f"{column} must be at least {low}.", is_not_true(f"{column} >= {low}")
        )
    return RowRule(
        name,
        f"{column} must be from {low} to {high}.",
        is_not_true(f"{column} BETWEEN {low} AND {high}"),
    )


def _require_ingested_after(name: str, time_column: str) -> RowRule:
    return RowRule(
        name,
        f"The row arrived before its {time_column}.",
        f"ingestion_time < {time_column}",
    )


def _require_foreign_key(
    name: str, target: str, find_violations: ViolationFinder
) -> SetRule:
    return SetRule(
        name, f"The row refers to no {target}.", find_violations, safeguard=True
    )


def _find_current_version_violations(profiles: DataFrame, _: TableReader) -> DataFrame:
    version_counts = profiles.groupBy("user_id").agg(
        *alias_columns(current_versions="count_if(is_current)")
    )
    return version_counts.filter("current_versions != 1").select("user_id")


def _find_orphan_attempt_events(attempts: DataFrame, tables: TableReader) -> DataFrame:
    practice_events = tables.admitted(bronze.LEARNING_EVENTS).filter(
        f"event_type = '{PRACTICE_EVENT}'"
    )
    return find_new_rows(
        practice_events, attempts.select("event_id").distinct(), ["event_id"]
    )


def _find_orphan_insight_events(insights: DataFrame, tables: TableReader) -> DataFrame:
    tutoring_events = tables.read(silver.LEARNING_EVENTS).filter(
        f"event_type = '{TUTORING_EVENT}'"
    )
    return find_new_rows(
        tutoring_events, insights.select("event_id").distinct(), ["event_id"]
    )


def _find_grade_mismatches(attempts: DataFrame, tables: TableReader) -> DataFrame:
    question_key = list(silver.QUESTION_BANK.key)
    questions = tables.read(silver.QUESTION_BANK)
    recorded_grades = attempts.selectExpr(
        *question_key, "selected_option_letter", "struct(is_correct, score) AS given"
    ).distinct()
    return (
        grade_answers(
            recorded_grades.join(questions, question_key, "left_semi"), questions
        )
        .filter(
            "given.is_correct IS NOT NULL AND NOT given.is_correct <=> is_correct OR NOT given.score <=> score"
        )
        .select(*question_key, "selected_option_letter", "given.*")
    )


def _find_orphan_ratings(ratings: DataFrame, tables: TableReader) -> DataFrame:
    join_keys = ("feedback_id", "user_id", "session_id")
    check_ins = tables.read(silver.LEARNER_CHECK_IN).filter(
        "feedback_id IS NOT NULL AND user_id IS NOT NULL"
    )
    return anti_join_values(
        ratings.select(*join_keys).distinct(), check_ins.select(*join_keys).distinct()
    )


def _find_missing_parents(nodes: DataFrame, _: TableReader) -> DataFrame:
    parent_ids = (
        nodes.select("parent_taxonomy_id")
        .filter("parent_taxonomy_id IS NOT NULL")
        .distinct()
    )
    return find_new_rows(
        nodes.selectExpr("taxonomy_id AS parent_taxonomy_id"),
        parent_ids,
        parent_ids.columns,
    )


def _find_invalid_parent_levels(nodes: DataFrame, _: TableReader) -> DataFrame:
    parents = nodes.selectExpr(
        "taxonomy_id AS parent_taxonomy_id", "taxonomy_level AS parent_level"
    )
    invalid_parent_conditions = (
        f"taxonomy_level = '{level}' AND (parent_taxonomy_id IS NULL OR NOT {is_in('parent_level', allowed_levels)})"
        for level, allowed_levels in PARENT_LEVELS.items()
    )
    return (
        nodes.join(parents, "parent_taxonomy_id", "left")
        .filter(
            any_of(
                [
                    "taxonomy_level = 'domain' AND parent_taxonomy_id IS NOT NULL",
                    *invalid_parent_conditions,
                ]
            )
        )
        .select("taxonomy_level", "parent_taxonomy_id")
        .distinct()
    )


_UNIQUE_CONTENT_RULE = SetRule(
    "duplicate_content_hash",
    "Another row has the same content.",
    make_duplicate_finder("content_hash"),
    warning=True,
)

HIERARCHY_RULES = (
    _require_foreign_key("missing_parent", "existing parent", _find_missing_parents),
    SetRule(
        "invalid_parent_level",
        "The node does not hang from the level above it.",
        _find_invalid_parent_levels,
    ),
)

_RULE_BUILDERS_BY_TABLE = {
    silver.LEARNER_PROFILES.name: _build_profile_rules,
    silver.QUESTION_BANK.name: _build_question_rules,
    silver.REFERENCE_MATERIALS.name: _build_reference_rules,
    silver.PRACTICE_ATTEMPTS.name: _build_attempt_rules,
    **{table.name: _build_feedback_rules for table in TABLE_BY_STAGE.values()},
    silver.LEARNER_CHECK_IN_TOPICS.name: _build_topic_rating_rules,
    silver.AI_EXTRACTED_INSIGHTS.name: _build_insight_rules,
    silver.VALIDATED_LEARNING_INSIGHTS.name: _build_validation_rules,
    silver.CONTENT_TAXONOMY.name: _build_taxonomy_rules,
    silver.LEARNER_CONCEPT_EVIDENCE.name: _build_evidence_rules,
}
