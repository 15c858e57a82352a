"""The 68 data quality rules that raw rows must pass before they are loaded into Silver."""

from learnlake.functions.sql import any_null, any_of, is_blank, is_in, is_not_true
from learnlake.quality.rules import (
    RuleSuite,
    RowRule,
    Rule,
    SetRule,
    make_duplicate_finder,
)
from learnlake.tables import RawTable, bronze
from learnlake.vocabulary import (
    AFTER_PRACTICE,
    BEFORE_PRACTICE,
    CHECK_IN,
    EVENT_SOURCES,
    FEEDBACK_STAGES,
    OPTION_LETTERS,
)

# Ratings that are range-checked in Bronze. The others are checked in Silver.
_CHECKED_RATINGS = (
    "confidence_before_score",
    "confidence_after_score",
    "expected_difficulty_score",
    "perceived_difficulty_score",
    "overall_confidence_score",
    "overall_motivation_score",
    "overall_stress_score",
)


def build_envelope_rules(table: RawTable) -> list[Rule]:
    """Build the rules common to all raw tables: non-null columns, parseable payload, timestamp order and unique key."""
    key_name = (
        table.key[0] if len(table.key) == 1 else f"business_key_{'_'.join(table.key)}"
    )
    return [
        *(
            RowRule(f"null_{column}", f"{column} is missing.", f"{column} IS NULL")
            for column in table.columns_except("raw_payload", "practice_id")
        ),
        RowRule(
            "empty_raw_payload",
            "The payload is missing or blank.",
            is_blank("raw_payload"),
        ),
        RowRule(
            "invalid_json_raw_payload",
            "The payload is no JSON object of the declared types.",
            "payload IS NULL",
        ),
        RowRule(
            f"invalid_timestamp_order_ingestion_vs_{table.own_time}",
            f"The row arrived before its {table.own_time}.",
            f"ingestion_time < {table.own_time}",
        ),
        SetRule(
            f"duplicate_{key_name}",
            "Another row has the same key.",
            make_duplicate_finder(*table.key, nulls_repeat=True),
        ),
    ]


CONTENT_RULES: dict[RawTable, list[Rule]] = {
    bronze.QUESTION_BANK: [
        RowRule(
            "invalid_question_version", "Versions start at 1.", "question_version < 1"
        ),
        RowRule(
            "invalid_correct_option",
            "The answer key is not one of the option letters.",
            is_not_true(is_in("payload.correct_option_letter", OPTION_LETTERS)),
        ),
        RowRule(
            "missing_question_text",
            "The question has no text.",
            is_blank("payload.question_text"),
        ),
        RowRule(
            "missing_all_four_options",
            "The question does not have all four options.",
            any_null(
                f"payload.option_{letter.lower()}_text" for letter in OPTION_LETTERS
            ),
        ),
        RowRule(
            "question_difficulty_outside_1_5",
            "The difficulty is not a level from 1 to 5.",
            is_not_true("payload.difficulty_level BETWEEN 1 AND 5"),
            warning=True,
        ),
    ],
    bronze.REFERENCE_MATERIALS: [
        RowRule(
            "empty_content_text",
            "The passage has no text.",
            is_blank("payload.content_text"),
            warning=True,
        ),
        RowRule(
            "empty_title",
            "The passage has no title.",
            is_blank("payload.title"),
            warning=True,
        ),
    ],
    bronze.LEARNING_EVENTS: [
        RowRule(
            "invalid_event_type",
            "The event type is unknown.",
            f"NOT {is_in('event_type', EVENT_SOURCES)}",
        ),
        RowRule(
            "source_system_mismatch_by_event_type",
            "Events of this type come from another system.",
            any_of(
                f"event_type = '{event_type}' AND source_system != '{source}'"
                for event_type, source in EVENT_SOURCES.items()
            ),
            warning=True,
        ),
    ],
    bronze.LEARNING_FEEDBACK: [
        RowRule(
            "invalid_feedback_stage",
            "The stage is unknown.",
            f"NOT {is_in('feedback_stage', FEEDBACK_STAGES)}",
        ),
        RowRule(
            "missing_practice_id_before_after",
            "The form does not say which practice it rates.",
            f"{is_in('feedback_stage', [BEFORE_PRACTICE, AFTER_PRACTICE])} AND practice_id IS NULL",
            warning=True,
        ),
        RowRule(
            "unexpected_practice_id_general_check_in",
            "A general check-in belongs to no practice.",
            f"feedback_stage = '{CHECK_IN}' AND practice_id IS NOT NULL",
            warning=True,
        ),
        *(
            RowRule(
                f"{rating}_out_of_range",
                f"{rating} is not a rating from 1 to 10.",
                f"payload.{rating} NOT BETWEEN 1 AND 10",
                warning=True,
            )
            for rating in _CHECKED_RATINGS
        ),
    ],
}


def bronze_checklist(table: RawTable) -> RuleSuite:
    return RuleSuite(
        table, [*build_envelope_rules(table), *CONTENT_RULES.get(table, [])]
    )
