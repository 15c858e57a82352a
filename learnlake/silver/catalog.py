"""Silver transformations for master data: learner profiles, questions and reference materials."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from learnlake.functions.identifiers import hash_id
from learnlake.functions.times import parse_iso_date
from learnlake.operators.frames import alias_columns
from learnlake.operators.joins import flag_matching
from learnlake.tables import silver


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Flatten all profile versions and set ``is_current`` on each learner's latest version."""
    versions = profiles.select(
        "user_id",
        "profile_updated_at",
        "ingestion_time",
        *alias_columns(
            registration_date=parse_iso_date("payload.registration_date"),
            background_level="initcap(trim(payload.declared_background_level))",
            **_build_trim_exprs("preferred_language", "learning_goal", "main_domain"),
        ),
    )
    latest_version_keys = profiles.groupBy("user_id").agg(
        *alias_columns(profile_updated_at="max(profile_updated_at)")
    )
    return silver.LEARNER_PROFILES.conform(
        flag_matching(versions, latest_version_keys, "is_current")
    )


def clean_questions(questions: DataFrame) -> DataFrame:
    """Flatten and normalize every question version and its answer key, regardless of status."""
    cleaned = questions.select(
        "question_id",
        "question_version",
        "created_at",
        "payload.difficulty_level",
        "payload.is_active",
        *alias_columns(
            question_type="lower(trim(payload.question_type))",
            validation_status="lower(trim(payload.validation_status))",
            correct_option_letter="upper(trim(payload.correct_option_letter))",
            **_build_trim_exprs(
                "question_text",
                "option_a_text",
                "option_b_text",
                "option_c_text",
                "option_d_text",
            ),
            **_build_trim_exprs(
                "domain",
                "topic",
                "subtopic",
                "created_by",
                "generation_model",
                "content_hash",
            ),
        ),
    )
    return silver.QUESTION_BANK.conform(cleaned)


def clean_references(references: DataFrame) -> DataFrame:
    """Clean reference materials, keeping the full text, and add a content hash to detect duplicates across ids."""
    cleaned = references.select(
        "reference_id",
        "batch_id",
        "import_time",
        "ingestion_time",
        *alias_columns(
            source_type="trim(source_type)",
            source_name="trim(source_name)",
            file_name="trim(file_name)",
            reliability_level="lower(trim(payload.reliability_level))",
            **_build_trim_exprs(
                "domain", "topic", "title", "content_text", "author_or_owner"
            ),
        ),
    )
    content_hash = hash_id("title", "content_text", "author_or_owner")
    return silver.REFERENCE_MATERIALS.conform(
        cleaned.withColumns({"content_hash": content_hash, "is_active": lit(True)})
    )


def _build_trim_exprs(*fields: str) -> dict[str, str]:
    return {field: f"trim(payload.{field})" for field in fields}
