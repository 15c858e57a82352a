"""Learner concept evidence: every observation about a learner, mapped to a content taxonomy node.

Measures that do not apply to an observation are null, never 0 or false.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from learnlake.functions.identifiers import hash_id
from learnlake.functions.sql import case_when
from learnlake.functions.text import normalized, slug_to_name
from learnlake.operators.dedupe import get_first_per_key
from learnlake.operators.frames import alias_columns, union_all
from learnlake.operators.packing import (
    omit_derivable_ids,
    pack_ids,
    restore_ids,
    unpack_ids,
)
from learnlake.runtime.scratch import materialize
from learnlake.silver.activity import attempt_id
from learnlake.silver.feedback import with_common_rating_names
from learnlake.silver.taxonomy import (
    PATH_COLUMNS,
    get_node_name,
    map_questions_to_subtopics,
)
from learnlake.tables import Table, silver


@dataclass(frozen=True)
class EvidenceKind:
    """An evidence type: its source table, timestamp column, and id and measure columns.

    The first column in ``carries`` identifies the source row.
    """

    name: str
    source: Table
    time: str
    carries: tuple[str, ...]

    def entries(self, mapped_df: DataFrame) -> DataFrame:
        """Build evidence records from source rows already mapped to a ``taxonomy_id``."""
        evidence_id = hash_id(lit(self.name), self.carries[0], "taxonomy_id")
        common_columns = alias_columns(
            evidence_id=evidence_id,
            evidence_type=f"'{self.name}'",
            evidence_time=self.time,
        )
        source_columns = sorted(
            self.carries, key=silver.LEARNER_CONCEPT_EVIDENCE.columns.index
        )
        return mapped_df.select(
            *common_columns, "user_id", "session_id", "taxonomy_id", *source_columns
        )


_RATING_COLUMNS = ("confidence_score", "perceived_understanding_score")

PRACTICE = EvidenceKind(
    "practice_attempt",
    silver.PRACTICE_ATTEMPTS,
    "attempt_time",
    (
        "attempt_id",
        "event_id",
        "is_correct",
        "score",
        "hints_used",
        "attempt_duration_seconds",
        "attempt_number",
    ),
)
INSIGHT = EvidenceKind(
    "ai_insight",
    silver.AI_EXTRACTED_INSIGHTS,
    "extracted_at",
    ("insight_id", "event_id", "extraction_confidence"),
)
VALIDATION = EvidenceKind(
    "validated_insight",
    silver.VALIDATED_LEARNING_INSIGHTS,
    "validation_time",
    (
        "validation_id",
        *INSIGHT.carries,
        "semantic_match_score",
        "reliability_score",
        "contradiction_flag",
    ),
)
PRE_FEEDBACK = EvidenceKind(
    "pre_feedback",
    silver.PRE_PRACTICE_FEEDBACK,
    "feedback_time",
    ("feedback_id", *_RATING_COLUMNS, "perceived_difficulty_score"),
)
POST_FEEDBACK = EvidenceKind(
    "post_feedback",
    silver.POST_PRACTICE_FEEDBACK,
    "feedback_time",
    (*PRE_FEEDBACK.carries, "still_confused"),
)
CHECK_IN = EvidenceKind(
    "check_in",
    silver.LEARNER_CHECK_IN_TOPICS,
    "feedback_time",
    ("feedback_id", *_RATING_COLUMNS, "still_confused"),
)

EVIDENCE_KINDS = (PRACTICE, INSIGHT, VALIDATION, PRE_FEEDBACK, POST_FEEDBACK, CHECK_IN)


def practice_evidence(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    """Map each graded attempt to its question's subtopic, using the full taxonomy path."""
    mapped_attempts = _with_subtopic(
        omit_derivable_ids(attempts, attempt_id=attempt_id()), questions
    )
    return PRACTICE.entries(restore_ids(mapped_attempts, attempt_id=attempt_id()))


def insight_evidence(
    insights: DataFrame, validations: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Map each insight and validation to every taxonomy node matching its concept name."""
    nodes = _get_nodes_by_name(taxonomy)

    def join_taxonomy(df: DataFrame) -> DataFrame:
        return df.withColumn("node_name", normalized("dynamic_concept_name")).join(
            nodes, "node_name"
        )

    return union_all(
        [
            VALIDATION.entries(join_taxonomy(validations)),
            INSIGHT.entries(join_taxonomy(insights)),
        ]
    )


def feedback_evidence(
    before: DataFrame, after: DataFrame, attempts: DataFrame, questions: DataFrame
) -> DataFrame:
    """Map each pre- and post-practice self-rating to every subtopic that the practice covered."""
    join_keys = ["practice_id", "user_id"]
    subtopics = (
        pack_ids(_with_subtopic(attempts, questions), "taxonomy_id")
        .select(*join_keys, "taxonomy_id")
        .distinct()
    )

    def join_subtopics(feedback: DataFrame) -> DataFrame:
        return unpack_ids(
            with_common_rating_names(feedback).join(subtopics, join_keys), "taxonomy_id"
        )

    return union_all(
        [
            PRE_FEEDBACK.entries(join_subtopics(before)),
            POST_FEEDBACK.entries(join_subtopics(after)),
        ]
    )


def check_in_evidence(topic_ratings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Map each check-in topic rating to every taxonomy node matching its slug.

    If two slugs in one check-in normalize to the same name, keep the one that sorts first.
    """
    ratings = with_common_rating_names(topic_ratings).withColumn(
        "node_name", slug_to_name("topic_id")
    )
    distinct_ratings = get_first_per_key(
        ratings, ["feedback_id", "node_name"], ["topic_id"]
    )
    return CHECK_IN.entries(
        distinct_ratings.join(_get_nodes_by_name(taxonomy), "node_name")
    )


def evidence_ledger(
    attempts: DataFrame,
    questions: DataFrame,
    insights: DataFrame,
    validations: DataFrame,
    before: DataFrame,
    after: DataFrame,
    topic_ratings: DataFrame,
    taxonomy: DataFrame,
    processing_time: datetime,
) -> DataFrame:
    """Union all six evidence types into the learner concept evidence schema."""
    # Materialize the paths, or Spark estimates their size from the full bank, text included, and shuffles attempts needlessly.
    questions = materialize(
        questions.select(*silver.QUESTION_BANK.key, *PATH_COLUMNS), "question_paths"
    )
    evidence = union_all(
        [
            practice_evidence(attempts, questions),
            insight_evidence(insights, validations, taxonomy),
            feedback_evidence(before, after, attempts, questions),
            check_in_evidence(topic_ratings, taxonomy),
        ]
    )
    source_table = case_when(
        "evidence_type",
        {kind.name: f"'silver_{kind.source.name}'" for kind in EVIDENCE_KINDS},
    )
    audit_columns = {
        "source_table": expr(source_table),
        "processing_time": lit(processing_time),
    }
    return silver.LEARNER_CONCEPT_EVIDENCE.conform(evidence.withColumns(audit_columns))


def practice_topics(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the subtopics that each practice covered in each session, with their attempt counts."""
    return (
        _with_subtopic(attempts, questions)
        .groupBy("practice_id", "user_id", "session_id", "taxonomy_id")
        .agg(*alias_columns(attempt_count="count(*)"))
    )


def _with_subtopic(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    return attempts.join(
        map_questions_to_subtopics(questions), list(silver.QUESTION_BANK.key)
    )


def _get_nodes_by_name(taxonomy: DataFrame) -> DataFrame:
    """Return node ids and normalized names, excluding domains, which are too broad for evidence."""
    nodes = taxonomy.filter("taxonomy_level != 'domain'")
    return nodes.select("taxonomy_id", get_node_name("normalized_").alias("node_name"))
