"""Extract detected concepts from tutoring events and validate them against the course material."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from learnlake.functions.identifiers import hash_id
from learnlake.functions.sql import case_when
from learnlake.operators.frames import alias_columns
from learnlake.operators.joins import lookup_join
from learnlake.operators.substring import substring_join
from learnlake.runtime.scratch import materialize
from learnlake.tables import silver
from learnlake.vocabulary import TUTORING_EVENT

# Points a passage scores for each field containing the concept name; one point is 0.1 of the match score.
FIELD_POINTS = {"title": 5, "topic": 3, "content_text": 2}
VALIDATED_POINTS = 7
WEAK_MATCH_POINTS = 3

# Reliability is a weighted average of the match score and the passage's source weight.
MATCH_SHARE, SOURCE_SHARE = 0.7, 0.3
SOURCE_WEIGHTS = {"official": 1.0, "approved": 0.8, "external": 0.6}
UNKNOWN_SOURCE_WEIGHT = 0.4


def insight_id(concept_column: str) -> Column:
    """Build the insight id by hashing ``event_id`` and the given concept column."""
    return hash_id("event_id", concept_column)


def validation_id() -> Column:
    """Build the validation id by hashing ``insight_id`` and ``reference_id``."""
    return hash_id("insight_id", "reference_id")


def extract_insights(events: DataFrame) -> DataFrame:
    """Return one insight per tutoring event and distinct detected concept."""
    concepts = events.filter(f"event_type = '{TUTORING_EVENT}'").selectExpr(
        "*", "explode(array_distinct(payload.detected_concepts)) AS concept"
    )
    return concepts.select(
        insight_id("concept").alias("insight_id"),
        "event_id",
        "user_id",
        "session_id",
        *alias_columns(
            extracted_at="ingestion_time",
            dynamic_concept_name="trim(concept)",
            extraction_confidence="1D",
            processing_model="trim(payload.processing_model)",
            validation_status="'pending'",
            ai_attributes="raw_payload",
        ),
    )


def validate_insights(insights: DataFrame, references: DataFrame) -> DataFrame:
    """Join each insight to its best-matching passage. The result is empty if there are no active passages.

    The match depends only on the concept name, so the references are searched once per distinct name.
    ``validation_time`` is the insight's extraction time, so reruns do not move rows between days.
    """
    keyed_insights = insights.selectExpr(
        "*", "lower(dynamic_concept_name) AS search_name"
    ).drop("validation_status")
    active_references = references.filter("is_active")
    best_matches = _find_best_passages(
        keyed_insights.select("search_name").distinct(), active_references
    )
    validation_results = materialize(
        _build_validation_results(best_matches, active_references), "concept_verdicts"
    )
    validated_insights = lookup_join(
        keyed_insights, validation_results, ["search_name"], "inner"
    ).withColumns(
        {
            "validation_id": validation_id(),
            "validation_time": col("extracted_at"),
            "contradiction_flag": lit(False),
        }
    )
    return silver.VALIDATED_LEARNING_INSIGHTS.conform(validated_insights)


def _find_best_passages(search_names: DataFrame, references: DataFrame) -> DataFrame:
    """Return the top-scoring passage per name, breaking ties by lowest id, even at zero points."""
    passages = references.selectExpr(
        "reference_id", *(f"lower({field}) AS {field}" for field in FIELD_POINTS)
    )
    points_expr = " + ".join(
        f"if(in_{field}, {points}, 0)" for field, points in FIELD_POINTS.items()
    )
    matches = substring_join(
        search_names, "search_name", passages, "reference_id", list(FIELD_POINTS)
    ).selectExpr("search_name", "reference_id", f"{points_expr} AS points")
    # All passages tie for an unmatched name, and for the empty name, which is a substring of every field.
    fallback_matches = search_names.select(
        "search_name",
        *alias_columns(
            reference_id=references.agg(F.min("reference_id")).scalar(),
            points=f"if(search_name = '', {sum(FIELD_POINTS.values())}, 0)",
        ),
    )
    best_match_aggs = alias_columns(
        points="max(points)",
        reference_id="min_by(reference_id, struct(-points, reference_id))",
    )
    return (
        matches.unionByName(fallback_matches)
        .groupBy("search_name")
        .agg(*best_match_aggs)
    )


def _build_validation_results(
    best_matches: DataFrame, references: DataFrame
) -> DataFrame:
    source_weight_expr = case_when(
        "reliability_level", SOURCE_WEIGHTS, UNKNOWN_SOURCE_WEIGHT
    )
    reliability_expr = (
        f"{MATCH_SHARE} * points / 10 + {SOURCE_SHARE} * {source_weight_expr}"
    )
    return best_matches.join(
        references.select("reference_id", "title", "reliability_level"), "reference_id"
    ).selectExpr(
        "search_name",
        "reference_id",
        "points / 10 AS semantic_match_score",
        f"CAST(round({reliability_expr}, 2) AS double) AS reliability_score",
        f"""CASE WHEN points >= {VALIDATED_POINTS} THEN 'validated'
                 WHEN points >= {WEAK_MATCH_POINTS} THEN 'weak_match'
                 ELSE 'no_reference' END AS validation_status""",
        """format_string('Best match: "%s" (reliability level: %s)', title, nvl(reliability_level, 'unknown'))
           AS validation_notes""",
    )
