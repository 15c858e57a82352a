"""The content taxonomy: domains, topics and subtopics from the question bank, and concepts from tutoring.

A node's id is the hash of its level and normalized path, so spelling variants share an id and a question's
subtopic id can be computed without a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    expr,
    get,
    lit,
    when,
)

from learnlake.functions.identifiers import hash_id
from learnlake.functions.sql import case_when
from learnlake.functions.text import normalized
from learnlake.operators.frames import alias_columns, union_all, drop_null_keys
from learnlake.operators.joins import lookup_join
from learnlake.runtime.scratch import materialize
from learnlake.tables import silver

PATH_COLUMNS = ("domain", "topic", "subtopic")
NORMALIZED_PATH_COLUMNS = tuple(f"normalized_{level}" for level in PATH_COLUMNS)

NEW_CONCEPT = "new_concept_candidate"

_DETECTION_RANGE_AGGS = {
    "first_detected_at": "min(first_detected_at)",
    "last_detected_at": "max(last_detected_at)",
}


def get_node_name(prefix: str = "") -> Column:
    """Return a node's name at its own level. Pass the prefix ``normalized_`` for the normalized name."""
    return expr(
        case_when(
            "taxonomy_level",
            {level: prefix + level for level in PATH_COLUMNS},
            f"{prefix}concept_name",
        )
    )


def map_questions_to_subtopics(questions: DataFrame) -> DataFrame:
    """Return the subtopic ``taxonomy_id`` for every question version that has a full path."""
    subtopic_id = hash_id(lit("subtopic"), *map(normalized, PATH_COLUMNS))
    return drop_null_keys(questions, PATH_COLUMNS).select(
        *silver.QUESTION_BANK.key, subtopic_id.alias("taxonomy_id")
    )


def question_tree(questions: DataFrame) -> DataFrame:
    """Build one node per distinct normalized domain, topic and subtopic, using the spelling that sorts first."""
    time_range_aggs = alias_columns(
        first_detected_at="min(created_at)", last_detected_at="max(created_at)"
    )
    path_variants = (
        drop_null_keys(questions, PATH_COLUMNS)
        .groupBy(*PATH_COLUMNS, "is_active")
        .agg(*time_range_aggs)
    )
    paths = path_variants.withColumns(
        {f"normalized_{level}": normalized(level) for level in PATH_COLUMNS}
    )
    nodes = paths.rollup(*NORMALIZED_PATH_COLUMNS).agg(
        *alias_columns(
            **{
                level: f"if(grouping(normalized_{level}) = 0, min({level}), NULL)"
                for level in PATH_COLUMNS
            },
            **_DETECTION_RANGE_AGGS,
            is_active="bool_or(is_active)",
        )
    )
    path = array_compact(array(*NORMALIZED_PATH_COLUMNS))
    depth = array_size(path)

    def get_level(node_depth: Column) -> Column:
        return get(lit(list(PATH_COLUMNS)), node_depth - 1)

    def build_id(node_depth: Column) -> Column:
        return when(
            node_depth > 0, hash_id(get_level(node_depth), F.slice(path, 1, node_depth))
        )

    return nodes.filter("normalized_domain IS NOT NULL").select(
        *alias_columns(
            taxonomy_id=build_id(depth),
            taxonomy_level=get_level(depth),
            parent_taxonomy_id=build_id(depth - 1),
        ),
        *PATH_COLUMNS,
        *NORMALIZED_PATH_COLUMNS,
        "first_detected_at",
        "last_detected_at",
        "is_active",
    )


def classify_concepts(
    questions: DataFrame,
    references: DataFrame,
    insights: DataFrame,
    validations: DataFrame,
) -> DataFrame:
    """Classify each insight as an existing topic, an existing subtopic or a new concept."""
    concepts = _classify_concept_names(
        insights, validations, question_tree(questions)
    ).join(
        references.selectExpr(
            "reference_id", "domain", "topic", "title AS matched_reference_title"
        ),
        "reference_id",
        "left",
    )
    return lookup_join(
        insights.select("insight_id", "dynamic_concept_name"),
        concepts,
        ["dynamic_concept_name"],
    ).select(
        "insight_id",
        "normalized_concept_name",
        "domain",
        "topic",
        "matched_reference_title",
        "taxonomy_action",
        "matched_taxonomy_id",
    )


def content_taxonomy(
    questions: DataFrame,
    references: DataFrame,
    insights: DataFrame,
    validations: DataFrame,
) -> DataFrame:
    """Build the question bank's taxonomy, extended with new concepts detected in tutoring.

    A concept's parent node comes from its best-matching passage. The concept is approved once that match
    reaches the validation threshold.
    """
    tree = materialize(question_tree(questions), "question_tree")
    candidates = (
        _classify_concept_names(insights, validations, tree)
        .filter(f"taxonomy_action = '{NEW_CONCEPT}'")
        .join(_map_passages_to_nodes(references, tree), "reference_id", "left")
        .withColumnRenamed("dynamic_concept_name", "concept_name")
    )
    concept_path = ("normalized_domain", "normalized_topic", "normalized_concept_name")
    min_agg_columns = (
        "domain",
        "topic",
        "concept_name",
        *concept_path,
        "parent_taxonomy_id",
    )
    concepts = candidates.groupBy(
        hash_id(lit("concept"), *concept_path).alias("taxonomy_id")
    ).agg(
        *alias_columns(
            **{column: f"min({column})" for column in min_agg_columns},
            **_DETECTION_RANGE_AGGS,
            validation_status="if(bool_or(is_validated), 'approved', 'pending')",
        )
    )
    nodes = union_all(
        [
            tree.selectExpr(
                "*", "'question_bank' AS source_type", "'approved' AS validation_status"
            ),
            concepts.selectExpr(
                "*",
                "'concept' AS taxonomy_level",
                "'ai_extraction' AS source_type",
                "true AS is_active",
            ),
        ]
    )
    return silver.CONTENT_TAXONOMY.conform(
        nodes.withColumn("taxonomy_hash", col("taxonomy_id"))
    )


def _classify_concept_names(
    insights: DataFrame, validations: DataFrame, tree: DataFrame
) -> DataFrame:
    """Return one row per distinct concept name with its detection time range, best passage and taxonomy match."""
    time_range_aggs = alias_columns(
        first_detected_at="min(extracted_at)", last_detected_at="max(extracted_at)"
    )
    mentions = union_all(
        [
            insights.groupBy("dynamic_concept_name").agg(*time_range_aggs),
            validations.select(
                "dynamic_concept_name", "reference_id", "validation_status"
            ).distinct(),
        ]
    )
    concepts = mentions.groupBy("dynamic_concept_name").agg(
        *alias_columns(
            **_DETECTION_RANGE_AGGS,
            reference_id="min(reference_id)",
            is_validated="bool_or(validation_status = 'validated')",
        )
    )
    existing_nodes = (
        tree.filter("taxonomy_level != 'domain'")
        .groupBy(
            expr(
                "coalesce(normalized_subtopic, normalized_topic) AS normalized_concept_name"
            )
        )
        .agg(
            *alias_columns(
                topic_node="min(taxonomy_id) FILTER (WHERE taxonomy_level = 'topic')",
                subtopic_node="min(taxonomy_id) FILTER (WHERE taxonomy_level = 'subtopic')",
            )
        )
    )
    return (
        concepts.withColumn(
            "normalized_concept_name", normalized("dynamic_concept_name")
        )
        .join(existing_nodes, "normalized_concept_name", "left")
        .selectExpr(
            "* EXCEPT (topic_node, subtopic_node)",
            "coalesce(topic_node, subtopic_node) AS matched_taxonomy_id",
            f"""CASE WHEN topic_node IS NOT NULL THEN 'use_existing_topic'
                     WHEN subtopic_node IS NOT NULL THEN 'use_existing_subtopic'
                     ELSE '{NEW_CONCEPT}' END AS taxonomy_action""",
        )
    )


def _map_passages_to_nodes(references: DataFrame, tree: DataFrame) -> DataFrame:
    """Map each passage to a subtopic of its topic that appears in its title, falling back to the topic.

    Mapping passages rather than insights limits this join to the references and the subtopics of each topic,
    neither of which grows with learner activity.
    """
    topic_path = ["normalized_domain", "normalized_topic"]
    passages = references.select(
        "reference_id",
        "domain",
        "topic",
        *alias_columns(
            title="lower(title)",
            normalized_domain=normalized("domain"),
            normalized_topic=normalized("topic"),
        ),
    )
    nodes = tree.select(*NORMALIZED_PATH_COLUMNS, "taxonomy_level", "taxonomy_id")
    parent_id_expr = """coalesce(
        min(taxonomy_id) FILTER (WHERE contains(title, normalized_subtopic)),
        min(taxonomy_id) FILTER (WHERE taxonomy_level = 'topic'))"""
    return (
        passages.join(nodes, topic_path, "left")
        .groupBy("reference_id", "domain", "topic", *topic_path)
        .agg(*alias_columns(parent_taxonomy_id=parent_id_expr))
    )
