"""Dimension tables with stable surrogate keys.

Each builder returns the full updated dimension, upserting into ``stored`` if provided:
existing rows keep their keys, new rows get keys above the current maximum, and no rows are deleted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from learnlake.operators.merge import upsert_rows
from learnlake.operators.numbering import assign_surrogate_keys
from learnlake.operators.point_in_time import as_of_join
from learnlake.operators.timeline import add_validity_periods
from learnlake.silver.taxonomy import get_node_name
from learnlake.tables import Table, gold

# Content type seed rows: key, ID, name, category, academic orientation, required-skill flags (logic,
# numerical reasoning, text interpretation, visual reasoning, memorization), and description.
CONTENT_TYPES = """
    (1, 'verbal', 'Verbal', 'verbal', 'humanistic', false, false, true, false, false,
     'Learnt by working out what a passage says and means.'),
    (2, 'visual', 'Visual', 'visual', 'mixed', false, false, false, true, false,
     'Learnt from pictures, such as a chart or a sketch of how parts fit together.'),
    (3, 'quantitative', 'Quantitative', 'quantitative', 'realistic', true, true, false, false, false,
     'Learnt by computing with quantities and checking the result.'),
    (4, 'logical', 'Logical', 'practical', 'realistic', true, false, false, false, false,
     'Learnt by arguing step by step from premises to a conclusion.'),
    (5, 'memory_based', 'Memory Based', 'verbal', 'mixed', false, false, true, false, true,
     'Learnt by heart, like terms, dates and definitions.'),
    (6, 'mixed', 'Mixed', 'mixed', 'mixed', true, false, true, true, false,
     'Calls on reading, pictures and argument together.')"""


def learner_dimension(
    profiles: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Build the SCD Type 2 learner dimension, with one row per profile version, valid until the next version.

    Validity periods are recomputed across stored and new versions, so a backdated version shortens its
    predecessor's period and every learner has exactly one current row.
    """
    versions = _upsert_with_surrogate_keys(
        gold.DIM_LEARNER, profiles.withColumn("is_active", lit(True)), stored
    )
    return gold.DIM_LEARNER.conform(
        add_validity_periods(versions, ["user_id"], "profile_updated_at")
    )


def topic_dimension(taxonomy: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Build the topic dimension from active taxonomy nodes that are approved or pending, and resolve parent keys.

    A stored node that is no longer eligible keeps its row and surrogate key, and its attributes are updated.
    """
    is_eligible = "(is_active AND validation_status IN ('approved', 'pending'))"
    nodes = taxonomy.filter(is_eligible)
    if stored is not None:
        nodes = nodes.unionByName(
            taxonomy.filter(f"{is_eligible} IS NOT TRUE").join(
                stored, "taxonomy_id", "left_semi"
            )
        )
    nodes = nodes.withColumns(
        {
            "topic_name": get_node_name(),
            "normalized_topic_name": get_node_name("normalized_"),
        }
    ).selectExpr(
        "*",
        "concat_ws('_', taxonomy_level, replace(normalized_topic_name, ' ', '_')) AS topic_id",
    )
    keyed_nodes = assign_surrogate_keys(nodes, stored, gold.DIM_TOPIC.key, "topic_key")
    all_nodes = _upsert_dimension(stored, keyed_nodes, gold.DIM_TOPIC)
    parents = all_nodes.selectExpr(
        "taxonomy_id AS parent_taxonomy_id", "topic_key AS parent_topic_key"
    )
    topics = gold.DIM_TOPIC.conform(
        keyed_nodes.join(parents, "parent_taxonomy_id", "left")
    )
    return _upsert_dimension(stored, topics, gold.DIM_TOPIC)


def reference_dimension(
    references: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Build the reference source dimension from active course material passages, excluding their text."""
    table = gold.DIM_REFERENCE_SOURCE
    sources = references.filter("is_active").select(
        *table.columns_except("reference_key")
    )
    return table.conform(_upsert_with_surrogate_keys(table, sources, stored))


def content_type_dimension(
    spark: SparkSession, stored: DataFrame | None = None
) -> DataFrame:
    """Build the static dimension of six content types and their required skills."""
    table = gold.DIM_CONTENT_TYPE
    return _upsert_dimension(
        stored,
        table.conform(spark.sql(f"VALUES {CONTENT_TYPES}").toDF(*table.columns)),
        table,
    )


def with_current_learner(df: DataFrame, learners: DataFrame) -> DataFrame:
    """Add the ``user_key`` of each learner's current version, dropping rows with no matching learner."""
    return df.join(
        learners.filter("is_current").select("user_id", "user_key"), "user_id"
    )


def with_profile_as_of_event(events: DataFrame, learners: DataFrame) -> DataFrame:
    """Join each event to the profile version valid at event time. Profile columns are null if none matches."""
    return as_of_join(
        events.select("event_id", "user_id", "event_time"),
        learners,
        key=["user_id"],
        time="event_time",
        columns=["user_key", "valid_from", "background_level", "learning_goal"],
    )


def _upsert_with_surrogate_keys(
    table: Table, updates: DataFrame, stored: DataFrame | None
) -> DataFrame:
    return _upsert_dimension(
        stored,
        assign_surrogate_keys(updates, stored, table.key, gold.SURROGATE_KEYS[table]),
        table,
    )


def _upsert_dimension(
    stored: DataFrame | None, updates: DataFrame, table: Table
) -> DataFrame:
    return updates if stored is None else upsert_rows(stored, updates, table.key)
