"""Learner mastery aggregated by taxonomy node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.functions.scores import Ratio, mean_score
from learnlake.gold.aggregates import RANKING_DECIMALS
from learnlake.gold.mastery import WEAK_MASTERY_THRESHOLD
from learnlake.operators.frames import alias_columns
from learnlake.operators.hierarchy import with_ancestor_paths
from learnlake.operators.numbering import add_global_row_number
from learnlake.vocabulary import TAXONOMY_LEVELS


def weakest_subtopics(graded_answers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Rank practised subtopics by ascending mean mastery, weighting learners equally regardless of attempt count."""
    learner_mastery = (
        graded_answers.groupBy("taxonomy_id", "user_id")
        .agg(*alias_columns(correct="sum(int(score))", attempts="count(*)"))
        .withColumn("mastery", Ratio("correct", "attempts").rounded())
    )
    subtopic_stats = learner_mastery.groupBy("taxonomy_id").agg(
        *alias_columns(
            learner_count="count(*)",
            attempt_count="sum(attempts)",
            mean_mastery=mean_score("mastery"),
            weak_learners=f"count_if(mastery < {WEAK_MASTERY_THRESHOLD})",
        )
    )
    subtopics = taxonomy.select(
        "taxonomy_id", "normalized_topic", "normalized_subtopic"
    ).join(subtopic_stats, "taxonomy_id")
    order_by = [
        F.round("mean_mastery", RANKING_DECIMALS),
        "normalized_subtopic",
        "taxonomy_id",
    ]
    return add_global_row_number(subtopics, order_by, "rank").selectExpr(
        *subtopics.columns, "int(rank) AS weakness_rank"
    )


def mastery_rollup(concept_state: DataFrame, topics: DataFrame) -> DataFrame:
    """Aggregate current learner mastery for every topic node, over the node itself and all its descendants."""
    nodes = topics.select("topic_key", "parent_topic_key", "taxonomy_level")
    paths = with_ancestor_paths(
        nodes, "topic_key", "parent_topic_key", levels=len(TAXONOMY_LEVELS)
    )
    closure_table = paths.selectExpr(
        "topic_key AS member_key", "explode(path) AS topic_key"
    )
    subtree_sizes = closure_table.groupBy("topic_key").agg(
        *alias_columns(subtree_nodes="count(*)")
    )
    subtree_mastery = (
        concept_state.filter("is_current AND mastery_score IS NOT NULL")
        .withColumnRenamed("topic_key", "member_key")
        .join(closure_table, "member_key")
        .groupBy("topic_key")
        .agg(
            *alias_columns(
                state_rows="count(*)",
                learner_count="count(DISTINCT user_key)",
                mean_mastery=mean_score("mastery_score"),
            )
        )
    )
    hierarchy_columns = alias_columns(
        root_topic_key="element_at(path, -1)", depth="size(path) - 1"
    )
    return (
        paths.select("topic_key", "taxonomy_level", *hierarchy_columns)
        .join(subtree_sizes, "topic_key")
        .join(subtree_mastery, "topic_key", "left")
        .fillna(0, ["state_rows", "learner_count"])
    )
