"""Data skew tests: a hot key holding a third of all rows must not be processed by a single task."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from learnlake.gold.dimensions import with_current_learner
from learnlake.operators.joins import lookup_join, anti_join_values
from learnlake.operators.point_in_time import as_of_join
from learnlake.operators.timeline import add_row_number_per_key, add_lead_value
from learnlake.silver.activity import grade_answers
from learnlake.silver.evidence import insight_evidence
from learnlake.tables import silver
from tests.support.frames import make_df

ROW_COUNT = 90_000
UNIQUE_KEY_EXPR = "if(id = 5000, 'hot', string(id))"


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame whose hot key rows share one timestamp. Lower AQE thresholds and disable auto-broadcast."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    return spark.range(0, ROW_COUNT, 1, 16).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS key",
        "timestamp_seconds(id % 3 * id) AS time",
    )


def get_largest_task_share(df, column: str) -> float:
    counts_df = (
        df.select(spark_partition_id().alias("task"), "*")
        .groupBy("task")
        .agg(count(column), F.max("id"))
    )
    return max(row_count for _, row_count, _ in counts_df.collect()) / ROW_COUNT


def test_add_row_number_per_key_handles_skew(skewed):
    assert (
        get_largest_task_share(
            add_row_number_per_key(skewed, ["key"], ["time", "id"], "number"), "number"
        )
        < 0.1
    )


def test_add_lead_value_handles_skew(skewed):
    assert (
        get_largest_task_share(
            add_lead_value(skewed, ["key"], ["time", "id"], "id", "next"), "next"
        )
        < 0.1
    )


def test_as_of_join_handles_skew(skewed):
    versions_df = skewed.selectExpr(
        "key", "time - INTERVAL 1 DAY AS valid_from", "time AS valid_to", "1 AS version"
    )
    assert (
        get_largest_task_share(
            as_of_join(skewed, versions_df, ["key"], "time", ["version"]), "version"
        )
        < 0.1
    )


def test_lookup_join_against_aggregate_handles_skew(skewed):
    assert (
        get_largest_task_share(
            lookup_join(skewed, skewed.groupBy("key").count(), ["key"]), "count"
        )
        < 0.1
    )


def test_anti_join_against_distinct_values_handles_skew(skewed):
    excluded_keys_df = skewed.filter("key LIKE '1%'").select("key").distinct()
    assert (
        get_largest_task_share(anti_join_values(skewed, excluded_keys_df), "key") < 0.1
    )


def test_with_current_learner_handles_skewed_user_id(spark, skewed):
    learners_df = spark.range(5001).selectExpr(
        f"{UNIQUE_KEY_EXPR} AS user_id", "id AS user_key", "true AS is_current"
    )
    events_df = skewed.withColumnRenamed("key", "user_id")
    assert (
        get_largest_task_share(with_current_learner(events_df, learners_df), "user_key")
        < 0.1
    )


def test_grade_answers_handles_skewed_question_id(spark, skewed):
    version_expr = "int(id < 0) AS question_version"
    questions_df = spark.range(5001).selectExpr(
        f"{UNIQUE_KEY_EXPR} AS question_id",
        version_expr,
        "'A' AS correct_option_letter",
    )
    answers_df = skewed.selectExpr(
        "id", "key AS question_id", version_expr, "'A' AS selected_option_letter"
    )
    assert (
        get_largest_task_share(grade_answers(answers_df, questions_df), "is_correct")
        < 0.1
    )


def test_build_insight_evidence_handles_skewed_concept_name(spark, skewed):
    def filled(df, table, **column_exprs):
        return table.conform(
            df.selectExpr(
                *(
                    f"{column_exprs.get(name, 'NULL')} AS {name}"
                    for name in table.columns
                )
            )
        )

    insights_df = filled(
        skewed,
        silver.AI_EXTRACTED_INSIGHTS,
        insight_id="id",
        dynamic_concept_name="key",
    )
    taxonomy_exprs = {
        "taxonomy_id": "id",
        "taxonomy_level": "'concept'",
        "normalized_concept_name": UNIQUE_KEY_EXPR,
    }
    taxonomy_df = filled(spark.range(5001), silver.CONTENT_TAXONOMY, **taxonomy_exprs)
    evidence_df = insight_evidence(
        insights_df, make_df(spark, silver.VALIDATED_LEARNING_INSIGHTS, []), taxonomy_df
    )
    assert (
        0
        < get_largest_task_share(
            evidence_df.withColumnRenamed("insight_id", "id"), "taxonomy_id"
        )
        < 0.1
    )
