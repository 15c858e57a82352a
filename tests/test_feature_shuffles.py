"""Shuffle size tests for building model features. All IDs are synthetic."""

from learnlake.ml.features import difficulty_features
from learnlake.operators.timeline import add_row_number_per_key
from learnlake.tables import gold
from tests.support.frames import make_df, collect_sorted_tuples
from tests.support.shuffles import shuffling_at_most
from tests.test_shuffles import build_table_df

NUM_ROWS = 200_000


def test_difficulty_features_do_not_shuffle_states_without_repeated_mistakes(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key_exprs = {"user_key": "id div 3", "topic_key": "id div 3", "session_id": "id"}
    attempts_df = build_table_df(
        spark.range(6),
        gold.FACT_PRACTICE_ATTEMPT,
        attempt_time="timestamp_seconds(id % 3)",
        **key_exprs,
    )
    state_exprs = {
        "valid_from": "timestamp_seconds(1)",
        "is_current": "true",
        "repeated_mistake_count": "if(id = 1, 4, 0)",
    }
    state_df = build_table_df(
        spark.range(NUM_ROWS),
        gold.FACT_LEARNER_CONCEPT_STATE,
        user_key="id",
        topic_key="id",
        **state_exprs,
    )
    empty_tables = (
        gold.FACT_LEARNING_FEEDBACK,
        gold.FACT_AI_INSIGHT_VALIDATION,
        gold.AGG_ILLUSION_OF_LEARNING,
    )
    feedback_df, validations_df, illusions_df = (
        make_df(spark, table, []) for table in empty_tables
    )
    with shuffling_at_most(spark, NUM_ROWS):
        features_df = difficulty_features(
            attempts_df, feedback_df, validations_df, state_df, illusions_df
        )
        mistake_counts = collect_sorted_tuples(
            features_df, "session_id", "repeated_mistake_count"
        )
    assert mistake_counts == [
        ("0", 0),
        ("1", 0),
        ("2", 0),
        ("3", 0),
        ("4", 0),
        ("5", 4),
    ]


def test_skew_detection_does_not_shuffle_every_key(spark):
    df = spark.range(0, NUM_ROWS, 1, 2).selectExpr("id", "id AS key")
    with shuffling_at_most(spark, 3 * NUM_ROWS):
        numbered_df = add_row_number_per_key(df, ["key"], ["id"], "number")
    assert numbered_df.filter("number = 1").count() == NUM_ROWS
