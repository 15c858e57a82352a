"""Gold fact tables, each joined to the current row of the learner dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from learnlake.functions.identifiers import hash_id
from learnlake.functions.text import normalized, slug_to_name
from learnlake.functions.times import minutes_between
from learnlake.gold.dimensions import with_current_learner
from learnlake.operators.bloom import split_by_bloom_filter
from learnlake.operators.frames import alias_columns, union_all, drop_null_keys
from learnlake.operators.joins import lookup_join
from learnlake.operators.packing import (
    omit_derivable_ids,
    pack_ids,
    restore_ids,
    unpack_ids,
)
from learnlake.runtime.scratch import materialize
from learnlake.silver.activity import attempt_id
from learnlake.silver.feedback import with_common_rating_names
from learnlake.silver.insights import insight_id, validation_id
from learnlake.silver.taxonomy import map_questions_to_subtopics
from learnlake.tables import gold, silver
from learnlake.vocabulary import (
    AFTER_PRACTICE,
    BEFORE_PRACTICE,
    CHECK_IN,
    PRACTICE_EVENT,
)


def interaction_facts(events: DataFrame, learners: DataFrame) -> DataFrame:
    """Build the interaction fact table, with one row per learning event."""
    facts = with_current_learner(events, learners).withColumns(
        {
            "interaction_key": hash_id("event_id", "user_id", "session_id"),
            "is_practice_event": expr(f"event_type = '{PRACTICE_EVENT}'"),
        }
    )
    return gold.FACT_LEARNING_INTERACTION.conform(facts)


def attempt_facts(
    attempts: DataFrame, questions: DataFrame, learners: DataFrame, topics: DataFrame
) -> DataFrame:
    """Build one fact row per graded attempt. The topic is matched on the question's full taxonomy path, or left null."""
    question_topics = map_questions_to_subtopics(questions).join(
        topics.select("taxonomy_id", "topic_key"), "taxonomy_id"
    )
    # Materialize this small lookup: Spark overestimates join output size and would otherwise shuffle all attempts.
    question_topics = materialize(
        question_topics.drop("taxonomy_id"), "question_topics"
    )
    with_topics = omit_derivable_ids(attempts, attempt_id=attempt_id()).join(
        question_topics, list(silver.QUESTION_BANK.key), "left"
    )
    # Join learners last, so that a shuffle leaves attempts partitioned by learner for downstream aggregations.
    with_learners = restore_ids(
        with_current_learner(with_topics, learners), attempt_id=attempt_id()
    )
    facts = with_learners.withColumn(
        "attempt_key", hash_id("attempt_id", "event_id", "question_id")
    )
    return gold.FACT_PRACTICE_ATTEMPT.conform(facts)


def session_facts(interactions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Build one fact row per session with an interaction. A session is completed if it also has an attempt."""
    session_key = list(gold.FACT_LEARNING_SESSION.key)
    interaction_stats = interactions.groupBy(*session_key).agg(
        *alias_columns(
            session_start_time="min(event_time)",
            session_end_time="max(event_time)",
            total_events="count(*)",
            main_source_system="min_by(source_system, struct(event_time, event_id))",
        )
    )
    attempt_stats = attempts.groupBy(*session_key).agg(
        *alias_columns(
            total_attempts="count(*)",
            total_hints_used="sum(hints_used)",
            average_practice_score="avg(score)",
        )
    )
    sessions = interaction_stats.join(attempt_stats, session_key, "left").withColumns(
        {
            "session_duration_minutes": minutes_between(
                "session_start_time", "session_end_time"
            ),
            "session_status": expr(
                "if(total_attempts > 0, 'completed', 'interrupted')"
            ),
        }
    )
    return gold.FACT_LEARNING_SESSION.conform(
        sessions.fillna(0, ["total_attempts", "total_hints_used"])
    )


def feedback_facts(
    before: DataFrame,
    after: DataFrame,
    check_ins: DataFrame,
    topic_ratings: DataFrame,
    learners: DataFrame,
    topics: DataFrame,
) -> DataFrame:
    """Union all self-ratings into one schema: a row per pre- or post-practice form and per topic rated in a check-in."""
    check_in_details = check_ins.selectExpr(
        "feedback_id",
        "ingestion_time",
        "delay_minutes",
        "overall_motivation_score AS motivation_score",
        "overall_stress_score AS stress_score",
    )
    rated_topics = _with_topic_by_name(
        topic_ratings.join(check_in_details, "feedback_id"),
        slug_to_name("topic_id"),
        topics,
    )
    feedback = union_all(
        with_common_rating_names(df).withColumn("feedback_stage", lit(stage))
        for stage, df in {
            BEFORE_PRACTICE: before,
            AFTER_PRACTICE: after,
            CHECK_IN: rated_topics,
        }.items()
    )
    feedback_key = hash_id("feedback_stage", "feedback_id", "topic_id", "user_id")
    facts = with_current_learner(feedback, learners).withColumn(
        "feedback_key", feedback_key
    )
    return gold.FACT_LEARNING_FEEDBACK.conform(facts)


def validation_facts(
    validations: DataFrame,
    insights: DataFrame,
    learners: DataFrame,
    topics: DataFrame,
    sources: DataFrame,
) -> DataFrame:
    """Build one fact row per validated insight, with its topic (matched by name) and reference source where known."""
    id_exprs = {
        "insight_id": insight_id("dynamic_concept_name"),
        "validation_id": validation_id(),
    }
    with_learners = with_current_learner(
        omit_derivable_ids(_with_extraction_time(validations, insights), **id_exprs),
        learners,
    )
    with_topics = _with_topic_by_name(
        with_learners, normalized("dynamic_concept_name"), topics
    )
    with_sources = with_topics.join(
        sources.select("reference_id", "reference_key"), "reference_id", "left"
    )
    facts = restore_ids(with_sources, **id_exprs).withColumns(
        {
            "validation_key": hash_id("validation_id", "insight_id", "reference_id"),
            "match_rank": lit(1),
        }
    )
    return gold.FACT_AI_INSIGHT_VALIDATION.conform(facts)


def _with_extraction_time(validations: DataFrame, insights: DataFrame) -> DataFrame:
    """Add ``extracted_at`` to validations. Equivalent to an inner join with insights on ``insight_id``.

    The join is redundant for an id with exactly one insight whose timestamp matches all of its validations.
    The remaining ids are found from ids and timestamps alone, and a Bloom filter limits the join to roughly their rows.
    """
    validations = drop_null_keys(validations, ["insight_id"])
    extractions = insights.select("insight_id", "extracted_at")
    timestamps = union_all(
        [
            validations.selectExpr("insight_id", "validation_time AS time"),
            extractions.selectExpr(
                "insight_id", "extracted_at AS time", "true AS is_insight"
            ),
        ]
    )
    consistency_check = alias_columns(
        agrees="count(is_insight) = 1 AND count(time) IN (0, count(*)) AND min(time) <=> max(time)"
    )
    check_results = (
        pack_ids(timestamps, "insight_id").groupBy("insight_id").agg(*consistency_check)
    )
    inconsistent_ids = materialize(
        unpack_ids(check_results.filter("NOT agrees").drop("agrees"), "insight_id"),
        "odd_insight_ids",
    )
    (to_join, consistent), (candidates, _) = split_by_bloom_filter(
        validations, inconsistent_ids
    ), split_by_bloom_filter(extractions, inconsistent_ids)
    id_columns = ("insight_id", "validation_id")
    joined = unpack_ids(
        pack_ids(to_join, *id_columns).join(
            pack_ids(candidates, "insight_id"), "insight_id"
        ),
        *id_columns,
    )
    return consistent.withColumn("extracted_at", col("validation_time")).unionByName(
        joined
    )


def _with_topic_by_name(
    df: DataFrame, topic_name: Column, topics: DataFrame
) -> DataFrame:
    """Look up ``topic_key`` by name, taking the minimum key per name so that duplicates cannot fan out the join."""
    topic_keys = (
        topics.filter(
            "taxonomy_level != 'domain' AND normalized_topic_name IS NOT NULL"
        )
        .groupBy("normalized_topic_name")
        .agg(*alias_columns(topic_key="min(topic_key)"))
    )
    return lookup_join(
        df.withColumn("normalized_topic_name", topic_name),
        topic_keys,
        ["normalized_topic_name"],
    )
