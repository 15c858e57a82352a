import pytest
from learnlake.reports import monitoring
from learnlake.tables import bronze
from tests.support.frames import make_df, collect_sorted_tuples
from tests.support.records import time_at


def collect_in_rank_order(ranked_df, *columns: str) -> list[tuple]:
    return [
        row[1:] for row in collect_sorted_tuples(ranked_df, "list_position", *columns)
    ]


def test_active_learners_count_empty_ids_and_skip_inactive_days(spark):
    events = [
        {"user_id": "", "session_id": "", "event_time": time_at()},
        {"user_id": "", "session_id": "", "event_time": time_at()},
        {"user_id": "a", "event_time": time_at(days=6)},
        {"user_id": "b", "session_id": "s", "event_time": time_at(days=7)},
        {"session_id": "s", "event_time": time_at(days=8)},
        {"user_id": "c"},
    ]
    assert collect_sorted_tuples(
        monitoring.estimate_active_learners(
            make_df(spark, bronze.LEARNING_EVENTS, events)
        )
    ) == [
        (time_at().date(), 2, 1, 1, 1),
        (time_at(days=6).date(), 1, 1, 0, 2),
        (time_at(days=7).date(), 1, 1, 1, 2),
    ]


def test_high_cardinality_estimates_are_within_two_percent(spark):
    events_df = spark.range(400_000).selectExpr(
        "string(id div 4 + 20000 * (id % 4)) AS user_id",
        "string(id) AS session_id",
        "timestamp_seconds(id % 4 * 86400) AS event_time",
    )
    estimates = collect_sorted_tuples(monitoring.estimate_active_learners(events_df))
    for day, (_, _, *approx_counts) in enumerate(estimates):
        assert approx_counts == pytest.approx(
            [100_000, 100_000, 100_000 + 20_000 * day], rel=0.02
        )
    assert len(estimates) == 4


def test_estimates_are_unaffected_by_duplicates_and_repartitioning(spark):
    events_df = spark.range(50_000).selectExpr(
        "string(id) AS user_id",
        "string(-id) AS session_id",
        "timestamp_seconds(0) AS event_time",
    )
    with_duplicates_df = events_df.union(events_df.filter("user_id < 10000"))
    estimates = [
        collect_sorted_tuples(monitoring.estimate_active_learners(df))[0]
        for df in (events_df, with_duplicates_df, with_duplicates_df.repartition(7))
    ]
    assert [row[1] for row in estimates] == [50_000, 60_000, 60_000]
    assert (
        estimates[0][2:]
        == estimates[1][2:]
        == estimates[2][2:]
        == pytest.approx((50_000,) * 3, rel=0.02)
    )


def test_estimates_match_approx_count_distinct(spark):
    events_df = spark.range(30_000).selectExpr(
        "string(id) AS user_id",
        "string(-id) AS session_id",
        "timestamp_seconds(0) AS event_time",
    )
    expected_df = events_df.selectExpr(
        "approx_count_distinct(user_id, 0.01)",
        "approx_count_distinct(session_id, 0.01)",
    )
    learner_count, session_count = expected_df.first()
    assert collect_sorted_tuples(monitoring.estimate_active_learners(events_df))[0][
        2:
    ] == (learner_count, session_count, learner_count)
