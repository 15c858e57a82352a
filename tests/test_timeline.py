"""Compare the timeline operators with brute-force results when slicing no keys, the largest key, or all keys."""

import random
from datetime import timedelta

import pytest

from learnlake.operators import timeline
from learnlake.operators.frames import create_literal_df
from learnlake.operators.point_in_time import (
    HistorySpec,
    as_of_join,
    compute_point_in_time_totals,
)
from tests.support.frames import collect_sorted_tuples
from tests.support.records import time_at

WEEK = timedelta(days=7)
TICK = timedelta(microseconds=1)
SCHEMA = "id int, user string, topic string, time timestamp, amount int"


@pytest.fixture(
    autouse=True, params=[0, 1, 100], ids=lambda key_count: f"{key_count} keys sliced"
)
def slicing(request, monkeypatch, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(timeline, "LARGE_KEY_ROWS", 0)
    monkeypatch.setattr(timeline, "SLICED_KEYS", request.param)


def generate_random_rows(seed: int, count: int) -> list[tuple]:
    """Generate rows with timestamps that are equal, a microsecond apart, exactly a week apart, or null."""
    choice = random.Random(seed).choice
    base_times = [
        time_at(days=days, minutes=minutes)
        for days in (0, 7)
        for minutes in (0, 10, 95)
    ]
    times = [
        base_time + offset * TICK for base_time in base_times for offset in (-1, 0, 1)
    ]
    users = ["hot", "hot", "hot", "a", "b", None]
    return [
        (
            index,
            choice(users),
            choice("xy"),
            choice([*times, None]),
            choice([None, 1, 5, -2]),
        )
        for index in range(count)
    ]


def get_user_rows_sorted_by_time(rows: list[tuple], user: str | None) -> list[tuple]:
    return sorted(
        (row for row in rows if row[1] == user),
        key=lambda row: (row[3] is not None, row[3], row[0]),
    )


def test_row_number_per_key_matches_window_row_number(spark):
    rows = generate_random_rows(1, 200)
    result_df = timeline.add_row_number_per_key(
        create_literal_df(spark, rows, SCHEMA), ["user"], ["time", "id"], "number"
    )
    assert collect_sorted_tuples(result_df) == [
        (*row, get_user_rows_sorted_by_time(rows, row[1]).index(row) + 1)
        for row in rows
    ]


def test_lead_value_matches_window_lead(spark):
    rows = generate_random_rows(2, 200)

    def get_expected_lead(row):
        user_rows = get_user_rows_sorted_by_time(rows, row[1])
        return next(
            (next_row[4] for next_row in user_rows[user_rows.index(row) + 1 :]), None
        )

    result_df = timeline.add_lead_value(
        create_literal_df(spark, rows, SCHEMA),
        ["user"],
        ["time", "id"],
        "amount",
        "next",
    )
    assert collect_sorted_tuples(result_df) == [
        (*row, get_expected_lead(row)) for row in rows
    ]


def test_validity_periods_have_no_overlaps_or_gaps(spark):
    versions_df = create_literal_df(
        spark,
        [("u", time_at(days=9)), ("u", time_at()), ("v", time_at())],
        "user string, time timestamp",
    )
    periods_df = timeline.add_validity_periods(versions_df, ["user"], "time")
    assert collect_sorted_tuples(
        periods_df, "user", "valid_from", "valid_to", "is_current"
    ) == [
        ("u", time_at(), time_at(days=9), False),
        ("u", time_at(days=9), None, True),
        ("v", time_at(), None, True),
    ]


def test_point_in_time_totals_match_range_join(spark):
    anchors = generate_random_rows(3, 120)
    history_rows = generate_random_rows(4, 300)

    def build_expected_row(anchor):
        _, user, topic, time, _ = anchor
        prior_rows = [
            row
            for row in history_rows
            if user and time and row[1] == user and row[3] and row[3] < time
        ]
        recent_rows = [
            row for row in prior_rows if row[2] == topic and row[3] >= time - WEEK
        ]
        topic_row_count = sum(row[2] == topic for row in prior_rows)
        return (
            *anchor,
            sum(row[4] or 0 for row in recent_rows),
            len(recent_rows),
            topic_row_count,
            len(prior_rows),
        )

    history_df = create_literal_df(spark, history_rows, SCHEMA)
    history_specs = [
        HistorySpec(
            history_df,
            ("user", "topic"),
            "time",
            {"recent_amount": "amount", "recent_rows": "1"},
            within=WEEK,
        ),
        HistorySpec(history_df, ("user", "topic"), "time", {"topic_rows": "1"}),
        HistorySpec(history_df, ("user",), "time", {"all_rows": "1"}),
    ]
    result_df = compute_point_in_time_totals(
        create_literal_df(spark, anchors, SCHEMA), "time", history_specs
    )
    assert collect_sorted_tuples(result_df) == [
        build_expected_row(anchor) for anchor in anchors
    ]


def test_as_of_join_matches_range_join(spark):
    anchors = generate_random_rows(5, 200)
    versions = [
        ("hot", time_at(), time_at(minutes=10), 1),
        ("hot", time_at(minutes=10), time_at(minutes=95), 2),
        ("hot", time_at(days=7), None, 3),
        ("hot", time_at(days=7), None, 4),
        ("a", time_at(minutes=10), None, 5),
        (None, time_at(), None, 6),
    ]

    def build_expected_row(anchor):
        _, user, _, time, _ = anchor
        user_versions = [
            version for version in versions if user and time and version[0] == user
        ]
        effective_versions = [
            number
            for _, start, end, number in user_versions
            if start < time and (not end or end >= time)
        ]
        return *anchor, max(effective_versions, default=None)

    history_df = create_literal_df(
        spark,
        versions,
        "user string, valid_from timestamp, valid_to timestamp, version int",
    )
    result_df = as_of_join(
        create_literal_df(spark, anchors, SCHEMA),
        history_df,
        ["user"],
        "time",
        ["version"],
        ties=["version"],
    )
    assert collect_sorted_tuples(result_df) == [
        build_expected_row(anchor) for anchor in anchors
    ]
