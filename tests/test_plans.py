"""Tests for column pruning and predicate pushdown in raw table scans."""

import re

import pytest
from learnlake.reports import queries as reports
from learnlake.silver import queries as silver
from tests.support.classroom import EDGE_CASE_DATASET
from tests.support.frames import get_physical_plan
from tests.support.records import write_tables


@pytest.fixture
def plan_of(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    data_dir = write_tables(tmp_path, EDGE_CASE_DATASET)
    return lambda query: get_physical_plan(query(spark, data_dir))


@pytest.mark.parametrize("query", [reports.active_learners])
def test_unused_payload_column_is_pruned(plan_of, query):
    assert "raw_payload" not in plan_of(query)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (silver.extracted_insights, "EqualTo(event_type,ai_learning_interaction)"),
        (silver.pre_practice_feedback, "EqualTo(feedback_stage,before_practice)"),
    ],
)
def test_cleaning_pushes_down_filters_parses_once_and_avoids_shuffle(
    plan_of, query, pushed
):
    plan = plan_of(query)
    assert any(
        pushed in filters for filters in re.findall(r"PushedFilters: \[(.*?)\]", plan)
    )
    assert plan.count("from_json") == 1
    assert "Exchange hashpartitioning" not in plan
