"""Reconcile row counts from Bronze to Gold, accounting for the rows dropped at each step."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from learnlake.functions.sql import is_in
from learnlake.gold.dimensions import with_current_learner
from learnlake.operators.frames import create_literal_df, alias_columns, union_all
from learnlake.plans.stored import StoredTables
from learnlake.quality.lateness import classify_feedback
from learnlake.settings import Settings
from learnlake.silver.feedback import TABLE_BY_STAGE
from learnlake.tables import RawTable, Table, bronze, gold, silver
from learnlake.vocabulary import PRACTICE_EVENT, TUTORING_EVENT


class ReconciliationFlow(NamedTuple):
    """A Silver table, its raw source rows, and the Gold rows it should map to one-to-one.

    Attributes:
        parent: A Silver table whose quarantined records also exclude their child rows.
    """

    source: RawTable
    cleaned: Table
    target: Table
    source_rows: str = "true"
    target_rows: str | None = None
    parent: Table | None = None


def build_flows(settings: Settings) -> list[ReconciliationFlow]:
    def build_feedback_flow(stage: str, table: Table) -> ReconciliationFlow:
        predicate = is_in("feedback_stage", [stage])
        flow = ReconciliationFlow(
            bronze.LEARNING_FEEDBACK,
            table,
            gold.FACT_LEARNING_FEEDBACK,
            predicate,
            predicate,
        )
        is_rated_per_topic = table == silver.LEARNER_CHECK_IN
        return (
            flow._replace(cleaned=silver.LEARNER_CHECK_IN_TOPICS, parent=table)
            if is_rated_per_topic
            else flow
        )

    def build_event_flow(
        event_types: tuple[str, ...],
        cleaned: Table,
        target: Table,
        parent: Table | None = None,
    ) -> ReconciliationFlow:
        return ReconciliationFlow(
            bronze.LEARNING_EVENTS,
            cleaned,
            target,
            is_in("event_type", event_types),
            parent=parent,
        )

    insights_table = silver.AI_EXTRACTED_INSIGHTS
    return [
        ReconciliationFlow(
            bronze.LEARNER_PROFILES, silver.LEARNER_PROFILES, gold.DIM_LEARNER
        ),
        ReconciliationFlow(
            bronze.REFERENCE_MATERIALS,
            silver.REFERENCE_MATERIALS,
            gold.DIM_REFERENCE_SOURCE,
        ),
        build_event_flow(
            settings.event_types, silver.LEARNING_EVENTS, gold.FACT_LEARNING_INTERACTION
        ),
        build_event_flow(
            (PRACTICE_EVENT,), silver.PRACTICE_ATTEMPTS, gold.FACT_PRACTICE_ATTEMPT
        ),
        build_event_flow(
            (TUTORING_EVENT,),
            silver.VALIDATED_LEARNING_INSIGHTS,
            gold.FACT_AI_INSIGHT_VALIDATION,
            insights_table,
        ),
        *(build_feedback_flow(stage, table) for stage, table in TABLE_BY_STAGE.items()),
    ]


def reconcile_row_counts(reader: StoredTables, settings: Settings) -> DataFrame:
    """Return one row per flow with the count dropped at each step and whether Gold matches the remaining count.

    Both missing and extra rows fail the check. ``settings.exact_rows`` overrides the expected count, keyed by the
    name of the Silver table, or of a Gold table that only this flow populates.
    """

    def get_count_override(flow: ReconciliationFlow) -> int | None:
        target_override = (
            None if flow.target_rows else settings.exact_rows.get(flow.target.name)
        )
        return settings.exact_rows.get(flow.cleaned.name, target_override)

    tagged_dfs = (
        df.selectExpr(f"'{flow.cleaned.name}' AS silver_table", f"'{step}' AS step")
        for flow in build_flows(settings)
        for step, df in _get_rows_by_step(flow, reader, settings).items()
    )
    overrides = [
        (flow.cleaned.name, get_count_override(flow)) for flow in build_flows(settings)
    ]
    combined_df = union_all(
        [
            create_literal_df(
                reader.spark, overrides, "silver_table string, demanded bigint"
            ),
            union_all(tagged_dfs),
        ]
    )
    steps = ("raw", "admitted", "late", "cleaned", "trusted", "attributed", "stored")
    agg_exprs = alias_columns(
        demanded="max(demanded)",
        **{step: f"count_if(step = '{step}')" for step in steps},
    )
    return (
        combined_df.groupBy("silver_table")
        .agg(*agg_exprs)
        .selectExpr(
            "silver_table",
            "raw AS bronze_rows",
            "raw - admitted AS quarantined_rows",
            "late AS late_rows",
            "cleaned AS silver_rows",
            "cleaned - trusted AS untrusted_rows",
            "trusted - attributed AS no_learner_rows",
            "coalesce(demanded, attributed) AS expected_count",
            "stored AS actual_count",
            "if(stored = coalesce(demanded, attributed), 'PASS', 'FAIL') AS status",
        )
    )


def _get_rows_by_step(
    flow: ReconciliationFlow, reader: StoredTables, settings: Settings
) -> dict[str, DataFrame]:
    valid_bronze_df = reader.admitted(flow.source).filter(flow.source_rows)
    valid_silver_df = reader.usable(flow.cleaned)
    if flow.parent is not None:
        valid_silver_df = reader.not_held(valid_silver_df, flow.parent)
    needs_learner = flow.target not in gold.DIMENSIONS
    dfs_by_step = {
        "raw": reader.read(flow.source).filter(flow.source_rows),
        "admitted": valid_bronze_df,
        "cleaned": reader.read(flow.cleaned),
        "trusted": valid_silver_df,
        "attributed": (
            with_current_learner(valid_silver_df, reader.read(gold.DIM_LEARNER))
            if needs_learner
            else valid_silver_df
        ),
        "stored": reader.read(flow.target).filter(flow.target_rows or "true"),
    }
    if flow.source == bronze.LEARNING_FEEDBACK:
        dfs_by_step["late"] = classify_feedback(
            valid_bronze_df, settings.late_limit
        ).filter("late_arrival_status = 'TOO_LATE'")
    return dfs_by_step
