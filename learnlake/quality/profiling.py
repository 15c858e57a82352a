"""Data profiling for unfiltered raw tables, including quarantined rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, sha2

from learnlake.functions.identifiers import PART_SEPARATOR, record_id
from learnlake.operators.dedupe import find_duplicate_values
from learnlake.operators.frames import alias_columns, union_all
from learnlake.operators.joins import lookup_join
from learnlake.sources.raw import with_payload
from learnlake.tables import RawTable, Table, bronze

CATEGORY_COLUMNS = ("source_system", "source_type", "event_type", "feedback_stage")


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return null and blank counts for every column, and value counts for categorical columns."""

    def build_metric_expr(column: str, measure: str, condition: str) -> str:
        return f"struct('{column}' AS column_name, '{measure}' AS measure, count_if({condition}) AS row_count)"

    metric_exprs = [
        build_metric_expr(column, "nulls", f"{column} IS NULL")
        for column in table.columns
    ] + [
        build_metric_expr(
            column,
            "blanks",
            f"trim({column}) = ''" if data_type == "string" else "false",
        )
        for column, data_type in table.types.items()
    ]
    missing_counts_df = df.agg(
        *alias_columns(cells=f"array({', '.join(metric_exprs)})", total_rows="count(*)")
    )
    profile_dfs = [
        missing_counts_df.selectExpr(
            "inline(cells)", "CAST(NULL AS string) AS category", "total_rows"
        )
    ]
    if category_columns := [
        column for column in table.columns if column in CATEGORY_COLUMNS
    ]:
        values_df = df.unpivot([], category_columns, "column_name", "category").filter(
            "category IS NOT NULL"
        )
        counts_df = values_df.groupBy("column_name", "category").agg(
            *alias_columns(row_count="count(*)")
        )
        profile_dfs.append(
            counts_df.select(
                "*",
                *alias_columns(
                    measure="'value'", total_rows=df.agg(count("*")).scalar()
                ),
            )
        )
    return union_all(profile_dfs).selectExpr(
        f"'{table.name}' AS table_name",
        "column_name",
        "measure",
        "category",
        "row_count",
        "total_rows",
    )


def find_duplicate_keys(df: DataFrame, table: RawTable) -> DataFrame:
    """Return one row per duplicate key, with counts that distinguish redeliveries from conflicting records.

    Payloads are compared by SHA-256 hash to avoid shuffling them.
    """
    hashed_df = df.withColumn("raw_payload", sha2("raw_payload", 256))
    duplicates_df = lookup_join(
        hashed_df,
        find_duplicate_values(df, table.key, nulls_repeat=True),
        table.key,
        "inner",
    )
    return duplicates_df.groupBy(
        *alias_columns(
            source_table=f"'{table.qualified_name}'", record_id=record_id(table.key)
        )
    ).agg(
        *alias_columns(
            copies="count(*)",
            distinct_rows=f"count(DISTINCT struct({', '.join(table.columns)}))",
            distinct_payloads="count(DISTINCT struct(raw_payload))",
            first_ingestion_time="min(ingestion_time)",
            last_ingestion_time="max(ingestion_time)",
        )
    )


def find_orphan_keys(
    profiles_df: DataFrame,
    questions_df: DataFrame,
    events_df: DataFrame,
    feedback_df: DataFrame,
) -> DataFrame:
    """Find learner, question version and practice keys referenced by activity but missing from their source table.

    Foreign and primary keys are unioned and counted in a single aggregation, and each payload is parsed once.
    """
    question_key = f"concat(question_id, '{PART_SEPARATOR}', question_version)"
    answer_question_key = (
        f"concat(answer.question_id, '{PART_SEPARATOR}', answer.question_version)"
    )
    answer_entries = f"transform(payload.answers, answer -> {_build_foreign_key_entry('answer_question', answer_question_key)})"
    keys_df = union_all(
        [
            _explode_key_entries(
                profiles_df,
                _build_primary_key_entry("event_user", "user_id"),
                _build_primary_key_entry("feedback_user", "user_id"),
            ),
            _explode_key_entries(
                questions_df, _build_primary_key_entry("answer_question", question_key)
            ),
            _explode_key_entries(
                with_payload(events_df, bronze.LEARNING_EVENTS),
                _build_foreign_key_entry("event_user", "user_id"),
                _build_primary_key_entry("feedback_practice", "payload.practice_id"),
                f"coalesce(flatten({answer_entries}), array())",
            ),
            _explode_key_entries(
                feedback_df,
                _build_foreign_key_entry("feedback_user", "user_id"),
                _build_foreign_key_entry("feedback_practice", "practice_id"),
            ),
        ]
    )
    return (
        keys_df.filter("missing_key IS NOT NULL")
        .groupBy("link_name", "missing_key")
        .agg(*alias_columns(referring_rows="count(*)", is_defined="bool_or(defines)"))
        .filter("NOT is_defined")
        .drop("is_defined")
    )


def _explode_key_entries(df: DataFrame, *array_exprs: str) -> DataFrame:
    return df.selectExpr(f"inline(concat({', '.join(array_exprs)}))")


def _build_foreign_key_entry(relationship: str, key_expr: str) -> str:
    return f"array(struct('{relationship}' AS link_name, {key_expr} AS missing_key, false AS defines))"


def _build_primary_key_entry(relationship: str, key_expr: str) -> str:
    return f"array(struct('{relationship}' AS link_name, {key_expr} AS missing_key, true AS defines))"
