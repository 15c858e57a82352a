"""Evaluate rule suites, checking all of a table's rules in a single pass over its rows.

Rules that depend on other rows first compute their violating values from only the relevant columns. Those
values are materialized so that Spark knows their size and can match them without shuffling the wide rows.
If there are too many, Spark falls back to a join whose skewed partitions it can split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2

from learnlake.functions.identifiers import record_id, row_json
from learnlake.functions.sql import any_of, sql_text, is_not_true
from learnlake.operators.frames import (
    create_literal_df,
    alias_columns,
    count_rows_per_frame,
    union_all,
)
from learnlake.operators.joins import flag_matching, anti_join_values
from learnlake.quality.quarantine import get_record_key
from learnlake.quality.rules import RuleSuite, NotEmptyRule, Rule, SetRule
from learnlake.runtime.concurrency import map_concurrently
from learnlake.runtime.scratch import materialize
from learnlake.sources.raw import with_payload
from learnlake.tables import RawTable, Table, TableReader

WARNING = "WARNING"
HARD_SEVERITY = {"bronze": "FAIL", "silver": "CRITICAL"}

COUNT_COLUMNS = ("source_table", "rule_name", "severity", "total_rows", "failed_rows")


def filter_valid_rows(
    df: DataFrame, suite: RuleSuite, reader: TableReader
) -> DataFrame:
    """Return the rows of a raw or newly derived table that pass all rules. Raw rows include the parsed ``payload``."""
    required_rules = [rule for rule in suite.set_rules if not rule.safeguard]
    valid_df = _parse_if_raw(df, suite.table).filter(
        is_not_true(any_of(rule.fails_when for rule in suite.row_rules))
    )
    for violations_df in _materialize_violations(required_rules, df, reader).values():
        valid_df = anti_join_values(valid_df, violations_df)
    return valid_df


def find_failures(suites: Sequence[RuleSuite], reader: TableReader) -> DataFrame:
    """Return one row per source row and failed rule, including a copy of the source row.

    ``fingerprint`` is a hash of all source columns except the run timestamps.
    """
    return union_all(
        map_concurrently(
            reader.spark, lambda suite: _find_table_failures(suite, reader), suites
        )
    )


def summarize_rule_results(
    suites: Sequence[RuleSuite], reader: TableReader, failures_df: DataFrame
) -> DataFrame:
    """Return one row per table and rule with the severity, reason, total row count and failed row count."""
    table_rules = [(suite.table, rule) for suite in suites for rule in suite.rules]
    rules_df = create_literal_df(
        reader.spark,
        (
            (
                table.qualified_name,
                rule.name,
                _get_severity(rule, table),
                rule.reason,
                isinstance(rule, NotEmptyRule),
            )
            for table, rule in table_rules
        ),
        "source_table string, rule_name string, severity string, details string, needs_rows boolean",
    )
    dfs_by_table = {
        suite.table.qualified_name: reader.read(suite.table) for suite in suites
    }
    failure_counts_df = failures_df.groupBy("source_table", "rule_name").agg(
        *alias_columns(failures="count(*)")
    )
    return (
        rules_df.join(
            count_rows_per_frame(dfs_by_table, "source_table", "total_rows"),
            "source_table",
        )
        .join(failure_counts_df, ["source_table", "rule_name"], "left")
        .selectExpr(
            "source_table",
            "rule_name",
            "severity",
            "total_rows",
            "if(needs_rows AND total_rows = 0, 1, coalesce(failures, 0)) AS failed_rows",
            "details",
        )
    )


def count_failures(suites: Sequence[RuleSuite], reader: TableReader) -> DataFrame:
    """Count the rows that fail each rule, without persisting them."""
    return summarize_rule_results(suites, reader, find_failures(suites, reader)).select(
        *COUNT_COLUMNS
    )


def _find_table_failures(suite: RuleSuite, reader: TableReader) -> DataFrame:
    table = suite.table
    df = reader.read(table)
    conditions: dict[Rule, str] = {rule: rule.fails_when for rule in suite.row_rules}
    flagged_df = _parse_if_raw(df, table)
    for rule, violations_df in _materialize_violations(
        suite.set_rules, df, reader
    ).items():
        conditions[rule] = f"_fails_{rule.name}"
        flagged_df = flag_matching(flagged_df, violations_df, conditions[rule])
    result_exprs = (
        f"if({condition}, {_build_rule_result_expr(rule, table)}, NULL)"
        for rule, condition in conditions.items()
    )
    failed_df = flagged_df.filter(any_of(conditions.values())).select(
        *alias_columns(
            source_table=f"'{table.qualified_name}'",
            record_id=record_id(get_record_key(table)),
            fingerprint=sha2(row_json(table.columns_except(*table.run_stamps)), 256),
            raw_record=row_json(table.columns),
            raw_payload=(
                "raw_payload" if isinstance(table, RawTable) else "CAST(NULL AS string)"
            ),
            verdicts=f"array({', '.join(result_exprs)})",
        )
    )
    return failed_df.selectExpr(
        "* EXCEPT (verdicts)", "inline(array_compact(verdicts))"
    )


def _materialize_violations(
    rules: Sequence[SetRule], df: DataFrame, reader: TableReader
) -> dict[SetRule, DataFrame]:
    """Materialize every rule's violating values in a single job. Return an empty dict if there are no violations."""
    if not rules:
        return {}
    violations = {rule: rule.offenders(df, reader) for rule in rules}
    tagged_dfs = (
        values_df.selectExpr("*", f"'{rule.name}' AS _rule")
        for rule, values_df in violations.items()
    )
    combined_df = materialize(union_all(tagged_dfs), "offenders")
    if combined_df.isEmpty():
        return {}
    return {
        rule: combined_df.filter(f"_rule = '{rule.name}'").select(*values_df.columns)
        for rule, values_df in violations.items()
    }


def _parse_if_raw(df: DataFrame, table: Table) -> DataFrame:
    return with_payload(df, table) if isinstance(table, RawTable) else df


def _get_severity(rule: Rule, table: Table) -> str:
    return WARNING if rule.warning else HARD_SEVERITY[table.layer]


def _build_rule_result_expr(rule: Rule, table: Table) -> str:
    fields = {
        "rule_name": rule.name,
        "severity": _get_severity(rule, table),
        "reason": rule.reason,
    }
    return f"struct({', '.join(f'{sql_text(value)} AS {name}' for name, value in fields.items())})"
