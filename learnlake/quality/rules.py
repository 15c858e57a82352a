"""Data quality rule types. Conditions are Spark SQL expressions, and a null result counts as a pass."""

from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame

from learnlake.operators.dedupe import find_duplicate_values
from learnlake.operators.merge import find_new_rows
from learnlake.operators.packing import pack_ids, unpack_ids
from learnlake.tables import Table, TableReader

ViolationFinder = Callable[[DataFrame, TableReader], DataFrame]


@dataclass(frozen=True)
class Rule:
    """A named data quality expectation. Warnings are reported at a lower severity but still quarantine their rows."""

    name: str
    reason: str
    _: KW_ONLY
    warning: bool = False


@dataclass(frozen=True)
class RowRule(Rule):
    """A rule that is evaluated on each row independently."""

    fails_when: str


@dataclass(frozen=True)
class SetRule(Rule):
    """A rule that depends on other rows or other tables.

    Attributes:
        offenders: Returns the distinct violating values for a subset of the table's columns; matching rows fail.
        safeguard: Whether the rule only detects corruption in stored tables. In a newly derived table, such
            a rule cannot reject a row that the other rules accept.
    """

    offenders: ViolationFinder
    safeguard: bool = False


@dataclass(frozen=True)
class NotEmptyRule(Rule):
    """A table-level rule that fails if the table is empty. It produces no quarantine entries."""


@dataclass(frozen=True)
class RuleSuite:
    """The data quality rules for one table."""

    table: Table
    rules: Sequence[Rule]

    @property
    def row_rules(self) -> list[RowRule]:
        return [rule for rule in self.rules if isinstance(rule, RowRule)]

    @property
    def set_rules(self) -> list[SetRule]:
        return [rule for rule in self.rules if isinstance(rule, SetRule)]


def make_duplicate_finder(*columns: str, nulls_repeat: bool = False) -> ViolationFinder:
    """Return a function that finds values of ``columns`` that occur in more than one row."""
    return lambda df, _: find_duplicate_values(df, columns, nulls_repeat)


def make_orphan_finder(parent: Table) -> ViolationFinder:
    """Return a function that finds foreign key values, including nulls, with no match in ``parent``."""
    string_keys = [column for column in parent.key if parent.types[column] == "string"]

    def find_orphans(df: DataFrame, reader: TableReader) -> DataFrame:
        parent_keys_df, child_keys_df = (
            pack_ids(table_df.select(*parent.key), *string_keys)
            for table_df in (reader.read(parent), df)
        )
        return unpack_ids(
            find_new_rows(parent_keys_df, child_keys_df.distinct(), parent.key),
            *string_keys
        )

    return find_orphans
