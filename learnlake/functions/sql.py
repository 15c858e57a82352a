"""Spark SQL string builders. Unlike Columns, strings need no session, so rules and formulas can be module constants."""

from collections.abc import Iterable, Mapping


def sql_text(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(column: str, allowed_values: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(sql_text, allowed_values))})"


def any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions) or "false"


def any_null(columns: Iterable[str]) -> str:
    return any_of(f"{column} IS NULL" for column in columns)


def is_not_true(condition: str) -> str:
    """Build a predicate that is true when ``condition`` is false or null."""
    return f"({condition}) IS NOT TRUE"


def is_blank(text: str) -> str:
    """Build a predicate that matches null, empty or space-only strings."""
    return f"coalesce(trim({text}), '') = ''"


def any_out_of_range(bounds: Mapping[str, tuple[int, int | None]]) -> str:
    """Build a predicate for any non-null column value outside its inclusive bounds. The upper bound is optional."""
    return any_of(
        (
            f"{column} < {low}"
            if high is None
            else f"{column} NOT BETWEEN {low} AND {high}"
        )
        for column, (low, high) in bounds.items()
    )


def case_when(
    column: str, mapping: Mapping[str, str | float], otherwise: str | float = "NULL"
) -> str:
    """Build a CASE expression that maps the column's string values to the expressions or numbers in ``mapping``."""
    cases = " ".join(
        f"WHEN {sql_text(value)} THEN {result}" for value, result in mapping.items()
    )
    return f"CASE {column} {cases} ELSE {otherwise} END"
