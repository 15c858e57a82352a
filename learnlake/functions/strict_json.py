"""JSON parsing that distinguishes malformed input from missing fields.

By default, ``from_json`` returns a struct of nulls for malformed input, accepts single quotes and ignores
content after the first value. These parsers wrap the input as ``{"values":[<text>],"<sentinel>":[]}``.
It is well formed if the parsed wrapper has exactly one value, then the sentinel key, and no corrupt record. The
sentinel is random, so the input cannot spoof it to close the wrapper early.

The parsers return single-row generator expressions for use in ``select``. Generators block predicate
pushdown, so each string is parsed once regardless of how many downstream filters reference its fields.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    transform,
    when,
)

from learnlake.functions import ColumnOrName

_SENTINEL_KEY = secrets.token_hex(8)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_strict(text: ColumnOrName, value_type: str) -> Column:
    """Parse JSON as ``value_type``. Return null for malformed input or a type mismatch at any depth of the schema."""

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(isnull(parsed["corrupt"]), _unwrap_value(parsed["frame"]))

    return explode(
        transform(array(_parse_wrapped_json(text, value_type)), unwrap_if_valid)
    )


def parse_json_lenient(text: ColumnOrName, fields: str) -> Column:
    """Parse JSON as a struct of scalar ``fields``, or null if malformed. A type mismatch nulls only that field."""

    def unwrap_if_valid(parsed: Column) -> Column:
        # Reparse only corrupt records, with an empty schema, to distinguish syntax errors from type mismatches.
        is_well_formed = isnull(parsed["corrupt"]) | isnull(
            _parse_wrapped_json(text, "struct<>")["corrupt"]
        )
        return when(is_well_formed, _unwrap_value(parsed["frame"]))

    return explode(
        transform(
            array(_parse_wrapped_json(text, f"struct<{fields}>")), unwrap_if_valid
        )
    )


def _parse_wrapped_json(text: ColumnOrName, value_type: str) -> Column:
    wrapped_json = concat(
        lit('{"frame":{"values":['), text, lit(f'],"{_SENTINEL_KEY}":[]}}}}')
    )
    return from_json(
        wrapped_json,
        f"frame map<string, array<{value_type}>>, corrupt string",
        _JSON_OPTIONS,
    )


def _unwrap_value(wrapper: Column) -> Column:
    values = wrapper["values"]
    is_valid = (map_keys(wrapper) == lit(["values", _SENTINEL_KEY])) & (
        array_size(values) == 1
    )
    return when(is_valid, get(values, 0))
