"""Content-based identifiers that are deterministic across runs and executors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, sha2, struct, to_json

from learnlake.functions import ColumnOrName

PART_SEPARATOR = "||"
NULL_PLACEHOLDER = "__NULL__"

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def hash_id(*parts: ColumnOrName, separator: str = PART_SEPARATOR) -> Column:
    """Return the SHA-256 hex digest of the non-null parts joined by ``separator``."""
    return sha2(concat_ws(separator, *parts), 256)


def record_id(key_columns: Sequence[str]) -> Column:
    """Concatenate the key columns into a readable ID, replacing nulls with a placeholder."""
    parts = (
        expr(f"coalesce(CAST({column} AS string), '{NULL_PLACEHOLDER}')")
        for column in key_columns
    )
    return concat_ws(PART_SEPARATOR, *parts)


def row_json(columns: Sequence[str]) -> Column:
    """Serialize the columns to lossless JSON, so two rows are equal if and only if their JSON strings are."""
    return to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)


def row_checksum(columns: Sequence[str]) -> Column:
    """Return a fast 64-bit hash of the columns. ``xxhash64`` skips nulls, so per-column null flags are hashed too."""
    return expr(
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)})"
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of the columns as compact JSON, omitting nulls and truncating timestamps to milliseconds."""
    return sha2(to_json(struct(*columns), {"ignoreNullFields": "true"}), 256)
