"""Merge operations implemented as pure functions of a target and a source DataFrame.

Source keys must be unique. As in SQL ``MERGE``, a key containing a null never matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from learnlake.functions.identifiers import row_checksum
from learnlake.operators.bloom import split_by_bloom_filter
from learnlake.operators.frames import alias_columns, union_all
from learnlake.runtime.scratch import materialize

CHANGE_TYPE_COLUMN = "row_change"
INSERTED = "inserted"
UPDATED = "updated"
ADJUSTED = "adjusted"
DELETED = "deleted"

# Floating-point sums can differ in their last digits between runs.
_DOUBLE_TOLERANCE = 1e-9


def find_new_rows(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target. Only the target's key columns are read."""
    return source_df.join(
        target_df.select(*key).distinct(), list(key), "left_anti"
    ).select(*source_df.columns)


def upsert_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    update: Sequence[str] | None = None,
) -> DataFrame:
    """Return the target with matched rows updated and unmatched source rows inserted.

    Matched rows take the ``update`` columns (by default all source columns) from the source, including
    nulls, and keep their other values. Inserted rows are null in columns missing from ``source_df``.
    """
    return _merge_rows(
        target_df,
        source_df,
        key,
        source_df.columns if update is None else update,
        "full",
    )


def update_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    update: Sequence[str],
) -> DataFrame:
    """Return the target with the ``update`` columns set from matching source rows. No rows are inserted."""
    return _merge_rows(target_df, source_df.select(*key, *update), key, update, "left")


def delete_rows(target_df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows that satisfy ``condition``, keeping those where it is false or null."""
    return target_df.filter(~condition.eqNullSafe(True))


def compute_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    ignored_cols: Sequence[str] = (),
    minor_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the changes that turn the target into the source: one row per changed key, with its ``row_change`` type.

    Rows contain the source values, plus the target values of columns missing from the source. Comparisons are
    null-safe, including on keys. ``ignored_cols`` are not compared, and rows that differ only in ``minor_cols``
    are marked as adjusted.
    """
    dtypes = dict(source_df.dtypes)

    def build_match_expr(columns: Sequence[str]) -> str:
        tolerance_exprs = {
            name: f" OR abs(old.{name} - new.{name}) <= {_DOUBLE_TOLERANCE}"
            for name in columns
        }
        conditions = (
            f"(old.{name} <=> new.{name}{tolerance_exprs[name] if dtypes[name] == 'double' else ''})"
            for name in columns
        )
        return " AND ".join(conditions) or "true"

    compared_cols = [
        column for column in dtypes if column not in (*key, *ignored_cols, *minor_cols)
    ]
    change_type = f"""
        CASE WHEN _is_stored IS NULL THEN '{INSERTED}' WHEN _is_wanted IS NULL THEN '{DELETED}'
             WHEN ({build_match_expr(compared_cols)}) IS NOT TRUE THEN '{UPDATED}'
             WHEN ({build_match_expr(minor_cols)}) IS NOT TRUE THEN '{ADJUSTED}' END AS {CHANGE_TYPE_COLUMN}"""
    old_df = target_df.selectExpr("*", "true AS _is_stored").alias("old")
    new_df = source_df.selectExpr("*", "true AS _is_wanted").alias("new")
    source_exprs = (
        f"coalesce(new.{name}, old.{name}) AS {name}" if name in key else f"new.{name}"
        for name in dtypes
    )
    target_exprs = (f"old.{name}" for name in target_df.columns if name not in dtypes)
    return (
        old_df.join(new_df, expr(build_match_expr(key)), "full")
        .selectExpr(*source_exprs, *target_exprs, change_type)
        .filter(isnotnull(CHANGE_TYPE_COLUMN))
    )


def prune_unchanged_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    ignored_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Drop most unchanged rows from both sides without affecting the result of ``compute_changes``.

    Only a key hash and a checksum are shuffled per row. If any differ, both sides are read again.
    """
    compared_cols = [
        column for column in source_df.columns if column not in ignored_cols
    ]
    old_df, new_df = (
        df.withColumn("_key_hash", row_checksum(key)) for df in (target_df, source_df)
    )
    checksums_df = union_all(
        df.select(
            "_key_hash",
            *alias_columns(checksum=row_checksum(compared_cols), side=lit(side)),
        )
        for df, side in ((old_df, -1), (new_df, 1))
    )
    match_aggs = alias_columns(
        agrees="count(*) = 2 AND sum(side) = 0 AND bit_xor(checksum) = 0"
    )
    comparison_df = checksums_df.groupBy("_key_hash").agg(*match_aggs)
    changed_keys_df = materialize(
        comparison_df.filter("NOT agrees").select("_key_hash"), "differing_keys"
    )
    if changed_keys_df.isEmpty():
        return target_df.limit(0), source_df.limit(0)
    (old_df, _), (new_df, _) = split_by_bloom_filter(
        old_df, changed_keys_df
    ), split_by_bloom_filter(new_df, changed_keys_df)
    return old_df.drop("_key_hash"), new_df.drop("_key_hash")


def _merge_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    update: Sequence[str],
    how: str,
) -> DataFrame:
    old_df = target_df.selectExpr("*", "true AS _is_stored").alias("old")
    new_df = source_df.selectExpr("*", "true AS _is_incoming").alias("new")
    source_cols = set(source_df.columns)

    def build_merge_expr(column: str) -> str:
        if column in key:
            return column
        if column not in source_cols:
            return f"old.{column}"
        use_source = "_is_incoming" if column in update else "_is_stored IS NULL"
        return f"if({use_source}, new.{column}, old.{column}) AS {column}"

    return old_df.join(new_df, list(key), how).selectExpr(
        *map(build_merge_expr, target_df.columns)
    )
