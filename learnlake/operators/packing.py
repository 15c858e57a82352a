"""Binary packing that halves the size of hex IDs, which shuffle compression cannot shrink.

Other strings are stored unchanged, and a prefix byte identifies the format. Packing is therefore lossless and
preserves equality, but not necessarily sort order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, length, when

_PACK_TEMPLATE = "if(lower(hex(unhex({0}))) = {0}, concat(X'00', unhex({0})), concat(X'01', binary({0})))"
_UNPACK_TEMPLATE = "if(substring({0}, 1, 1) = X'00', lower(hex(substring({0}, 2))), string(substring({0}, 2)))"


def pack_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Pack string columns into binary values that can be used as join or grouping keys."""
    return df.withColumns(
        {column: expr(_PACK_TEMPLATE.format(column)) for column in columns}
    )


def unpack_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Convert packed columns back to their original strings."""
    return df.withColumns(
        {column: expr(_UNPACK_TEMPLATE.format(column)) for column in columns}
    )


def omit_derivable_ids(df: DataFrame, **id_exprs: Column) -> DataFrame:
    """Replace IDs that ``id_exprs`` can recompute from other columns with empty bytes, and pack the rest.

    The resulting columns are pass-through only. They cannot be used as join or grouping keys.
    """
    return df.withColumns(
        {
            column: when(col(column) == id_expr, expr("X''")).otherwise(
                expr(_PACK_TEMPLATE.format(column))
            )
            for column, id_expr in id_exprs.items()
        }
    )


def restore_ids(df: DataFrame, **id_exprs: Column) -> DataFrame:
    """Reverse ``omit_derivable_ids``. Each expression may reference the ID columns listed before it."""
    for column, id_expr in id_exprs.items():
        restored_id = when(length(column) == 0, id_expr).otherwise(
            expr(_UNPACK_TEMPLATE.format(column))
        )
        df = df.withColumn(column, restored_id)
    return df
