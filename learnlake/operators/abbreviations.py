"""Dictionary encoding of long, frequently repeated IDs to reduce shuffle size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col

from learnlake.operators.frames import alias_columns
from learnlake.operators.packing import pack_ids, unpack_ids

# Limits the size of the broadcast dictionary. IDs that are not in the dictionary are packed instead.
MAX_ENCODED_NUMBER = 1 << 17


class IdEncoder:
    """Dictionary-encodes the IDs in ``id_col`` using their ``number_col`` values in ``lookup_df``.

    The encoding is one-to-one, even if the lookup table is missing IDs or has duplicate IDs or numbers.
    """

    def __init__(self, lookup_df: DataFrame, id_col: str, number_col: str) -> None:
        # The dictionary fits in a single partition, so the aggregations need no shuffle.
        in_range_df = lookup_df.filter(
            f"{number_col} BETWEEN 1 AND {MAX_ENCODED_NUMBER}"
        ).coalesce(1)
        numbers_df = in_range_df.groupBy(id_col).agg(
            *alias_columns(_number=f"min({number_col})")
        )
        mapping_df = numbers_df.groupBy("_number").agg(
            *alias_columns(_long=f"min({id_col})")
        )
        self._column = id_col
        # Packed IDs never start with 0x02, so the two encodings cannot collide.
        self._pairs = broadcast(
            mapping_df.selectExpr(
                "_long", "concat(X'02', unhex(hex(_number))) AS _short"
            )
        )

    def shorten(self, df: DataFrame) -> DataFrame:
        """Encode the IDs as binary values that can be used as join or grouping keys."""
        joined_df = df.join(self._pairs, col(self._column) == col("_long"), "left")
        return self._preferring("_short", pack_ids(joined_df, self._column))

    def expand(self, df: DataFrame) -> DataFrame:
        """Decode the IDs back to their original strings."""
        joined_df = df.join(self._pairs, col(self._column) == col("_short"), "left")
        return self._preferring("_long", unpack_ids(joined_df, self._column))

    def _preferring(self, preferred_col: str, joined_df: DataFrame) -> DataFrame:
        return joined_df.withColumn(
            self._column, coalesce(preferred_col, self._column)
        ).drop("_long", "_short")
