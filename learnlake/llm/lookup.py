"""Skew-tolerant joins against a lookup table of unknown size, where one hot key may account for a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, pmod, struct, xxhash64

from learnlake.llm.documents import get_unused_column_name
from learnlake.runtime.scratch import materialize

# Broadcast threshold. Table size is estimated as the size of its rows cast to strings plus a per-row overhead.
BROADCAST_BYTES = 8 * 2**20
_ROW_OVERHEAD_BYTES = 32


class LookupTable:
    """A lookup table that is materialized and sized once, then reused across joins on ``key``.

    Small tables use a broadcast join. Larger ones use a salted join, replicating each lookup row only for the salt
    values that occur with its key. This distributes hot keys across all tasks without replicating rare keys.
    """

    def __init__(self, table: DataFrame, *key: str) -> None:
        self.key = list(key)
        self.table = materialize(table, "lookup")
        row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
        self.size_in_bytes = self.table.agg(F.sum(row_bytes)).first()[0] or 0

    def join(
        self, df: DataFrame, salt_columns: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``df`` with the lookup table. ``salt_columns`` should vary within a join key."""
        if self.size_in_bytes <= BROADCAST_BYTES:
            return df.join(broadcast(self.table), self.key, how)
        salt_key = get_unused_column_name(df, "salt")
        n_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_df = df.withColumn(salt_key, pmod(xxhash64(*salt_columns), n_salts))
        replicated_lookup = (
            salted_df.select(*self.key, salt_key).distinct().join(self.table, self.key)
        )
        return salted_df.join(replicated_lookup, [*self.key, salt_key], how).drop(
            salt_key
        )
