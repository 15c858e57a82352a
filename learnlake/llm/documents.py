"""Document join keys and Arrow UDF helpers for processing document text."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Return a non-null join key that identifies a document even when ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def keep_matching_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose key is in the ``document`` column of ``keys_df`` (semi join)."""
    return _filter_by_document_key(documents, keys_df, "left_semi")


def without(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose key is not in the ``document`` column of ``keys_df`` (anti join)."""
    return _filter_by_document_key(documents, keys_df, "left_anti")


def make_batch_udf(
    func: Callable[..., list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps lists of values to a list of results, in batches of a few MB."""
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(func(*(column.to_pylist() for column in columns)), arrow_type)

    # Mark the UDF nondeterministic, or the optimizer inlines it into every filter on its result and evaluates it twice.
    return arrow_udf(apply, spark_type).asNondeterministic()


def make_document_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Like ``make_batch_udf``, but for a function that processes one document at a time."""
    return make_batch_udf(lambda *columns: list(map(func, *columns)), return_type)


def _filter_by_document_key(
    documents: DataFrame, keys_df: DataFrame, how: str
) -> DataFrame:
    join_key = get_unused_column_name(documents, "document")
    keys = keys_df.select(col("document").alias(join_key))
    return (
        documents.withColumn(join_key, document_key())
        .join(keys, join_key, how)
        .drop(join_key)
    )
