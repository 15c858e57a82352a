"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes a Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All input columns are preserved. Any value may be null, null text is treated as empty, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from learnlake.llm.decontamination import drop_contaminated
from learnlake.llm.documents import get_unused_column_name
from learnlake.llm.mixing import compute_document_sizes, resample_documents
from learnlake.llm.quality_ranker import keep_accepted
from learnlake.llm.queries import (
    build_production_mix_plan,
    fit_ranker_from_labels,
    read_table,
)
from learnlake.llm.secret_scan import redact_secrets
from learnlake.llm.simhash import drop_near_duplicates
from learnlake.runtime.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality classifier. Identical texts get the same result; keep all rows if a class has no labels."""
    return keep_accepted(
        docs, fit_ranker_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and SimHash near-duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and recompute ``n_chars`` where the text changed."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    original_hash_col = get_unused_column_name(docs, "text_hash")
    redacted = redact_secrets(docs.withColumn(original_hash_col, xxhash64("text")))
    n_chars = when(
        xxhash64("text") == col(original_hash_col), col("n_chars")
    ).otherwise(length("text"))
    return redacted.withColumn("n_chars", n_chars).drop(original_hash_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share, treating null as a source. Adds or replaces ``copy_number``."""
    return resample_documents(
        docs, build_production_mix_plan(compute_document_sizes(docs))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
